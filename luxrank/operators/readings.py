"""Cleaning and profiling of raw reading uploads.

All five reading values arrive as text. A row is eligible for matching when
every value parses, the latitude lies in [-90, 90] and the longitude in
[-180, 180]. Ineligible rows are not lost: they count in the totals and can be
listed with the first rule they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.functions.parsing import parse_decimal, parse_flag
from luxrank.functions.rounding import safe_ratio
from luxrank.sources.tables import READING_COLUMNS, require_columns

# Reasons a reading is not eligible, in the order they are tested.
REJECT_REASONS = (
    "missing_latitude",
    "missing_longitude",
    "missing_lux_mean",
    "missing_lux_mean_capped",
    "missing_low_performance",
    "latitude_out_of_range",
    "longitude_out_of_range",
)


def parsed_values(df: DataFrame) -> dict[str, Column]:
    """The five reading values parsed from text; non-finite numbers are null."""
    return {
        "Latitude": parse_decimal("Latitude"),
        "Longitude": parse_decimal("Longitude"),
        "Lux_mean": parse_decimal("Lux_mean"),
        "Lux_mean_capped": parse_decimal("Lux_mean_capped"),
        "low_performance": parse_flag("low_performance"),
    }


def with_parsed(df: DataFrame) -> DataFrame:
    """Add the parsed values under ``_p_*`` names and an ``_eligible`` flag."""
    require_columns(("readings", df, READING_COLUMNS))
    parsed = df.withColumns({f"_p_{k}": v for k, v in parsed_values(df).items()})
    lat, lon = F.col("_p_Latitude"), F.col("_p_Longitude")
    present = [F.col(f"_p_{k}").isNotNull() for k in READING_COLUMNS]
    ok = present[0] & present[1] & present[2] & present[3] & present[4]
    in_range = (F.abs(lat) <= F.lit(90.0)) & (F.abs(lon) <= F.lit(180.0))
    return parsed.withColumn("_eligible", F.coalesce(ok & in_range, F.lit(False)))


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every reading with its five values typed, plus an ``_eligible`` flag.

    Nothing is filtered: a projection only, so the parsing runs wherever the
    rows are, after any repartitioning, and each value is parsed once.
    """
    parsed = with_parsed(raw)
    typed = parsed.withColumns({name: F.col(f"_p_{name}") for name in READING_COLUMNS})
    return typed.select(*raw.columns, "_eligible")


def rows_where(df: DataFrame, flag: str, columns: list) -> DataFrame:
    """The given columns of the rows whose boolean column ``flag`` is true.

    Written as a generator yielding zero or one row per input row rather than
    as a filter. Spark pushes a filter below projections and repartitions, so
    every value would be parsed once for the filter, in the scan, and again
    for the output; here each value is parsed once, after any repartitioning.
    """
    kept = F.when(F.col(flag), F.struct(*columns))
    return df.select(F.inline(F.array_compact(F.array(kept))))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed eligible readings; other columns pass through unchanged.

    Repeated rows stay repeated and negative lux is kept.
    """
    return rows_where(typed_readings(raw), "_eligible", raw.columns)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Every ineligible reading with the first rule it fails, as a quarantine."""
    parsed = with_parsed(raw)
    lat, lon = F.col("_p_Latitude"), F.col("_p_Longitude")
    reason = (
        F.when(lat.isNull(), "missing_latitude")
        .when(lon.isNull(), "missing_longitude")
        .when(F.col("_p_Lux_mean").isNull(), "missing_lux_mean")
        .when(F.col("_p_Lux_mean_capped").isNull(), "missing_lux_mean_capped")
        .when(F.col("_p_low_performance").isNull(), "missing_low_performance")
        .when(F.abs(lat) > F.lit(90.0), "latitude_out_of_range")
        .otherwise("longitude_out_of_range")
    )
    keep = [*READING_COLUMNS, "received_at", "upload_batch"]
    flagged = parsed.withColumns({"_rejected": ~F.col("_eligible"), "reason": reason})
    return rows_where(flagged, "_rejected", [*keep, "reason"])


def flag_value_profile(clean: DataFrame) -> DataFrame:
    """How many eligible readings hold each low-performance flag value."""
    return clean.groupBy("low_performance").agg(F.count(F.lit(1)).alias("row_count"))


def profile_aggregates() -> list[Column]:
    """Counts over typed readings: total, eligible, zero, low, cap and cutoff."""
    elig = F.col("_eligible")
    capped = F.col("Lux_mean_capped")
    flag = F.col("low_performance")
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(elig).alias("eligible_rows"),
        F.count_if(elig & (capped == 0.0)).alias("zero_readings_count"),
        F.coalesce(F.sum(F.when(elig, flag)), F.lit(0)).cast("long").alias("low_performance_count"),
        F.max(F.when(elig, capped)).alias("observed_cap_lux"),
        F.max(F.when(elig & (flag == 1) & (capped > 0.0), capped)).alias("observed_cutoff_lux"),
    ]


def finish_profile(counts: DataFrame) -> DataFrame:
    """Shares of the profile counts, divided by all rows, not eligible rows."""
    total = F.col("total_rows")
    return counts.select(
        "total_rows",
        "zero_readings_count",
        (safe_ratio(F.col("zero_readings_count"), total) * 100.0).alias("zero_readings_pct"),
        "low_performance_count",
        (safe_ratio(F.col("low_performance_count"), total) * 100.0).alias("low_performance_share_pct"),
        "observed_cap_lux",
        "observed_cutoff_lux",
    )


def reading_profile(raw: DataFrame) -> DataFrame:
    """One row: zero and low readings, their shares of all rows, cap and cutoff."""
    return finish_profile(typed_readings(raw).agg(*profile_aggregates()))
