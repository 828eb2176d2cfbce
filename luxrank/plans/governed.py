"""The governed readings table: uploads without re-sent copies, with lux cap and low flag worked out afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.functions.parsing import parse_decimal
from luxrank.operators.percentiles import percentile
from luxrank.operators.readings import rows_where
from luxrank.session import write_and_read
from luxrank.sources.store import VersionedTable
from luxrank.sources.tables import require_columns

CAP_PERCENT = "99.5"
CUTOFF_PERCENT = "15"
_NUMBERS = ["Latitude", "Longitude", "Lux_mean"]
_ORIGIN = ["device_id", "captured_at", "received_at", "upload_batch"]


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Readings with a valid position and light level, each once however often it was sent.

    Rows equal in device, capture time and the three numbers are copies; the one
    uploaded first stays. Without a device or capture time a row is never a copy.
    """
    require_columns(("readings", raw, [*_NUMBERS, *_ORIGIN]))
    typed = raw.select(*(parse_decimal(c).alias(c) for c in _NUMBERS), *_ORIGIN, F.monotonically_increasing_id().alias("row"))
    valid = (F.abs("Latitude") <= 90.0) & (F.abs("Longitude") <= 180.0) & F.col("Lux_mean").isNotNull()
    alone = F.when(F.col("device_id").isNull() | F.col("captured_at").isNull(), F.col("row"))
    typed = typed.withColumns({"valid": F.coalesce(valid, F.lit(False)), "alone": alone})
    kept = rows_where(typed, "valid", [*_NUMBERS, *_ORIGIN, "alone"])
    first = F.min(F.struct("received_at", "upload_batch")).alias("first")
    return kept.groupBy(*_NUMBERS, "device_id", "captured_at", "alone").agg(first).select(
        *_NUMBERS, "device_id", "captured_at", "first.*"
    )


def rebuild_governed_readings(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Write the governed readings and the levels used, as next versions of two tables, and return the readings.

    Light levels are capped at their 99.5th percentile. A reading is low at or
    below the 15th percentile of the capped levels above 0. The tables are
    ``readings`` and ``levels`` under ``out_root``; the levels of a version are
    complete before its readings are.
    """
    kept = write_and_read(distinct_readings(raw), "distinct-readings")
    lux = kept.select(F.col("Lux_mean").alias("value"))
    cap = percentile(lux, CAP_PERCENT)
    # Capping keeps the order of the levels, so the percentile is taken before it.
    above = percentile(lux.where("value > 0"), CUTOFF_PERCENT) if cap is not None and cap > 0 else None
    cutoff = 0.0 if above is None else min(above, cap)
    readings, levels = (VersionedTable(spark, f"{out_root.rstrip('/')}/{name}") for name in ("readings", "levels"))
    version = (readings.latest() or 0) + 1
    used = [("lux_cap", CAP_PERCENT, cap), ("low_cutoff", CUTOFF_PERCENT, cutoff)]
    levels.write(spark.createDataFrame(used, "level string, percentile string, lux double").coalesce(1), version)
    capped = F.least("Lux_mean", F.lit(cap).cast("double"))
    governed = kept.withColumn("Lux_mean_capped", capped).select(
        *_NUMBERS, "Lux_mean_capped", (F.col("Lux_mean_capped") <= cutoff).cast("long").alias("low_performance"), *_ORIGIN
    )
    readings.write(governed, version)
    return readings.read(version)
