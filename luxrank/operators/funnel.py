"""Run counters over all readings: the match funnel and per-file profiles.

These need every input row, eligible or not, together with its match
outcome, so the readings are parsed and matched in one pass that keeps the
unmatched rows (a left join on the cell key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.functions.rounding import safe_ratio
from luxrank.operators.readings import finish_profile


def funnel_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_eligible")).alias("eligible_rows"),
        F.count_if(F.col("_matched")).alias("matched_rows"),
    ]


def finish_funnel(counts: DataFrame) -> DataFrame:
    """Unmatched rows and the two ratios from total, eligible and matched counts."""
    matched = F.col("matched_rows")
    return counts.select(
        "total_rows",
        "eligible_rows",
        "matched_rows",
        (F.col("eligible_rows") - matched).alias("unmatched_rows"),
        safe_ratio(matched, F.col("eligible_rows")).alias("match_rate_of_eligible"),
        (safe_ratio(matched, F.col("total_rows")) * 100.0).alias("matched_pct_of_total"),
    )


def match_funnel(annotated: DataFrame) -> DataFrame:
    """One row: total, eligible, matched and unmatched readings, with the two ratios."""
    return finish_funnel(annotated.agg(*funnel_aggregates()))


def batch_profile_aggregates() -> list[Column]:
    elig = F.col("_eligible")
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(elig).alias("eligible_rows"),
        F.count_if(F.col("_matched")).alias("matched_rows"),
        F.count_if(elig & (F.col("Lux_mean_capped") == 0.0)).alias("zero_readings_count"),
        F.coalesce(F.sum(F.when(elig, F.col("low_performance"))), F.lit(0)).cast("long").alias(
            "low_performance_sum"
        ),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ]


def upload_batch_profile(annotated: DataFrame) -> DataFrame:
    """Per uploaded file: rows, eligible, matched, zero and low readings, upload times."""
    return annotated.groupBy("upload_batch").agg(*batch_profile_aggregates())


def reading_groups(annotated: DataFrame) -> DataFrame:
    """Readings grouped by matched asset (null when none): sums and counters."""
    elig = F.col("_eligible")
    matched = F.col("_matched")
    capped = F.col("Lux_mean_capped")
    flag = F.col("low_performance")
    return annotated.groupBy("asset_source", "asset_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(elig).alias("eligible_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.count_if(elig & (capped == 0.0)).alias("zero_readings_count"),
        F.coalesce(F.sum(F.when(elig, flag)), F.lit(0)).cast("long").alias("low_performance_count"),
        F.max(F.when(elig, capped)).alias("observed_cap_lux"),
        F.max(F.when(elig & (flag == 1) & (capped > 0.0), capped)).alias("observed_cutoff_lux"),
        F.sum(F.when(matched, F.col("Lux_mean"))).alias("lux_mean_sum"),
        F.sum(F.when(matched, capped)).alias("lux_mean_capped_sum"),
        F.sum(F.when(matched, F.col("matched_distance_ft"))).alias("distance_ft_sum"),
    )


def stats_from_groups(groups: DataFrame) -> DataFrame:
    """Per-asset sums: the groups of matched assets, whose rows are all matched."""
    return groups.filter(F.col("asset_id").isNotNull()).select(
        "asset_source",
        "asset_id",
        F.col("matched_rows").alias("observation_count"),
        "low_performance_count",
        "lux_mean_sum",
        "lux_mean_capped_sum",
        "distance_ft_sum",
    )


def _group_totals(groups: DataFrame) -> DataFrame:
    return groups.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("eligible_rows"), F.lit(0)).cast("long").alias("eligible_rows"),
        F.coalesce(F.sum("matched_rows"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum("zero_readings_count"), F.lit(0)).cast("long").alias("zero_readings_count"),
        F.coalesce(F.sum("low_performance_count"), F.lit(0)).cast("long").alias("low_performance_count"),
        F.max("observed_cap_lux").alias("observed_cap_lux"),
        F.max("observed_cutoff_lux").alias("observed_cutoff_lux"),
    )


def funnel_from_groups(groups: DataFrame) -> DataFrame:
    """The match funnel from the reading groups."""
    return finish_funnel(_group_totals(groups))


def profile_from_groups(groups: DataFrame) -> DataFrame:
    """The reading profile from the reading groups."""
    return finish_profile(_group_totals(groups))


def counters_from_groups(groups: DataFrame) -> DataFrame:
    """Match funnel and reading profile side by side, from the reading groups."""
    totals = _group_totals(groups)
    total = F.col("total_rows")
    matched = F.col("matched_rows")
    return totals.select(
        "total_rows",
        "eligible_rows",
        "matched_rows",
        (F.col("eligible_rows") - matched).alias("unmatched_rows"),
        safe_ratio(matched, F.col("eligible_rows")).alias("match_rate_of_eligible"),
        (safe_ratio(matched, total) * 100.0).alias("matched_pct_of_total"),
        "zero_readings_count",
        (safe_ratio(F.col("zero_readings_count"), total) * 100.0).alias("zero_readings_pct"),
        "low_performance_count",
        (safe_ratio(F.col("low_performance_count"), total) * 100.0).alias("low_performance_share_pct"),
        "observed_cap_lux",
        "observed_cutoff_lux",
    )


def device_quality_profile(annotated: DataFrame) -> DataFrame:
    """Per sensor unit: rows, eligible and matched rows, and how concentrated
    its matches are on one asset.

    A unit that parks beside one light gives that light many readings; a high
    ``top_asset_share`` shows it. Readings are first summed per unit and
    asset, so a unit logging a large share of all rows is combined map-side
    and never gathered into one task. The most-read asset wins ties by
    source, then id.
    """
    per_asset = annotated.groupBy("device_id", "asset_source", "asset_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_eligible")).alias("_eligible_rows"),
        F.count_if(F.col("_matched")).alias("_matched_rows"),
    )
    top = F.min(
        F.when(
            F.col("asset_id").isNotNull(),
            F.struct((-F.col("_matched_rows")).alias("n"), F.col("asset_source"), F.col("asset_id")),
        )
    )
    per_device = per_asset.groupBy("device_id").agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.sum("_eligible_rows").cast("long").alias("eligible_rows"),
        F.sum("_matched_rows").cast("long").alias("matched_rows"),
        F.count_if(F.col("asset_id").isNotNull()).alias("matched_assets"),
        top.alias("_top"),
    )
    return per_device.select(
        "device_id",
        "total_rows",
        "eligible_rows",
        "matched_rows",
        "matched_assets",
        safe_ratio(F.col("matched_rows"), F.col("eligible_rows")).alias("match_rate_of_eligible"),
        F.col("_top.asset_source").alias("top_asset_source"),
        F.col("_top.asset_id").alias("top_asset_id"),
        safe_ratio(-F.col("_top.n"), F.col("matched_rows")).alias("top_asset_share"),
    )
