"""Per-asset sums of matched readings, their merge, and per-asset metrics.

The five sums are additive, so statistics over any split of the readings add
up per asset to the statistics of the whole: that is what lets stored sums be
extended by new readings and a stream keep them current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.functions.rounding import safe_ratio
from luxrank.operators.registry import KEY, ORDER
from luxrank.sources.layers import ATTRIBUTE_COLUMNS

SUM_COLUMNS = [
    "observation_count",
    "low_performance_count",
    "lux_mean_sum",
    "lux_mean_capped_sum",
    "distance_ft_sum",
]
STATS_COLUMNS = KEY + SUM_COLUMNS
ATTRIBUTES = [name for name, _ in ATTRIBUTE_COLUMNS]
METRIC_COLUMNS = [
    "asset_source",
    "asset_id",
    "asset_latitude",
    "asset_longitude",
    "observation_count",
    "low_performance_count",
    "pct_low_performance",
    "mean_lux_mean",
    "mean_lux_mean_capped",
    "mean_matched_distance_ft",
    *ATTRIBUTES,
]


def stats_aggregates():
    """The five per-asset sums over matched readings."""
    return [
        F.count(F.lit(1)).alias("observation_count"),
        F.sum("low_performance").cast("long").alias("low_performance_count"),
        F.sum("Lux_mean").alias("lux_mean_sum"),
        F.sum("Lux_mean_capped").alias("lux_mean_capped_sum"),
        F.sum("matched_distance_ft").alias("distance_ft_sum"),
    ]


def asset_stats(matches: DataFrame) -> DataFrame:
    """Count, low flags, lux, capped lux and distance summed per matched asset."""
    return matches.groupBy(*KEY).agg(*stats_aggregates())


def merge_stats(*parts: DataFrame) -> DataFrame:
    """Add partial per-asset statistics key by key."""
    stacked = parts[0].select(*STATS_COLUMNS)
    for part in parts[1:]:
        stacked = stacked.unionByName(part.select(*STATS_COLUMNS))
    return stacked.groupBy(*KEY).agg(
        F.sum("observation_count").cast("long").alias("observation_count"),
        F.sum("low_performance_count").cast("long").alias("low_performance_count"),
        F.sum("lux_mean_sum").alias("lux_mean_sum"),
        F.sum("lux_mean_capped_sum").alias("lux_mean_capped_sum"),
        F.sum("distance_ft_sum").alias("distance_ft_sum"),
    )


def asset_metrics(stats: DataFrame, registry: DataFrame, keep_order: bool = False) -> DataFrame:
    """Low share and the three means, with position and attributes of each asset.

    Only assets present in both inputs remain. ``keep_order`` also keeps the
    registry order columns, which ranking needs as its last tie-breaker.
    """
    joined = stats.join(registry, on=KEY, how="inner")
    count = F.col("observation_count")
    out = joined.select(
        "asset_source",
        "asset_id",
        "asset_latitude",
        "asset_longitude",
        count.cast("long").alias("observation_count"),
        F.col("low_performance_count").cast("long").alias("low_performance_count"),
        safe_ratio(F.col("low_performance_count"), count).alias("pct_low_performance"),
        safe_ratio(F.col("lux_mean_sum"), count).alias("mean_lux_mean"),
        safe_ratio(F.col("lux_mean_capped_sum"), count).alias("mean_lux_mean_capped"),
        safe_ratio(F.col("distance_ft_sum"), count).alias("mean_matched_distance_ft"),
        *ATTRIBUTES,
        *ORDER,
    )
    return out if keep_order else out.drop(*ORDER)


def asset_trend(matches: DataFrame) -> DataFrame:
    """Per asset and survey month: matched readings, low flags and low share.

    The month, in UTC, is that of ``captured_at``, or of ``received_at`` when the
    capture time is missing. Comparing months shows whether a light is getting
    worse between survey campaigns. Grouping is by asset and month, with
    map-side partial sums, so a busy asset is never gathered in one task.
    """
    utc = F.to_utc_timestamp(F.coalesce(F.col("captured_at"), F.col("received_at")), F.current_timezone())
    month = F.date_trunc("month", utc).cast("date")
    per_month = matches.groupBy(*KEY, month.alias("survey_month")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.sum("low_performance").cast("long").alias("low_performance_count"),
    )
    share = safe_ratio(F.col("low_performance_count"), F.col("observation_count"))
    return per_month.withColumn("pct_low_performance", share)
