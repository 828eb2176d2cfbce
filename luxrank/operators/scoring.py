"""Flags, severity tiers and the maintenance ranking of matched assets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from luxrank.operators.registry import KEY, ORDER
from luxrank.operators.stats import ATTRIBUTES
from luxrank.session import scratch_path
from luxrank.settings import TIERS, ScoreSettings

RANKED_COLUMNS = [
    "rank_overall",
    "asset_id",
    "asset_source",
    "asset_latitude",
    "asset_longitude",
    "observation_count",
    "low_performance_count",
    "pct_low_performance",
    "mean_lux_mean",
    "mean_lux_mean_capped",
    "mean_matched_distance_ft",
    "asset_flag",
    "severity_tier",
    *ATTRIBUTES,
]

def priority_order() -> list[Column]:
    """Maintenance order: most severe tier first, then the larger low share, the
    darker capped mean, the more observations, and finally registry order."""
    return [
        F.col("severity_rank").asc(),
        F.col("pct_low_performance").desc(),
        F.col("mean_lux_mean_capped").asc(),
        F.col("observation_count").desc(),
        *(F.col(c).asc() for c in ORDER),
    ]


def flag_column(settings: ScoreSettings) -> Column:
    """Enough observations and a low share at or above the threshold; never null."""
    enough = F.col("observation_count") >= F.lit(settings.min_observations)
    low = F.col("pct_low_performance") >= F.lit(settings.asset_flag_threshold)
    return F.coalesce(enough & low, F.lit(False))


def tier_column(settings: ScoreSettings) -> Column:
    """The first rule that holds: too few, Critical, High, Moderate, else Low.

    High uses the flag threshold while the Critical and Moderate cuts stay
    fixed, so moving the threshold can empty the High or Moderate tier.
    """
    share = F.col("pct_low_performance")
    return (
        F.when(F.col("observation_count") < F.lit(settings.min_observations), F.lit(TIERS[4]))
        .when(share >= F.lit(settings.critical_cut), F.lit(TIERS[0]))
        .when(share >= F.lit(settings.asset_flag_threshold), F.lit(TIERS[1]))
        .when(share >= F.lit(settings.moderate_cut), F.lit(TIERS[2]))
        .otherwise(F.lit(TIERS[3]))
    )


def severity_rank(tier: Column) -> Column:
    """1 for Critical through 5 for Insufficient data."""
    return F.array_position(F.array(*(F.lit(t) for t in TIERS)), tier).cast("int")


def score_assets(metrics: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    """Add ``asset_flag``, ``severity_tier`` and ``severity_rank``."""
    tiered = metrics.withColumns({"asset_flag": flag_column(settings), "severity_tier": tier_column(settings)})
    return tiered.withColumn("severity_rank", severity_rank(F.col("severity_tier")))


def asset_flags(metrics: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    return metrics.select(*KEY, "observation_count", "pct_low_performance", flag_column(settings).alias("asset_flag"))


def severity_tiers(metrics: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    tier = tier_column(settings)
    return metrics.select(
        *KEY,
        "observation_count",
        "pct_low_performance",
        tier.alias("severity_tier"),
        severity_rank(tier).alias("severity_rank"),
    )


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..N in ``order`` without moving them through one task.

    Rows are range-partitioned and sorted, and each row records its partition
    and its position within it. That result is written once to the shared
    checkpoint folder, so that retries and later reads see the same layout;
    per-partition counts (one row per partition) then give each partition its
    offset.
    """
    spark = df.sparkSession
    staged = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    path = scratch_path(spark, "numbered")
    staged.write.parquet(path)
    staged = spark.read.parquet(path)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), on="_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_part", "_pos", "_offset")


def rank_scored(scored: DataFrame) -> DataFrame:
    """Add ``rank_overall`` 1..N in maintenance order to scored metrics.

    ``scored`` must carry the registry order columns as the last tie-breaker.
    """
    return number_rows(scored, priority_order(), "rank_overall")


def ranked_table(ranked: DataFrame) -> DataFrame:
    """The asset-level ranked table: fixed columns, then attributes."""
    return ranked.select(*RANKED_COLUMNS)
