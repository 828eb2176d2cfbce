"""When each light first met the flag rule, from its readings in order of upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxrank.functions.rounding import safe_ratio
from luxrank.operators.registry import KEY
from luxrank.operators.scoring import flag_column
from luxrank.settings import ScoreSettings

ALERT_COLUMNS = ["alert_at", "observation_count", "low_performance_count", "pct_low_performance"]


def upload_sums(matches: DataFrame) -> DataFrame:
    """Matched readings and low flags per asset and upload time; they add up over any split of the readings."""
    return matches.groupBy(*KEY, "received_at").agg(
        F.count(F.lit(1)).alias("observations"), F.sum("low_performance").cast("long").alias("low")
    )


def flag_alerts(sums: DataFrame, score: ScoreSettings = ScoreSettings()) -> DataFrame:
    """One row per asset that met the flag rule at some upload: the first such time and its state then.

    The state covers all readings uploaded up to that time. An asset that later
    falls below the rule keeps its alert.
    """
    so_far = Window.partitionBy(*KEY).orderBy("received_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(
        *KEY,
        F.col("received_at").alias("alert_at"),
        F.sum("observations").over(so_far).alias("observation_count"),
        F.sum("low").over(so_far).alias("low_performance_count"),
    )
    share = safe_ratio(F.col("low_performance_count"), F.col("observation_count"))
    met = running.withColumn("pct_low_performance", share).where(flag_column(score))
    return met.groupBy(*KEY).agg(F.min(F.struct(*ALERT_COLUMNS)).alias("first")).select(*KEY, "first.*")


def alert_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Alerts that are new, changed or withdrawn (these as they were), with ``change`` saying which."""
    now = after.select(*KEY, F.struct(*ALERT_COLUMNS).alias("now"))
    if before is None:
        return now.select(*KEY, "now.*", F.lit("new").alias("change"))
    both = now.join(before.select(*KEY, F.struct(*ALERT_COLUMNS).alias("old")), KEY, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "withdrawn").when(F.col("old") != F.col("now"), "changed")
    )
    return (
        both.select(*KEY, F.coalesce("now", "old").alias("alert"), change.alias("change"))
        .where("change IS NOT NULL").select(*KEY, "alert.*", "change")
    )
