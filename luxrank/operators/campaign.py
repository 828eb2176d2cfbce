"""Stored per-asset sums from earlier survey campaigns.

A campaign keeps the five additive sums per asset and the upload time up to
which readings are included. New uploads are folded in by adding their sums,
and assets can be scored again from the stored sums alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.operators.registry import KEY
from luxrank.operators.scoring import rank_scored, ranked_table, score_assets
from luxrank.operators.stats import STATS_COLUMNS, SUM_COLUMNS, asset_metrics, asset_stats
from luxrank.settings import ScoreSettings

STORED_COLUMNS = [*STATS_COLUMNS, "as_of"]


def _latest(df: DataFrame, column: str) -> int | None:
    """The greatest time of a column, in microseconds since 1970 so that no time zone applies."""
    return df.agg(F.unix_micros(F.max(column))).first()[0]


def _time(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def stored_as_of(stored: DataFrame) -> int | None:
    """The greatest ``as_of`` of a stored table, in microseconds since 1970."""
    return _latest(stored, "as_of")


def new_readings(readings: DataFrame, as_of: int | None) -> DataFrame:
    """Readings uploaded after ``as_of``; all of them when there is none.

    The bound is a literal, so the filter reaches the Parquet scan and only
    row groups with later uploads are read.
    """
    if as_of is None:
        return readings
    return readings.filter(F.col("received_at") > _time(as_of))


def latest_upload(readings: DataFrame) -> int | None:
    """The greatest ``received_at`` of some readings, in microseconds since 1970."""
    return _latest(readings, "received_at")


def fold_new_stats(stored: DataFrame, new_matches: DataFrame, new_as_of: int | None) -> DataFrame:
    """Stored sums plus the sums of newly matched readings, per asset.

    ``new_as_of`` is the greatest upload time of the new readings, matched or
    not; it becomes the ``as_of`` of every row, which otherwise stays. Both
    sides are added up in one grouping.
    """
    added = asset_stats(new_matches).withColumn("as_of", F.lit(None).cast("timestamp"))
    both = stored.select(*STORED_COLUMNS).dropDuplicates().unionByName(added)
    as_of = F.col("as_of") if new_as_of is None else _time(new_as_of)
    merged = both.groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in SUM_COLUMNS), F.max("as_of").alias("as_of"))
    return merged.select(*STATS_COLUMNS, as_of.alias("as_of"))


def stats_from_stored(stored: DataFrame) -> DataFrame:
    """Stored rows usable as per-asset statistics: those with observations."""
    return stored.filter(F.col("observation_count") > 0).select(*KEY, *SUM_COLUMNS).dropDuplicates()


def scored_from_stored(stored: DataFrame, registry: DataFrame, score: ScoreSettings = ScoreSettings()) -> DataFrame:
    """Metrics, flags and tiers from stored sums of assets still in the registry."""
    metrics = asset_metrics(stats_from_stored(stored), registry, keep_order=True)
    return score_assets(metrics, score)


def rescore_from_stats(stored: DataFrame, registry: DataFrame, score: ScoreSettings = ScoreSettings()) -> DataFrame:
    """The ranked table computed from stored sums alone, without readings."""
    return ranked_table(rank_scored(scored_from_stored(stored, registry, score)))


def tier_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Tier of each asset before and after, and whether it changed.

    Both inputs are scored assets; an asset missing on one side has a null
    tier there, which counts as a change.
    """
    before = previous.select(*KEY, F.col("severity_tier").alias("previous_tier"))
    after = current.select(*KEY, F.col("severity_tier").alias("current_tier"))
    both = before.join(after, KEY, "full_outer")
    changed = ~F.col("previous_tier").eqNullSafe(F.col("current_tier"))
    return both.select(*KEY, "previous_tier", "current_tier", changed.alias("changed"))
