"""Passes: one sensor unit's successive readings of one light, joined into single observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxrank.operators.registry import KEY

DEFAULT_MAX_GAP_S = 300.0
BLOCK_MICROS = 3_600_000_000
# Readings that one task sorts and joins into passes: some 200 MB of its memory.
READINGS_PER_TASK = 300_000


def _joined(pieces: DataFrame, keys: list[str], max_gap_micros: int, tasks: int | None) -> DataFrame:
    """The pieces of each key, those joined that follow each other within the gap."""
    if tasks:
        pieces = pieces.repartition(tasks, *keys)
    in_order = Window.partitionBy(*keys).orderBy("first")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > max_gap_micros, F.lit(True))
    return (
        pieces.withColumn("opens", opens)
        .withColumn("run", F.count_if("opens").over(in_order))
        .groupBy(*keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(c).alias(c) for c in ("reading_count", "low_performance_count", "lux")),
        )
        .drop("run")
    )


def survey_passes(matches: DataFrame, max_gap_seconds: float = DEFAULT_MAX_GAP_S, tasks: int | None = None) -> DataFrame:
    """The passes of each sensor unit by each light, so that a parked vehicle counts once.

    A pass is a longest run of a unit's readings of one light in which each
    follows the one before by at most ``max_gap_seconds``. Matches without a
    unit or a capture time are left out.

    A unit can stand under one light for much of a survey. Its readings are
    therefore joined within each hour first, and only the pieces of every hour
    are joined over the whole survey. ``tasks`` is the number of tasks that share
    the readings; given in proportion to them (see ``READINGS_PER_TASK``), it
    keeps the memory of a task the same however long the survey. Without it the
    session's shuffle settings decide.
    """
    pair = ["device_id", *KEY]
    gap = round(max_gap_seconds * 1_000_000)
    time = F.unix_micros("captured_at")
    times = matches.where(F.col("device_id").isNotNull() & F.col("captured_at").isNotNull()).select(
        *pair,
        time.alias("first"),
        time.alias("last"),
        F.floor(time / BLOCK_MICROS).alias("block"),
        F.lit(1).cast("long").alias("reading_count"),
        F.col("low_performance").alias("low_performance_count"),
        F.col("Lux_mean_capped").alias("lux"),
    )
    passes = _joined(_joined(times, [*pair, "block"], gap, tasks), pair, gap, tasks)
    return passes.select(
        *pair,
        F.timestamp_micros("first").alias("started_at"),
        F.timestamp_micros("last").alias("ended_at"),
        "reading_count",
        F.col("low_performance_count").cast("long").alias("low_performance_count"),
        (F.col("lux") / F.col("reading_count")).alias("mean_lux_mean_capped"),
    )
