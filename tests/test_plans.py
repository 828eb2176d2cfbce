"""Plan shapes of the match, and the additivity of per-asset sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from luxrank.operators import nearest, stats
from luxrank.plans.prioritize import Prioritization
from tests.compare import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_plan_has_no_pairwise_join_or_python(spark, sf001):
    for broadcast, join in ((True, "BroadcastHashJoin"), (False, "ShuffledHashJoin")):
        run = Prioritization(*_inputs(spark, sf001), broadcast=broadcast)
        plan = _plan(nearest.nearest_join(run.typed, run.index, run.tolerance))
        assert join in plan
        for bad in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "SortMergeJoin"):
            assert bad not in plan


def test_match_reads_only_needed_columns(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    plan = _plan(run.stats.select("observation_count")) + _plan(run.matches.select("asset_id"))
    scans = [line for line in plan.split("\n") if "lux_readings" in line]
    assert scans and all("sensor_note" not in line and "device_id" not in line for line in scans)


def _inputs(spark, folder):
    run = Prioritization.from_folder(spark, folder)
    return run.raw_readings, run.streetlights, run.traffic, run.expectations


def test_sums_over_any_split_add_up(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    matches = run.matches
    first = matches.filter(F.col("received_at") < F.lit("2026-04-15").cast("timestamp"))
    second = matches.filter(F.col("received_at") >= F.lit("2026-04-15").cast("timestamp"))
    merged = stats.merge_stats(stats.asset_stats(first), stats.asset_stats(second))
    whole = stats.asset_stats(matches)
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in whole.collect()], whole.columns)
