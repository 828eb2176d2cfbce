"""Survey passes and hot spots against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from luxrank.operators.hot_spots import low_light_hot_spots
from luxrank.operators.passes import survey_passes

KINDS = "asset_source string, asset_id string, "


def test_passes_span_hours_and_other_lights(spark):
    rng = random.Random(3)
    # Seconds from an hour's start: gaps of exactly 300 s, of more, repeated times and a parked unit.
    times = {("u", "a"): [0, 300, 600, 901, 901], ("u", "b"): [10], ("v", "a"): [i * 200 for i in range(60)]}
    times["w", "a"] = [rng.randrange(40_000) for _ in range(200)]
    rows = [("s", a, u, 1_772_359_200 + t, t % 2, float(t)) for (u, a), seconds in times.items() for t in seconds]
    rows += [("s", "a", None, 1_772_359_200, 1, 1.0), ("s", "a", "u", None, 1, 1.0)]
    rng.shuffle(rows)
    matches = spark.createDataFrame(rows, KINDS + "device_id string, t bigint, low_performance bigint, Lux_mean_capped double")
    matches = matches.selectExpr("*", "timestamp_seconds(t) AS captured_at")
    found = survey_passes(matches)

    expected = []
    for (unit, asset), seconds in times.items():
        runs: list[list[int]] = []
        for t in sorted(seconds):
            if runs and t - runs[-1][-1] <= 300:
                runs[-1].append(t)
            else:
                runs.append([t])
        expected += [(unit, asset, r[0], r[-1], len(r), sum(t % 2 for t in r), pytest.approx(sum(r) / len(r))) for r in runs]
    start = "unix_seconds(started_at) - 1772359200", "unix_seconds(ended_at) - 1772359200"
    got = found.selectExpr("device_id", "asset_id", *start, "reading_count", "low_performance_count", "mean_lux_mean_capped")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected, key=lambda r: r[:3])
    # The readings are dealt to as many tasks as asked for, whatever the session's settings.
    shared = survey_passes(matches, tasks=13)
    assert shared.rdd.getNumPartitions() == 13
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, found.collect()))


def _feet(p, q):
    phi1, lam1, phi2, lam2 = map(math.radians, (*p, *q))
    h = math.sin((phi2 - phi1) / 2) ** 2 + math.cos(phi1) * math.cos(phi2) * math.sin((lam2 - lam1) / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(h))) * 6_371_000 / 0.3048


def _metrics(spark, rows):
    return spark.createDataFrame(
        rows, KINDS + "asset_latitude double, asset_longitude double, pct_low_performance double, observation_count bigint"
    )


def test_hot_spots_equal_all_pairs(spark):
    rng = random.Random(5)
    places = [(rng.uniform(40, 40.02), rng.uniform(179.99, 180.01)) for _ in range(150)] + [(0.0, 0.0)] * 40
    places = [(lat, lon if lon <= 180 else lon - 360) for lat, lon in places]
    rows = [("s", str(i), *p, rng.choice([0.0, 0.25, 1.0]), 20) for i, p in enumerate(places)]
    found = {r.asset_id: r for r in low_light_hot_spots(_metrics(spark, [*rows, ("s", "few", 0.0, 0.0, 1.0, 19)])).collect()}
    assert len(found) == len(rows)
    shares, n = [r[4] for r in rows], len(rows)
    mean = sum(shares) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in shares) / n)
    for i, p in enumerate(places):
        near = [x for q, x in zip(places, shares) if _feet(p, q) <= 1000]
        k, row = len(near), found[str(i)]
        assert (row.neighbour_count, row.neighbour_mean_pct_low) == (k, pytest.approx(sum(near) / k))
        assert row.z_score == pytest.approx(k * (sum(near) / k - mean) / (sd * math.sqrt((n * k - k * k) / (n - 1))), abs=1e-9)


@pytest.mark.parametrize("rows", [[], [("s", "a", 1.0, 1.0, 0.5, 20)], [("s", x, float(x), 1.0, 0.1, 20) for x in "123"]])
def test_hot_spots_without_a_comparison(spark, rows):
    found = low_light_hot_spots(_metrics(spark, rows)).collect()
    assert [r.z_score for r in found] == [None] * len(rows)
