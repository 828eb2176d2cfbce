"""Nearest-asset matching, per-asset sums, flags, tiers and ranking."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from luxrank.operators import nearest, readings, registry, reports, scoring, stats
from luxrank.settings import ScoreSettings
from luxrank.sources.layers import STREETLIGHT_LAYER, TRAFFIC_LAYER
from tests import builders as B


def _match(spark, assets, points, tolerance=100.0, broadcast=True):
    layers = [(B.streetlights(spark, assets), STREETLIGHT_LAYER), (B.traffic(spark, []), TRAFFIC_LAYER)]
    reg = registry.build_registry(layers)
    index = nearest.build_cell_index(reg, tolerance, broadcast=broadcast)
    raw = B.readings(spark, [(str(a), str(b), "1", "1", "0") for a, b in points])
    typed = readings.typed_readings(raw)
    return reg, index, typed, nearest.nearest_join(typed, index, tolerance)


@pytest.mark.parametrize(
    "asset, point, expected",
    [
        ((0.0, 0.0), (0.0001, 0.0), 36.4813),
        ((0.0, 0.0), (0.000274, 0.0), 99.9587),
        ((0.0, 179.9999), (0.0, -179.9999), 72.9626),
        ((89.9999, 0.0), (89.9999, 180.0), 72.9626),
    ],
)
def test_known_distances(spark, asset, point, expected):
    _, _, _, matches = _match(spark, [("1", *asset)], [point])
    rows = matches.collect()
    assert len(rows) == 1
    assert rows[0].matched_distance_ft == pytest.approx(expected, abs=1e-4)


def test_just_outside_is_unmatched(spark):
    _, index, typed, matches = _match(spark, [("1", 0.0, 0.0)], [(0.000275, 0.0)])
    assert matches.count() == 0
    assert nearest.unmatched_readings(typed, index).count() == 1


def test_co_located_assets_earliest_wins_and_repeats_count(spark):
    reg, _, _, matches = _match(spark, [("a", 1.0, 1.0), ("b", 1.0, 1.0)], [(1.00001, 1.0), (1.00001, 1.0)])
    assert {r.asset_id for r in matches.collect()} == {"a"}
    sums = stats.asset_stats(matches).collect()
    assert [(r.asset_id, r.observation_count) for r in sums] == [("a", 2)]
    shadow = registry.co_located_assets(reg).collect()
    assert [(r.shadowed_id, r.first_id) for r in shadow] == [("b", "a")]


def _brute_force(assets, points, tolerance):
    out = []
    for lat, lon in points:
        best = None
        for order, (aid, alat, alon) in enumerate(assets):
            p1, p2 = math.radians(lat), math.radians(alat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                (math.radians(alon) - math.radians(lon)) / 2
            ) ** 2
            d = 2 * math.asin(min(1.0, math.sqrt(h))) * 6371000.0 / 0.3048
            if d <= tolerance and (best is None or (d, order) < best[:2]):
                best = (d, order, aid)
        if best:
            out.append((best[2], best[0]))
    return sorted(out)


coordinate = st.tuples(st.floats(-0.0005, 0.0005), st.floats(-0.0005, 0.0005))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    anchor=st.sampled_from([(0.0, 0.0), (38.4, -121.9), (0.0, 179.9998), (89.9997, 10.0), (-45.0, -180.0)]),
    asset_offsets=st.lists(coordinate, min_size=1, max_size=6),
    point_offsets=st.lists(coordinate, min_size=1, max_size=12),
    broadcast=st.booleans(),
)
def test_nearest_join_equals_brute_force(spark, anchor, asset_offsets, point_offsets, broadcast):
    def place(off):
        lat = max(-90.0, min(90.0, anchor[0] + off[0]))
        lon = anchor[1] + off[1]
        lon = lon - 360.0 if lon > 180.0 else lon + 360.0 if lon < -180.0 else lon
        return lat, lon

    assets = [(str(i), *place(o)) for i, o in enumerate(asset_offsets)]
    points = [place(o) for o in point_offsets]
    # A repeated reading and one placed exactly on an asset.
    points += [points[0], assets[0][1:]]
    _, _, _, matches = _match(spark, assets, [(repr(a), repr(b)) for a, b in points], 100.0, broadcast)
    got = sorted((r.asset_id, r.matched_distance_ft) for r in matches.collect())
    want = _brute_force(assets, points, 100.0)
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, d1), (_, d2) in zip(got, want):
        assert d1 == pytest.approx(d2, rel=1e-9, abs=1e-9)


def _metrics(spark, counts):
    """Metrics rows built from (id, low, total) triples."""
    rows = [
        ("city_streetlight", aid, 1.0, 1.0, total, low, low / total, 1.0, 1.0 + i, 10.0, 1, "f", i)
        for i, (aid, low, total) in enumerate(counts)
    ]
    schema = (
        "asset_source string, asset_id string, asset_latitude double, asset_longitude double, "
        "observation_count bigint, low_performance_count bigint, pct_low_performance double, "
        "mean_lux_mean double, mean_lux_mean_capped double, mean_matched_distance_ft double, "
        "layer_no int, source_file string, source_row bigint"
    )
    df = spark.createDataFrame(rows, schema)
    for name in stats.ATTRIBUTES:
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df.withColumn("LASTUPDATE", F.lit(None).cast("timestamp")).withColumn(
        "power_wattage", F.lit(None).cast("double")
    )


def test_tier_edges_and_ranking(spark):
    m = _metrics(
        spark,
        [("a", 10, 20), ("b", 9, 20), ("c", 6, 20), ("d", 5, 20), ("e", 3, 20), ("f", 2, 20), ("g", 19, 19)],
    )
    ranked = scoring.rank_scored(scoring.score_assets(m)).orderBy("rank_overall").collect()
    assert [(r.asset_id, r.severity_tier, r.asset_flag) for r in ranked] == [
        ("a", "Critical", True),
        ("b", "High", True),
        ("c", "High", True),
        ("d", "Moderate", False),
        ("e", "Moderate", False),
        ("f", "Low", False),
        ("g", "Insufficient data", False),
    ]
    assert [r.rank_overall for r in ranked] == list(range(1, 8))


def test_moving_threshold_keeps_fixed_cuts(spark):
    m = _metrics(spark, [("a", 11, 20), ("b", 2, 20)])
    high = {r.asset_id: (r.severity_tier, r.asset_flag) for r in scoring.score_assets(m, ScoreSettings(asset_flag_threshold=0.6)).collect()}
    assert high["a"] == ("Critical", False)
    low = {r.asset_id: (r.severity_tier, r.asset_flag) for r in scoring.score_assets(m, ScoreSettings(asset_flag_threshold=0.1)).collect()}
    assert low["b"] == ("High", True)


def test_nothing_flagged_gives_empty_shortlist_and_rank_one_example(spark):
    m = _metrics(spark, [("a", 1, 20), ("b", 0, 20)])
    ranked = scoring.ranked_table(scoring.rank_scored(scoring.score_assets(m)))
    assert reports.top_assets(ranked).count() == 0
    assert reports.chart_series(ranked).count() == 0
    assert reports.example_asset(ranked).first()["rank"] == 1
    assert reports.map_center(reports.priority_assets(ranked)).first().center_latitude is None


def test_ranking_is_split_across_partitions(spark):
    rows = [(str(i), i % 7, 20) for i in range(400)]
    m = _metrics(spark, rows).repartition(5)
    ranked = scoring.rank_scored(scoring.score_assets(m))
    ranks = sorted(r.rank_overall for r in ranked.collect())
    assert ranks == list(range(1, 401))
    ordered = ranked.orderBy("rank_overall").collect()
    keys = [(r.severity_rank, -r.pct_low_performance, r.mean_lux_mean_capped) for r in ordered]
    assert keys == sorted(keys)


def test_popup_decimals_are_correctly_rounded(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (28.125,), (2.675,), (1234567.891,)], "x double")
    got = [r[0] for r in df.select(reports.fixed_decimals(F.col("x"), 2)).collect()]
    assert got == [f"{v:.2f}" for v in (1.005, 0.125, 28.125, 2.675, 1234567.891)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_hot_asset_with_a_third_of_the_readings(spark, broadcast):
    assets = [(str(i), 10.0 + i * 0.001, 20.0) for i in range(30)]
    spread = [(10.0 + (i % 30) * 0.001 + 0.00001, 20.0) for i in range(600)]
    parked = [(10.0 + 0.00002, 20.0)] * 300  # made-up parked sensor beside asset "0"
    _, _, _, matches = _match(spark, assets, [(repr(a), repr(b)) for a, b in spread + parked], 100.0, broadcast)
    counts = {r.asset_id: r.observation_count for r in stats.asset_stats(matches).collect()}
    assert counts["0"] == 320
    assert sum(counts.values()) == 900
    assert all(counts[str(i)] == 20 for i in range(1, 30))
