"""Distance groups and density clusters against brute force; all points are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from luxrank.operators.fault_groups import fault_groups
from luxrank.operators.lit_areas import unlisted_lit_areas
from luxrank.operators.proximity import connected, count_around, mutual_cell_edge_m

FOOT = 0.3048 / 6_371_000 * 180 / math.pi  # degrees of latitude


def _feet(p, q):
    (a, b), (c, d) = p, q
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * math.asin(min(math.sqrt(h), 1)) * 6_371_000 / 0.3048


def _groups(points, distance):
    group = list(range(len(points)))
    for i, p in enumerate(points):
        for j, q in enumerate(points[:i]):
            if group[i] != group[j] and _feet(p, q) <= distance:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


def _points(rng, n, spread_ft):
    """Scattered points around a few places, a long chain, points across the ±180° line and at a pole."""
    places = [(0.0, 0.0), (40.0, -75.0), (0.0, 180.0), (89.9999, 10.0)]
    for i in range(n):
        lat, lon = places[i % len(places)]
        lat = min(lat + rng.uniform(-spread_ft, spread_ft) * FOOT, 90.0)
        lon = lon + rng.uniform(-spread_ft, spread_ft) * FOOT
        yield lat, lon - 360 if lon > 180 else lon


def test_fault_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    points = [*_points(rng, 120, 1_500), *((10 + i * 290 * FOOT, 20.0) for i in range(40)), *[(10.0, 21.0)] * 5]
    rows = [("s", str(i), rng.choice(["Critical", "High"]), lat, lon, 1, "f", (i * 7) % 1000) for i, (lat, lon) in enumerate(points)]
    assets = spark.createDataFrame(
        rows, "asset_source string, asset_id string, severity_tier string, asset_latitude double, asset_longitude double, "
        "layer_no int, source_file string, source_row bigint")
    priority = assets.drop("layer_no", "source_file", "source_row")
    for distance in (300.0, 700.0):
        group = _groups(points, distance)
        found = {int(r.asset_id): r for r in fault_groups(priority, assets, distance).collect()}
        assert len(found) == len(points)
        for i in range(len(points)):
            members = [j for j in range(len(points)) if group[j] == group[i]]
            first = min(members, key=lambda j: rows[j][7])
            critical = sum(rows[j][2] == "Critical" for j in members)
            assert (found[i].group_asset_id, found[i].group_size, found[i].group_critical_assets) == (str(first), len(members), critical)
    assert fault_groups(priority.limit(0), assets).count() == 0


def test_lit_areas_equal_brute_force(spark):
    rng = random.Random(2)
    points = [*_points(rng, 700, 260), *[(0.0, 0.0)] * 30, *[(5.0, 5.0)] * 19, *[(6.0, 6.0)] * 20]
    rows = [(lat, lon, rng.uniform(1, 9), int(rng.random() < 0.1)) for lat, lon in points]
    bright = [r for r in rows if r[3] == 0]
    dense = [r for r in bright if sum(_feet(r[:2], q[:2]) <= 100 for q in bright) >= 20]
    expected = {}
    for r, group in zip(dense, _groups([r[:2] for r in dense], 100)):
        expected.setdefault(group, []).append(r)
    table = spark.createDataFrame(rows, "Latitude double, Longitude double, Lux_mean_capped double, low_performance bigint")
    found = sorted(tuple(r) for r in unlisted_lit_areas(table).collect())
    summary = []
    for group in expected.values():
        lat, lon, lux, _ = zip(*group)
        n = len(group)
        summary.append((n, sum(lat) / n, sum(lon) / n, min(lat), max(lat), min(lon), max(lon), sum(lux) / n))
    assert len(found) == len(summary) > 3
    for a, b in zip(found, sorted(summary)):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_count_around_equals_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, lat, lon, rng.randrange(1, 5)) for i, (lat, lon) in enumerate(_points(rng, 300, 400))]
    table = spark.createDataFrame(rows, "id int, Latitude double, Longitude double, n bigint").repartition(3)
    found = {r.id: r.near for r in count_around(table, "n", F.col("id") % 2 == 0, 100.0).collect()}
    assert found == {i: sum(q[3] for q in rows if _feet((lat, lon), q[1:3]) <= 100) for i, lat, lon, _ in rows if i % 2 == 0}


def test_connected_chain_ring_and_no_links(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 102), (102, 101), (101, 100), (7, 7), (205, 201), (201, 209), (209, 200)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 103)}, **{i: 200 for i in (200, 201, 205, 209)}}
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_short_distances_are_refused():
    with pytest.raises(ValueError):
        mutual_cell_edge_m(20)
