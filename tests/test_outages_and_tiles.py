"""Outage episodes and map tiles on small inputs worked out by hand."""

from __future__ import annotations

import datetime as dt

from luxrank.operators.outages import outage_episodes
from luxrank.operators.tiles import light_level_tiles


def _day(day: int) -> dt.date:
    return dt.date(2026, 3, day)


def test_lit_nights_end_an_outage_and_missing_nights_do_not(spark):
    rows = [
        # Night of 1 March: captured before and after midnight, half of it low.
        ("a", "2026-03-01 12:00:00", 1), ("a", "2026-03-02 11:59:59", 0),
        # Nothing on the next two nights, then dark, lit, and dark again.
        ("a", "2026-03-04 23:00:00", 1), ("a", "2026-03-05 23:00:00", 0), ("a", "2026-03-07 01:00:00", 1),
        ("a", None, 0),
        ("b", "2026-03-01 23:00:00", 0),
    ]
    matches = spark.createDataFrame(rows, "asset_id string, at string, low_performance bigint").selectExpr(
        "'city_streetlight' AS asset_source", "asset_id", "CAST(at AS timestamp) AS captured_at", "low_performance"
    )
    found = sorted(tuple(r)[1:] for r in outage_episodes(matches).collect())
    assert found == [("a", _day(1), _day(4), 2, 3, _day(5)), ("a", _day(6), _day(6), 1, 1, None)]


def test_tiles_at_the_edges_and_sums_over_zoom_levels(spark):
    rows = [(0.0, 0.0, 2.0, 1), (0.0, 180.0, 4.0, 0), (0.0, -180.0, 6.0, 1), (85.06, 0.0, 1.0, 1), (-33.9, 151.2, 3.0, 0)]
    clean = spark.createDataFrame(
        rows, "Latitude double, Longitude double, Lux_mean_capped double, low_performance bigint"
    )
    tiles = {tuple(r)[:3]: tuple(r)[3:] for r in light_level_tiles(clean).collect()}
    assert tiles[10, 512, 512] == (1, 1, 1.0, 2.0)
    assert tiles[18, 0, 1 << 17] == (2, 1, 0.5, 5.0)
    assert len(tiles) == 3 * 9
    for (zoom, x, y), (count, low, *_) in tiles.items():
        if zoom < 18:
            below = [tiles.get((zoom + 1, 2 * x + i, 2 * y + j), (0, 0)) for i in (0, 1) for j in (0, 1)]
            assert (count, low) == (sum(t[0] for t in below), sum(t[1] for t in below))
