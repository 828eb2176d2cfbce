"""Exact nearest-asset matching of readings, on a grid of 3-D cells.

A reading is matched to the registry asset at the smallest great-circle
distance, over both layers, when that distance is within the tolerance;
among equal distances the earliest asset in registry order wins.

Spark has no spatial join, and a distance-only join would be a nested loop.
Instead every asset is copied into each grid cell its tolerance box touches
(at most 8, since the cell edge is twice the tolerance), the copies are
grouped into one candidate array per cell, and every reading joins the one
cell that holds it: a plain equi-join on a long key. Candidates are scored
with array functions in the same projection, so readings are never grouped
or shuffled for the match; with a small registry the cell table is
broadcast and the whole match is a map-side stage.

Assets standing exactly where an earlier asset stands are removed before the
cells are built: they lose every distance tie and can never be matched. This
keeps candidate arrays bounded even when many inventory rows share one
position, such as (0, 0) fixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.functions.geo import (
    axis_index,
    cell_edge_m,
    cell_of,
    haversine_from_radians,
    pack_cell,
    search_radius_m,
    unit_vector_m,
)
from luxrank.operators.readings import rows_where
from luxrank.session import broadcast_limit, write_and_read

# Rough bytes per candidate entry besides its text fields.
_ENTRY_BYTES = 96
# Most cells one asset can be copied into.
_MAX_COPIES = 8
# Keys that a cell's readings are dealt to in a stream with a large registry.
STREAM_SALTS = 16


@dataclass(frozen=True)
class CellIndex:
    """Candidate assets per grid cell, and how to join readings to it."""

    cells: DataFrame
    edge_m: float
    broadcast: bool


def visible_assets(registry: DataFrame) -> DataFrame:
    """Registry assets that can win a match: the earliest asset at each exact position."""
    order = F.struct("layer_no", "source_file", "source_row", "asset_source", "asset_id")
    first = registry.groupBy("asset_latitude", "asset_longitude").agg(F.min(order).alias("_a"))
    return first.select("asset_latitude", "asset_longitude", "_a.*")


def _axis_range(coord: Column, pad: float, edge: float) -> Column:
    return F.sequence(axis_index(coord - F.lit(pad), edge), axis_index(coord + F.lit(pad), edge))


def asset_cells(registry: DataFrame, max_distance_ft: float) -> DataFrame:
    """One row per grid cell: the candidate assets whose tolerance box touches it."""
    edge = cell_edge_m(max_distance_ft)
    pad = search_radius_m(max_distance_ft)
    assets = visible_assets(registry)
    phi = F.radians("asset_latitude")
    x, y, z = unit_vector_m(F.col("asset_latitude"), F.col("asset_longitude"))
    entry = F.struct(
        phi.alias("phi"),
        F.radians("asset_longitude").alias("lam"),
        F.cos(phi).alias("cos_phi"),
        F.col("layer_no"),
        F.col("source_file"),
        F.col("source_row"),
        F.col("asset_source"),
        F.col("asset_id"),
    ).alias("entry")
    copies = (
        assets.select(entry, x.alias("x"), y.alias("y"), z.alias("z"))
        .select("entry", "y", "z", F.explode(_axis_range(F.col("x"), pad, edge)).alias("ix"))
        .select("entry", "z", "ix", F.explode(_axis_range(F.col("y"), pad, edge)).alias("iy"))
        .select("entry", "ix", "iy", F.explode(_axis_range(F.col("z"), pad, edge)).alias("iz"))
    )
    keyed = copies.select(pack_cell(F.col("ix"), F.col("iy"), F.col("iz")).alias("_cell"), "entry")
    return keyed.groupBy("_cell").agg(F.collect_list("entry").alias("_candidates"))


def registry_size_columns() -> list[Column]:
    """Row count ``n`` and text length ``t`` of a registry, for the size estimate."""
    text = F.length("asset_id") + F.length("source_file") + F.length("asset_source")
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(text), F.lit(0)).alias("t")]


def cell_bytes_estimate(rows: int, text_bytes: int) -> int:
    """Upper estimate of the cell table size for a registry of this size."""
    return _MAX_COPIES * (rows * _ENTRY_BYTES + text_bytes)


def estimated_cell_bytes(registry: DataFrame) -> int:
    """Upper estimate of the cell table size, from one pass over the registry."""
    row = registry.agg(*registry_size_columns()).first()
    return cell_bytes_estimate(int(row["n"] or 0), int(row["t"] or 0))


def build_cell_index(
    registry: DataFrame,
    max_distance_ft: float,
    broadcast: bool | None = None,
    broadcast_limit_bytes: int | None = None,
) -> CellIndex:
    """Cell table for a registry; broadcast only when its checked size is small.

    The limit defaults to the session's broadcast limit (see
    ``broadcast_limit``). Above it, readings are shuffled on the cell key into
    a shuffled hash join that builds on the cell table.
    """
    if broadcast is None:
        limit = broadcast_limit(registry.sparkSession) if broadcast_limit_bytes is None else broadcast_limit_bytes
        broadcast = estimated_cell_bytes(registry) <= limit
    cells = asset_cells(registry, max_distance_ft)
    # Only a join whose sides come straight from a shuffle can have its hot
    # keys split, so the grouped cells are written before they are joined.
    return CellIndex(cells if broadcast else write_and_read(cells, "asset-cells"), cell_edge_m(max_distance_ft), broadcast)


def _winner(lat: Column, lon: Column, max_distance_ft: float) -> Column:
    """The nearest candidate within the tolerance as a one-element array, or empty.

    ``lat`` and ``lon`` are the reading's position in radians and ``_r_cos``
    the cosine of its latitude, computed once per reading outside the lambda.

    Candidates are scored as (distance, registry order, source, id) structs,
    so the smallest struct is the nearest asset with ties going to the
    earliest in registry order.
    """
    phi_r, lam_r, cos_r = lat, lon, F.col("_r_cos")

    def score(a: Column) -> Column:
        distance = haversine_from_radians(phi_r, lam_r, cos_r, a["phi"], a["lam"], a["cos_phi"])
        return F.struct(
            distance.alias("matched_distance_ft"),
            a["layer_no"].alias("_layer_no"),
            a["source_file"].alias("_source_file"),
            a["source_row"].alias("_source_row"),
            a["asset_source"].alias("asset_source"),
            a["asset_id"].alias("asset_id"),
        )

    scored = F.transform("_candidates", score)
    within = F.filter(scored, lambda s: s["matched_distance_ft"] <= F.lit(float(max_distance_ft)))
    return F.array_compact(F.array(F.array_min(within)))


def match_readings(
    readings: DataFrame,
    index: CellIndex,
    max_distance_ft: float,
    lat: str = "Latitude",
    lon: str = "Longitude",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add ``asset_source``, ``asset_id`` and ``matched_distance_ft`` to readings.

    Without ``keep_unmatched`` only matched readings remain. With it, every
    reading remains, ``_matched`` tells which are matched, and the asset
    columns of the others are null. Readings with a null position never match.

    The join is a left join and the winner is unpacked with a generator,
    which yields no row for a reading without one. There is no filter for
    Spark to push below the match, so the candidate scoring and the cell
    key are evaluated once per reading, after any repartitioning.
    """
    cells = index.cells.hint("broadcast") if index.broadcast else index.cells.hint("shuffle_hash")
    cell = cell_of(F.col(lat), F.col(lon), index.edge_m)
    keys = ["_cell"]
    if not index.broadcast:
        # Cells are never negative: readings without a position spread over keys that match none.
        cell = F.coalesce(cell, -1 - F.pmod(F.xxhash64(*readings.columns), F.lit(1 << 20)))
    keyed = readings.withColumn("_cell", cell)
    if not index.broadcast and readings.isStreaming:
        # Streams do not split hot keys at run time, so each cell gets several.
        keys.append("_salt")
        keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(*readings.columns), F.lit(STREAM_SALTS)).cast("int"))
        cells = index.cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))).hint("shuffle_hash")
    joined = keyed.join(cells, on=keys, how="left")
    unpack = F.inline_outer if keep_unmatched else F.inline
    kept = [c for c in joined.columns if c not in ("_cell", "_salt", "_candidates")]
    joined = joined.withColumns({"_r_phi": F.radians(lat), "_r_lam": F.radians(lon)})
    joined = joined.withColumn("_r_cos", F.cos("_r_phi"))
    winner = _winner(F.col("_r_phi"), F.col("_r_lam"), max_distance_ft)
    out = joined.select(*kept, unpack(winner))
    out = out.drop("_layer_no", "_source_file", "_source_row")
    if keep_unmatched:
        out = out.withColumn("_matched", F.col("asset_id").isNotNull())
    return out


NEAREST_JOIN_COLUMNS = [
    "asset_source",
    "asset_id",
    "Latitude",
    "Longitude",
    "Lux_mean",
    "Lux_mean_capped",
    "low_performance",
    "matched_distance_ft",
    "upload_batch",
    "received_at",
]


def match_typed(typed: DataFrame, index: CellIndex, max_distance_ft: float, keep_unmatched: bool = False) -> DataFrame:
    """Match typed readings (see ``typed_readings``); ineligible rows never match.

    Ineligible rows get no position, so they find no cell: the inner join
    drops them and no filter is needed ahead of the match.
    """
    elig = F.col("_eligible")
    positioned = typed.withColumns(
        {"_m_lat": F.when(elig, F.col("Latitude")), "_m_lon": F.when(elig, F.col("Longitude"))}
    )
    matched = match_readings(positioned, index, max_distance_ft, "_m_lat", "_m_lon", keep_unmatched)
    return matched.drop("_m_lat", "_m_lon")


def nearest_join(typed: DataFrame, index: CellIndex, max_distance_ft: float = 100.0) -> DataFrame:
    """Each eligible reading with its nearest asset within the tolerance."""
    return match_typed(typed, index, max_distance_ft).select(*NEAREST_JOIN_COLUMNS)


def unmatched_readings(typed: DataFrame, index: CellIndex, max_distance_ft: float = 100.0) -> DataFrame:
    """Eligible readings with no asset within the tolerance."""
    annotated = match_typed(typed, index, max_distance_ft, keep_unmatched=True)
    columns = [c for c in typed.columns if c != "_eligible"]
    flagged = annotated.withColumn("_unmatched", F.col("_eligible") & ~F.col("_matched"))
    return rows_where(flagged, "_unmatched", columns)
