"""Points joined into groups by distance: chains of near points of any length.

The sphere is cut into 3-D cells so small that all points of a cell lie within
the distance of each other. A cell is then one node of the link graph, however
many points it holds, and only cells at most two apart can be linked. Two of
them are held against each other once, and the search ends at the first pair of
points that is near enough. Poles and the ±180° line need no special case.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.functions.geo import (
    MIN_CELL_EDGE_M,
    axis_index,
    cell_of,
    haversine_from_radians,
    pack_cell,
    search_radius_m,
    unit_vector_m,
)
from luxrank.session import write_and_read
from luxrank.settings import EARTH_RADIUS_M, METRES_PER_FOOT


def mutual_cell_edge_m(distance_ft: float) -> float:
    """Edge of the largest cells in which every point is within the distance of every other."""
    half = min(distance_ft * METRES_PER_FOOT / (2 * EARTH_RADIUS_M), math.pi / 2)
    edge = 2 * EARTH_RADIUS_M * math.sin(half) / math.sqrt(3) * (1 - 1e-9)
    if edge < MIN_CELL_EDGE_M:
        raise ValueError(f"distances under {math.ceil(MIN_CELL_EDGE_M * math.sqrt(3) / METRES_PER_FOOT)} ft are not supported")
    return edge


def mutual_cell(lat: str, lon: str, distance_ft: float) -> Column:
    """The cell of a point, see ``mutual_cell_edge_m``."""
    return cell_of(F.col(lat), F.col(lon), mutual_cell_edge_m(distance_ft))


def point(lat: str, lon: str) -> list[Column]:
    """A position in the form that distances are computed from."""
    return [F.radians(lat).alias("phi"), F.radians(lon).alias("lam"), F.cos(F.radians(lat)).alias("cos_phi")]


def within(p: Column, q: Column, distance_ft: float) -> Column:
    """Whether two points (see ``point``) are at most the distance apart."""
    apart = haversine_from_radians(p["phi"], p["lam"], p["cos_phi"], q["phi"], q["lam"], q["cos_phi"])
    return apart <= F.lit(float(distance_ft))


def count_around(positions: DataFrame, weight: str, counted: Column, distance_ft: float) -> DataFrame:
    """The ``counted`` positions with ``near``: the summed weight of all positions within the distance, their own included.

    The sphere is cut into blocks three distances wide. A position is sent to the
    block that holds it and to those within the distance, a few at most, so each
    block counts for its own positions without asking its neighbours.
    """
    reach = search_radius_m(distance_ft)
    edge = max(3 * reach, MIN_CELL_EDGE_M)
    axes = dict(zip("xyz", unit_vector_m(F.col("Latitude"), F.col("Longitude"))))
    copies = positions.withColumns({**axes, "counted": counted})
    for axis in axes:
        touched = F.sequence(axis_index(F.col(axis) - reach, edge), axis_index(F.col(axis) + reach, edge))
        copies = copies.withColumn(f"i{axis}", F.explode(touched))
    at_home = F.col("counted")
    for axis in axes:
        at_home = at_home & (F.col(f"i{axis}") == axis_index(F.col(axis), edge))
    entry = F.struct(*point("Latitude", "Longitude"), F.col(weight).alias("weight"), F.when(at_home, F.struct(*positions.columns)).alias("own"))
    blocks = copies.groupBy(pack_cell(F.col("ix"), F.col("iy"), F.col("iz")).alias("block")).agg(F.collect_list(entry).alias("points"))

    def near(p: Column) -> Column:
        # The difference in latitude alone rules most positions out.
        level = F.lit(reach / EARTH_RADIUS_M)
        around = F.filter("points", lambda q: (F.abs(q["phi"] - p["phi"]) <= level) & within(p, q, distance_ft))
        return F.aggregate(around, F.lit(0).cast("long"), lambda total, q: total + q["weight"])

    own = F.filter("points", lambda p: p["own"].isNotNull())
    found = F.transform(own, lambda p: F.struct(*(p["own"][c].alias(c) for c in positions.columns), near(p).alias("near")))
    return blocks.select(F.inline(found))


def near_cells(cells: DataFrame, others: DataFrame, both_ways: bool) -> DataFrame:
    """Pairs ``a`` of ``cells`` and ``b`` of ``others`` whose points can be within the distance.

    A cell is not paired with itself. Unless ``both_ways``, each pair comes once.
    """
    def key(x: int, y: int, z: int) -> Column:
        return pack_cell(F.lit(x), F.lit(y), F.lit(z))

    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0) or (both_ways and s != (0, 0, 0))]
    offsets = F.array(*(key(*s) - key(0, 0, 0) for s in steps))
    around = cells.select(F.col("cell").alias("a"), F.explode(F.transform(offsets, lambda o: F.col("cell") + o)).alias("b"))
    return around.join(others.select(F.col("cell").alias("b")), "b")


def linked_cells(cells: DataFrame, distance_ft: float) -> DataFrame:
    """Pairs of cells that hold two points within the distance; ``cells`` has ``cell`` and its ``points``."""
    pairs = near_cells(cells, cells, both_ways=False)
    found = F.exists("points_a", lambda p: F.exists("points_b", lambda q: within(p, q, distance_ft)))
    return (
        pairs.join(cells.select(F.col("cell").alias("a"), F.col("points").alias("points_a")), "a")
        .join(cells.select(F.col("cell").alias("b"), F.col("points").alias("points_b")), "b")
        .where(found)
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of a link table (``a``, ``b``) reaches.

    Every node points to its smallest neighbour if that is smaller. Following the
    pointers twice as far each time shortens chains of any length to one step.
    Nodes that still have links between them are then joined in the same way, at
    most half as many each time. Returns ``node`` and ``root`` for all linked nodes.
    """
    links = write_and_read(links.where("a <> b").select("a", "b"), "links")
    roots = None
    while roots is None or not links.isEmpty():
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        step = links.select(ends.alias("e")).groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("low"))
        step = write_and_read(step.select("node", F.least("node", "low").alias("root")), "pointers")
        moved = True
        while moved:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            step = write_and_read(
                step.join(further, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
                "pointers",
            )
            moved = not step.where("moved").isEmpty()
            step = step.drop("moved")
        links = write_and_read(
            links.join(step.toDF("a", "root_a"), "a").join(step.toDF("b", "root_b"), "b")
            .where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "links",
        )
        if roots is None:
            roots = step
        else:
            roots = roots.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots


def grouped_cells(cells: DataFrame, distance_ft: float) -> DataFrame:
    """Each cell's group as ``area``: cells joined by chains of points within the distance."""
    roots = connected(linked_cells(cells, distance_ft))
    return cells.join(roots.withColumnRenamed("node", "cell"), "cell", "left").select("cell", F.coalesce("root", "cell").alias("area"))
