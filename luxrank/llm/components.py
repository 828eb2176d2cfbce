"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.session import write_and_read


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest lower neighbour."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its smallest neighbour."""
    return (
        edges.join(_lowest(edges), F.col("lo") == F.col("node"), "left")
        .select("hi", F.coalesce("low", "lo").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its lower neighbours, to the smallest of them."""
    ends = F.array(
        F.struct(F.col("hi"), F.col("low").alias("lo")),
        F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")),
    )
    linked = edges.join(_lowest(edges), F.col("hi") == F.col("node")).select(F.explode(ends).alias("edge"))
    return linked.select("edge.*").where("hi <> lo").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has either one lower neighbour or only higher ones."""
    ends = F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node")
    counts = nodes.agg(F.sum("end.below").alias("below"), F.max("end.above").alias("above"))
    return counts.where("below > 1 OR (below = 1 AND above = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list reaches.

    ``edges`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that has an edge to another one, except the
    components' own smallest nodes. Edges with a null end or to the node
    itself are ignored.

    Both steps keep the components and never add edges. They are repeated until
    every component is a star around its smallest node.
    """
    edges = write_and_read(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "star-edges",
    )
    while not _all_stars(edges):
        edges = write_and_read(_small_star(_large_star(edges)), "star-edges")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
