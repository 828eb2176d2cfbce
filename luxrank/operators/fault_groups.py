"""Flagged lights that stand close together, which may share a circuit fault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.operators.proximity import grouped_cells, mutual_cell, point
from luxrank.operators.registry import KEY, ORDER
from luxrank.session import write_and_read
from luxrank.settings import TIERS

DEFAULT_LINK_DISTANCE_FT = 300.0


def fault_groups(priority: DataFrame, registry: DataFrame, link_distance_ft: float = DEFAULT_LINK_DISTANCE_FT) -> DataFrame:
    """Each priority asset with its group: assets joined by chains of links.

    Two assets are linked when they stand at most ``link_distance_ft`` apart. A
    group is named after its earliest asset in registry order, and counted with
    its critical ones, so that a crew can repair it in one visit.
    """
    assets = write_and_read(
        priority.select(*KEY, "severity_tier", "asset_latitude", "asset_longitude")
        .join(registry.select(*KEY, *ORDER), KEY)
        .withColumn("cell", mutual_cell("asset_latitude", "asset_longitude", link_distance_ft)),
        "priority-assets",
    )
    cells = assets.groupBy("cell").agg(F.collect_set(F.struct(*point("asset_latitude", "asset_longitude"))).alias("points"))
    placed = assets.join(grouped_cells(write_and_read(cells, "asset-cells"), link_distance_ft), "cell")
    groups = placed.groupBy("area").agg(
        F.min(F.struct(*ORDER, *KEY)).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
        F.count_if(F.col("severity_tier") == TIERS[0]).alias("group_critical_assets"),
    )
    return placed.join(groups, "area").select(
        *KEY,
        "severity_tier",
        F.col("first.asset_source").alias("group_source"),
        F.col("first.asset_id").alias("group_asset_id"),
        "group_size",
        "group_critical_assets",
    )
