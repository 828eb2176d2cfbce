"""Neighbourhoods whose lights read low more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.operators.proximity import mutual_cell, near_cells, point, within
from luxrank.operators.registry import KEY
from luxrank.session import write_and_read
from luxrank.settings import ScoreSettings

DEFAULT_BAND_FT = 1000.0


def low_light_hot_spots(
    metrics: DataFrame, band_ft: float = DEFAULT_BAND_FT, settings: ScoreSettings = ScoreSettings()
) -> DataFrame:
    """Each well-observed asset with the Getis-Ord Gi* statistic of its low share.

    The statistic compares the mean low share of the assets at most ``band_ft``
    away, the asset itself included, with that of the whole survey area. It is
    null when all assets are neighbours or have the same share.

    Assets are counted per position, and positions are held in cells so small
    that all of a cell are neighbours: their sums are taken as they are, and
    only positions of other cells in reach are measured, one cell at a time.
    """
    assets = write_and_read(
        metrics.where(F.col("observation_count") >= settings.min_observations).select(
            *KEY,
            "pct_low_performance",
            "asset_latitude",
            "asset_longitude",
            mutual_cell("asset_latitude", "asset_longitude", band_ft).alias("cell"),
        ),
        "observed-assets",
    )
    share = F.col("pct_low_performance")
    total = assets.agg(
        F.count(F.lit(1)).alias("n"), F.avg(share).alias("mean"), F.stddev_pop(share).alias("sd"), (F.min(share) < F.max(share)).alias("differ")
    ).first()

    position = ["cell", "asset_latitude", "asset_longitude"]
    places = write_and_read(assets.groupBy(*position).agg(F.count(F.lit(1)).alias("n"), F.sum(share).alias("low")), "observed-places")
    member = F.struct(*point("asset_latitude", "asset_longitude"), "n", "low")
    cells = write_and_read(
        places.groupBy("cell").agg(F.collect_list(member).alias("points"), F.sum("n").alias("n"), F.sum("low").alias("low")),
        "observed-cells",
    )
    here = F.struct(*point("asset_latitude", "asset_longitude"))
    near = F.filter("points", lambda p: within(here, p, band_ft))
    sums = F.aggregate(
        near,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("low")),
        lambda s, p: F.struct((s["n"] + p["n"]).alias("n"), (s["low"] + p["low"]).alias("low")),
    )
    around = (
        places.select(*position)
        .join(near_cells(cells, cells, both_ways=True).withColumnRenamed("a", "cell"), "cell")
        .join(cells.select(F.col("cell").alias("b"), "points"), "b")
        .select(*position, sums.alias("sums"))
        .select(*position, "sums.*")
    )
    own = places.select(*position).join(cells.select("cell", "n", "low"), "cell")
    neighbours = own.unionByName(around).groupBy(*position).agg(F.sum("n").alias("k"), F.sum("low").alias("low"))

    n, k, mean = float(total["n"]), F.col("k").cast("double"), F.col("low") / F.col("k")
    spread = F.lit(total["sd"]).cast("double") * F.sqrt((n * k - k * k) / max(n - 1, 1.0))
    defined = (k < n) & F.lit(bool(total["differ"]))
    return assets.join(neighbours, position).select(
        *KEY,
        "pct_low_performance",
        F.col("k").alias("neighbour_count"),
        mean.alias("neighbour_mean_pct_low"),
        F.when(defined, k * (mean - F.lit(total["mean"]).cast("double")) / spread).alias("z_score"),
    )
