"""Light levels per web map tile, for an interactive map of the survey area."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.functions.rounding import safe_ratio

# Web maps show no latitudes beyond this one.
MAX_LATITUDE = 85.05


def light_level_tiles(clean: DataFrame, min_zoom: int = 10, max_zoom: int = 18) -> DataFrame:
    """Readings, low flags and mean capped lux per zoom level and tile.

    Readings are summed once, on the tiles of the deepest zoom. A tile's number
    at a lower zoom is that number halved once per level, so the other zooms
    add up those sums and the readings are shuffled only as partial sums.
    """
    scale = float(2**max_zoom)
    longitude = F.when(F.col("Longitude") == 180.0, -180.0).otherwise(F.col("Longitude"))
    height = (1.0 - F.asinh(F.tan(F.radians("Latitude"))) / math.pi) / 2.0
    deepest = (
        clean.where(F.abs("Latitude") <= MAX_LATITUDE)
        .groupBy(
            F.floor((longitude + 180.0) / 360.0 * scale).alias("x"),
            F.floor(height * scale).alias("y"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("low_performance").alias("low"),
            F.sum("Lux_mean_capped").alias("lux"),
        )
    )
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
    halvings = F.lit(max_zoom) - F.col("zoom")
    tiles = levels.groupBy(
        "zoom",
        F.call_function("shiftright", F.col("x"), halvings).alias("tile_x"),
        F.call_function("shiftright", F.col("y"), halvings).alias("tile_y"),
    ).agg(
        F.sum("readings").alias("reading_count"),
        F.sum("low").cast("long").alias("low_performance_count"),
        F.sum("lux").alias("lux"),
    )
    return tiles.select(
        "zoom", "tile_x", "tile_y", "reading_count", "low_performance_count",
        safe_ratio(F.col("low_performance_count"), F.col("reading_count")).alias("pct_low_performance"),
        safe_ratio(F.col("lux"), F.col("reading_count")).alias("mean_lux_mean_capped"),
    )
