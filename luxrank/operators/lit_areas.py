"""Lit areas without a listed light: density clusters of bright, unmatched readings.

Readings at the same position are one point with a weight, so a parked vehicle or
a pile of (0, 0) fixes costs one point. A cell whose readings all lie within the
distance of each other and number enough is dense as a whole. Only the few
readings of other cells have their surroundings counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from luxrank.operators.proximity import count_around, grouped_cells, mutual_cell, point
from luxrank.session import write_and_read

DEFAULT_DISTANCE_FT = 100.0
DEFAULT_MIN_READINGS = 20


def unlisted_lit_areas(
    unmatched: DataFrame, distance_ft: float = DEFAULT_DISTANCE_FT, min_readings: int = DEFAULT_MIN_READINGS
) -> DataFrame:
    """Areas lit by something that no inventory lists, one row each.

    A bright reading is dense when at least ``min_readings`` bright readings,
    itself included, lie within ``distance_ft`` of it. Dense readings within that
    distance of each other, and chains of them, form an area. Returns the number
    of dense readings, their mean and extreme coordinates and mean capped lux.
    """
    positions = write_and_read(
        unmatched.where("low_performance = 0")
        .groupBy("Latitude", "Longitude").agg(F.count(F.lit(1)).alias("n"), F.sum("Lux_mean_capped").alias("lux"))
        .withColumn("cell", mutual_cell("Latitude", "Longitude", distance_ft))
        .withColumn("total", F.sum("n").over(Window.partitionBy("cell"))),
        "lit-positions",
    )
    columns = ["Latitude", "Longitude", "n", "lux", "cell"]
    whole = F.col("total") >= min_readings
    surrounded = count_around(positions, "n", ~whole, distance_ft).where(F.col("near") >= min_readings)
    dense = write_and_read(positions.where(whole).select(*columns).unionByName(surrounded.select(*columns)), "dense-positions")
    dense_cells = dense.groupBy("cell").agg(F.collect_list(F.struct(*point("Latitude", "Longitude"))).alias("points"))
    areas = grouped_cells(write_and_read(dense_cells, "dense-cells"), distance_ft)
    count = F.sum("n")
    return (
        dense.join(areas, "cell").groupBy("area")
        .agg(
            count.alias("reading_count"),
            (F.sum(F.col("Latitude") * F.col("n")) / count).alias("center_latitude"),
            (F.sum(F.col("Longitude") * F.col("n")) / count).alias("center_longitude"),
            F.min("Latitude").alias("min_latitude"),
            F.max("Latitude").alias("max_latitude"),
            F.min("Longitude").alias("min_longitude"),
            F.max("Longitude").alias("max_longitude"),
            (F.sum("lux") / count).alias("mean_lux_mean_capped"),
        )
        .drop("area")
    )
