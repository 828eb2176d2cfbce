"""Small inputs built by the tests; every value here is made up for testing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = (
    "Latitude string, Longitude string, Lux_mean string, Lux_mean_capped string, "
    "low_performance string, device_id string, captured_at timestamp, received_at timestamp, "
    "upload_batch string, sensor_note string"
)
STREETLIGHT_SCHEMA = (
    "OBJECTID bigint, FACILITYID string, lat_ double, long_ double, FIXTUREWAT string, "
    "LASTUPDATE timestamp, OWNER string, source_file string, source_row bigint"
)
TRAFFIC_SCHEMA = (
    "OBJECTID bigint, ASSETID bigint, lat_ double, long_ double, pole_id string, Roadway string, "
    "fixture_type string, power_wattage double, life_cycle string, SUBTYPE string, "
    "source_file string, source_row bigint"
)

T0 = dt.datetime(2026, 3, 1, 20, 0, 0)


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (lat, lon, lux, capped, flag[, batch[, received_at]]), all text."""
    full = []
    for i, r in enumerate(rows):
        lat, lon, lux, capped, flag = r[:5]
        batch = r[5] if len(r) > 5 else "batch-a.csv"
        received = r[6] if len(r) > 6 else T0 + dt.timedelta(minutes=i)
        full.append((lat, lon, lux, capped, flag, "unit-1", received, received, batch, None))
    return spark.createDataFrame(full, READING_SCHEMA)


def streetlights(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (FACILITYID, lat, lon[, source_row])."""
    full = []
    for i, r in enumerate(rows):
        fid, lat, lon = r[:3]
        row = r[3] if len(r) > 3 else i + 2
        full.append((1000 + i, fid, lat, lon, "LED 50W", None, "CITY", "lights.xlsx", row))
    return spark.createDataFrame(full, STREETLIGHT_SCHEMA)


def traffic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (ASSETID, lat, lon, SUBTYPE[, source_row])."""
    full = []
    for i, r in enumerate(rows):
        aid, lat, lon, subtype = r[:4]
        row = r[4] if len(r) > 4 else i + 2
        full.append((2000 + i, aid, lat, lon, "P-1", "Main St", "Cobra Head", 150.0, "Active", subtype, "traffic.xlsx", row))
    return spark.createDataFrame(full, TRAFFIC_SCHEMA)
