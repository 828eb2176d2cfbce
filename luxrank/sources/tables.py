"""Loading the survey tables from a folder, and input checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.sources.store import HadoopPaths

# The five reading columns every upload must carry.
READING_COLUMNS = ("Latitude", "Longitude", "Lux_mean", "Lux_mean_capped", "low_performance")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``lux_readings``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_uploads(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reading uploads as headed CSV files, all columns as text; a folder or a list of files with the same header.

    Files need only the five reading columns. Where ``upload_batch`` is absent
    it is the file's name, and ``received_at`` is the time the file was last
    changed; an absent or empty ``captured_at`` or ``device_id`` is null.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if isinstance(path, list):  # with the columns known, the files are listed once
        reader = reader.schema(reader.csv(path[0]).schema)
    files = reader.csv(path)
    defaults = {
        "device_id": F.lit(None).cast("string"),
        "captured_at": F.lit(None).cast("timestamp"),
        "received_at": F.col("_metadata.file_modification_time"),
        "upload_batch": F.col("_metadata.file_name"),
        "sensor_note": F.lit(None).cast("string"),
    }
    times = {c: F.col(c).try_cast("timestamp") for c in ("captured_at", "received_at") if c in files.columns}
    return files.withColumns({**{c: v for c, v in defaults.items() if c not in files.columns}, **times})


def require_columns(*inputs: tuple[str, DataFrame, Iterable[str]]) -> None:
    """Raise one ValueError naming every input that lacks columns, and which.

    Each input is its name, the table and the columns it needs. Column names
    are case-sensitive.
    """
    lacking = {name: sorted(set(columns).difference(df.columns)) for name, df, columns in inputs}
    problems = [f"{name} lacks {', '.join(columns)}" for name, columns in lacking.items() if columns]
    if problems:
        raise ValueError("; ".join(problems))


def require_rows(df: DataFrame, label: str) -> None:
    """Raise ValueError when a table has no rows."""
    if df.isEmpty():
        raise ValueError(f"{label} has no rows")


SPREAD_CONF = "spark.luxrank.spreadReadings"


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of a folder, from ``lux_readings.parquet`` or from the CSV files in ``lux_readings``.

    A file written as one row group is read by one task. With
    ``spark.luxrank.spreadReadings`` set to ``true``, the rows are dealt out by
    a hash of their values, so that every core parses and matches; that costs
    a shuffle and is meant for small inputs.
    """
    uploads = f"{folder.rstrip('/')}/lux_readings"
    if HadoopPaths(spark).exists(uploads):
        readings = read_uploads(spark, uploads)
    else:
        readings = load_table(spark, folder, "lux_readings")
    if spark.conf.get(SPREAD_CONF, "false") != "true":
        return readings
    present = [c for c in READING_COLUMNS if c in readings.columns]
    return readings.repartition(spark.sparkContext.defaultParallelism, F.xxhash64(*(present or readings.columns)))
