"""Loading uploads into typed tables, with quarantines and resumable commits.

Reading uploads are committed per upload batch (one uploaded file). A run
takes the batches not yet in the commit log, writes their typed rows and
their quarantined rows into one new run folder of each table, and only then
appends one commit-log row per batch naming that run. Readers see the rows
of committed runs only, so a run stopped part-way leaves nothing visible,
and the rerun loads its batches again into a fresh run folder: every batch
is loaded exactly once, and the final tables equal those of one
uninterrupted run. Runs write few, large files whatever the number of
batches. A load may be split into several such runs, so that a stop loses less.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luxrank.operators.readings import rejected_readings, rows_where, typed_readings
from luxrank.operators.registry import build_registry, registry_rejects
from luxrank.session import broadcast_if_small, write_and_read
from luxrank.sources.layers import STREETLIGHT_LAYER, TRAFFIC_LAYER
from luxrank.sources.store import HadoopPaths
from luxrank.sources.tables import READING_COLUMNS, require_columns, require_rows

BATCH = "upload_batch"
RUN = "run"


def committed_runs(spark: SparkSession, root: str) -> list[str] | None:
    """Ids of the runs named in the commit log; None before the first commit.

    This is metadata, one id per ingestion run, so it is read on the driver:
    readers then prune to committed run folders before opening any file, and
    never touch a folder a stopped run may have left half-written.
    """
    commits = f"{root}/commits"
    if not HadoopPaths(spark).exists(commits):
        return None
    return [r[RUN] for r in spark.read.parquet(commits).select(RUN).distinct().collect()]


def read_committed(spark: SparkSession, path: str, schema: T.StructType, runs: list[str] | None) -> DataFrame:
    """The rows of committed runs of a run-partitioned table."""
    full = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    if not runs or not HadoopPaths(spark).exists(path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(full).parquet(path)
    return table.filter(F.col(RUN).isin(runs)).select(*schema.names)


def _load_batches(pending: DataFrame, root: str) -> None:
    """Write the rows of some batches into a new run folder, then commit the run."""
    run = uuid.uuid4().hex
    typed = typed_readings(pending)
    clean = rows_where(typed, "_eligible", [c for c in typed.columns if c != "_eligible"])
    clean.write.parquet(f"{root}/readings/{RUN}={run}")
    rejected_readings(pending).write.parquet(f"{root}/quarantine/{RUN}={run}")
    loaded = pending.select(BATCH).distinct().select(
        BATCH, F.lit(run).alias(RUN), F.current_timestamp().alias("committed_at")
    )
    # One file, so that the run's batches become visible all at once.
    loaded.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def ingest_readings(spark: SparkSession, raw: DataFrame, out_root: str, groups: int = 1) -> DataFrame:
    """Load uncommitted upload batches; return the typed eligible readings.

    ``out_root`` receives ``readings`` (typed eligible rows), ``quarantine``
    (ineligible rows with their reason) and ``commits`` (one row per loaded
    batch). The batches are loaded and committed in ``groups`` runs: a stopped
    load loses one group's work, and each group scans the uploads again. Fails
    naming the missing required columns, sorted.
    """
    require_columns(("readings", raw, (*READING_COLUMNS, BATCH)))
    root = out_root.rstrip("/")
    commits_path = f"{root}/commits"
    done = committed_runs(spark, root)
    pending = raw
    if done is not None:
        committed = spark.read.parquet(commits_path).select(BATCH).distinct()
        committed = broadcast_if_small(committed, 48, (BATCH,))
        pending = raw.join(committed, BATCH, "left_anti").select(*raw.columns)
    group = F.pmod(F.xxhash64(BATCH), F.lit(groups))
    for number in range(groups):
        _load_batches(pending.where(group == number) if groups > 1 else pending, root)
    schema = typed_readings(raw).drop("_eligible").schema
    return read_committed(spark, f"{root}/readings", schema, committed_runs(spark, root))


def read_quarantine(spark: SparkSession, out_root: str, like: DataFrame) -> DataFrame:
    """The quarantined readings of all committed runs."""
    root = out_root.rstrip("/")
    schema = rejected_readings(like).schema
    return read_committed(spark, f"{root}/quarantine", schema, committed_runs(spark, root))


def ingest_asset_layers(
    spark: SparkSession, streetlights: DataFrame, traffic: DataFrame, out_root: str
) -> DataFrame:
    """Write the asset registry and its quarantine; return the registry.

    Fails naming a layer's missing required columns, on an empty layer and on
    a registry without a valid asset, and then leaves earlier tables as they
    are. Rerunning replaces both tables.
    """
    layers = [(streetlights, STREETLIGHT_LAYER), (traffic, TRAFFIC_LAYER)]
    require_columns(*((spec.source, df, spec.required) for df, spec in layers))
    for df, spec in layers:
        require_rows(df, spec.source)
    registry = write_and_read(build_registry(layers), "new-registry")
    require_rows(registry, "asset registry")
    root = out_root.rstrip("/")
    registry.write.mode("overwrite").parquet(f"{root}/registry")
    registry_rejects(layers).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/registry")
