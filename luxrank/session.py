"""Session helpers: the shared folder for lineage cuts and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the cluster names, setting it up if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; it is needed to "
            "number rows and to write intermediate tables"
        )
    if not configured:
        configured = tempfile.mkdtemp(prefix="luxrank-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage: later steps read the written files, so a lost
    executor costs a re-read, not a recomputation, and every reader sees the
    same rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Largest estimated size of a table broadcast to every executor by the jobs,
# unless the session sets BROADCAST_LIMIT_CONF.
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
BROADCAST_LIMIT_CONF = "spark.luxrank.broadcastLimitBytes"


def broadcast_limit(spark: SparkSession) -> int:
    """The broadcast size limit of a session, in bytes."""
    value = spark.conf.get(BROADCAST_LIMIT_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    df: DataFrame, row_bytes: int, text_columns: tuple[str, ...] = (), limit: int | None = None
) -> DataFrame:
    """Mark a join side for broadcast when a size check says it fits.

    The check is one aggregation over the table: its row count times
    ``row_bytes`` plus the length of its text columns. The limit defaults to
    the session's ``spark.luxrank.broadcastLimitBytes`` (256 MB if unset).
    Beyond it the table is returned unmarked and Spark joins it by shuffling
    both sides.
    """
    from pyspark.sql import functions as F

    text = sum((F.coalesce(F.length(c), F.lit(0)) for c in text_columns), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(text).alias("t")).first()
    size = int(row["n"] or 0) * row_bytes + int(row["t"] or 0)
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    return F.broadcast(df) if size <= limit else df
