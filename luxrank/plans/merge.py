"""Folding new uploads into a stored table of per-asset sums, in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxrank.operators import campaign
from luxrank.plans.prioritize import Prioritization
from luxrank.sources.store import VersionedTable


def merged_stats(stored: DataFrame, run: Prioritization) -> DataFrame:
    """Stored sums plus those of the run's readings uploaded after the stored ones."""
    fresh = campaign.new_readings(run.raw_readings, campaign.stored_as_of(stored))
    fresh_run = Prioritization(
        fresh, run.streetlights, run.traffic, match=run.match, score=run.score, registry=run.registry
    )
    return campaign.fold_new_stats(stored, fresh_run.matches, campaign.latest_upload(fresh))


def update_stored_stats(spark: SparkSession, store_path: str, run: Prioritization) -> DataFrame:
    """Update the versioned table at a path with the run's new readings, and return it.

    The merged sums become the table's next version in one step; a stopped job
    leaves the table as it was. Without newer uploads nothing is written.
    """
    store = VersionedTable(spark, store_path)
    stored = store.read()
    if stored is None:
        raise ValueError(f"no stored sums at {store_path}")
    if campaign.new_readings(run.raw_readings, campaign.stored_as_of(stored)).isEmpty():
        return stored
    store.write(merged_stats(stored, run))
    return store.read()
