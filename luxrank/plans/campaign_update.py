"""Folding a folder of newly uploaded CSV files into a campaign's stored sums.

The stored table also lists the files whose readings it contains, in rows that
name a file instead of an asset. Sums and list become the table's next version
in one step, so a job that stops at any point neither loses nor repeats a file.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.operators import campaign, reports
from luxrank.plans.prioritize import Prioritization
from luxrank.plans.reporting import write_csv_reports
from luxrank.session import write_and_read
from luxrank.settings import MatchSettings, ScoreSettings
from luxrank.sources.store import HadoopPaths, VersionedTable
from luxrank.sources.tables import READING_COLUMNS, read_uploads, require_columns

FILE_COLUMN = "folded_file"


def stored_sums(table: DataFrame) -> DataFrame:
    """The per-asset sums of a stored campaign table, with or without a list of files."""
    return (table.where(F.col(FILE_COLUMN).isNull()) if FILE_COLUMN in table.columns else table).select(*campaign.STORED_COLUMNS)


def folded_files(table: DataFrame) -> set[str]:
    """The files that a stored campaign table contains, as paths within the upload folder."""
    if FILE_COLUMN not in table.columns:
        return set()
    return {row[0] for row in table.where(F.col(FILE_COLUMN).isNotNull()).select(FILE_COLUMN).toLocalIterator()}


def read_new_uploads(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """The five reading columns of some CSV files of a folder, whatever the order of their columns.

    Files with the same header are read together. Raises ValueError naming the
    files that lack a required column, and which.
    """
    alike: dict[str, list[str]] = defaultdict(list)
    for name, header in zip(files, HadoopPaths(spark).first_lines(folder, files)):
        alike[header].append(name)
    parts = []
    for header, names in alike.items():
        located = [f"{folder}/{name}" for name in names]
        part = read_uploads(spark, located) if header.strip() else spark.createDataFrame([], "nothing string")
        parts.append((f"{names[0]} ({len(names)} files like it)", part, READING_COLUMNS))
    require_columns(*parts)
    readings = [part.select(*READING_COLUMNS, "received_at", "upload_batch") for _, part, _ in parts]
    united = readings[0]
    for part in readings[1:]:
        united = united.unionByName(part)
    return united


def update_campaign(
    spark: SparkSession,
    uploads: str,
    store_path: str,
    streetlights: DataFrame,
    traffic: DataFrame,
    reports_path: str,
    match: MatchSettings = MatchSettings(),
    score: ScoreSettings = ScoreSettings(),
) -> DataFrame:
    """Fold the CSV files of a folder that are not yet in the stored sums, rank all assets and write the reports.

    ``store_path`` holds a ``VersionedTable`` of per-asset sums. Every file
    counts once, whenever it was uploaded. Writes the ranked table, the
    shortlist, and the tier and source summaries as CSV, and returns the ranked
    table. A file without a required column is an error that changes nothing.
    """
    store = VersionedTable(spark, store_path)
    stored = store.read()
    if stored is None:
        raise ValueError(f"no stored sums at {store_path}")
    folder, folded = uploads.rstrip("/"), folded_files(stored)
    new = [name for name in HadoopPaths(spark).files(folder, ".csv") if name not in folded]
    run = Prioritization(None, streetlights, traffic, match=match, score=score)
    if new:
        fresh = read_new_uploads(spark, folder, new)
        matches = Prioritization(fresh, streetlights, traffic, match=match, score=score, registry=run.registry).matches
        sums = campaign.fold_new_stats(stored_sums(stored), matches, campaign.latest_upload(fresh.select("received_at")))
        listed = spark.createDataFrame([(name,) for name in sorted(folded.union(new))], f"{FILE_COLUMN} string")
        store.write(sums.unionByName(listed, allowMissingColumns=True))
    ranked = write_and_read(campaign.rescore_from_stats(stored_sums(store.read()), run.registry, score), "ranked-campaign")
    tables = {
        "asset_level_ranked": ranked.orderBy("rank_overall"),
        "top20_underperforming_assets": reports.top_assets(ranked),
        "severity_tier_summary": reports.tier_summary(ranked),
        "asset_source_summary": reports.source_summary(ranked),
    }
    write_csv_reports(spark, tables, reports_path)
    return ranked
