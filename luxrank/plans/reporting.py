"""The prioritization job: checks, the ranked table and the report files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from luxrank.plans.prioritize import Prioritization
from luxrank.sources.tables import READING_COLUMNS, require_columns, require_rows

# Reports whose size is bounded (by k, the tiers, the sources or a fixed list),
# written as one file each.
SMALL_REPORTS = (
    "top20_underperforming_assets",
    "example_asset_metrics",
    "asset_risk_summary",
    "severity_tier_summary",
    "validation_template",
    "asset_source_summary",
    "chart_series",
    "map_center",
)

# Written and read with these options, every value comes back as it was.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv_reports(
    spark: SparkSession, tables: dict[str, DataFrame], out_root: str, parallel_jobs: int = 4
) -> DataFrame:
    """Write each table as headed CSV in its own folder, replacing earlier output.

    Bounded tables become a single file in their row order; large ones keep
    their sort across ordered part files. The reports are independent, so
    their write jobs are submitted together and run side by side. Returns
    (report_name, row_count), with the counts observed while writing.
    """
    root = out_root.rstrip("/")

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        observed = Observation(name)
        out = df.coalesce(1) if name in SMALL_REPORTS else df
        out = out.observe(observed, F.count(F.lit(1)).alias("rows"))
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{root}/{name}")
        return name, int(observed.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(lambda item: write(*item), tables.items()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def check_inputs(run: Prioritization) -> None:
    """Fail before writing anything when an input cannot give a ranking."""
    require_columns(
        ("readings", run.raw_readings, READING_COLUMNS), *((spec.source, df, spec.required) for df, spec in run.layers)
    )
    for df, spec in run.layers:
        require_rows(df, spec.source)
    require_rows(run.registry, "asset registry")


def export_reports(spark: SparkSession, run: Prioritization, out_root: str) -> DataFrame:
    """Write the seven report tables of a run; return rows written per report."""
    check_inputs(run)
    if run.ranked.isEmpty():
        raise ValueError("no reading matched an asset within the tolerance")
    return write_csv_reports(spark, run.report_tables(), out_root)


def prioritize_assets(spark: SparkSession, run: Prioritization, out_root: str) -> DataFrame:
    """Run the whole prioritization and write reports and figure data.

    Returns the ranked table. Fails, writing nothing, on a missing column, an
    empty layer, an empty registry or when no reading matches; no flagged
    asset is not a failure (the shortlist and figure data are then empty).
    """
    check_inputs(run)
    if run.ranked.isEmpty():
        raise ValueError("no reading matched an asset within the tolerance")
    write_csv_reports(spark, {**run.report_tables(), **run.figure_tables()}, out_root)
    return run.ranked_table()
