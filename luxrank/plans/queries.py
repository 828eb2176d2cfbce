"""Ready-made queries over a folder of survey tables, one function each.

Every function takes a SparkSession and the folder holding the Parquet
tables (``lux_readings``, ``streetlight_layer``, ``traffic_light_layer``,
``stored_asset_stats``, ``upstream_expectations``) and returns a DataFrame
with default parameters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from luxrank.operators import campaign, hot_spots, lit_areas, nearest, outages, passes, readings, registry, reports, scoring, sensitivity, stats, tiles
from luxrank.operators import fault_groups as groups
from luxrank.plans.merge import merged_stats, update_stored_stats
from luxrank.plans.prioritize import Prioritization
from luxrank.session import broadcast_if_small, scratch_path
from luxrank.sources.store import VersionedTable
from luxrank.sources.tables import READING_COLUMNS, load_readings, load_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(spark, folder)


def _run(spark: SparkSession, folder: str) -> Prioritization:
    return Prioritization.from_folder(spark, folder)


# Readings


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings eligible for matching."""
    return readings.clean_readings(_readings(spark, folder))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of readings not eligible for matching, with the reason."""
    return readings.rejected_readings(_readings(spark, folder))


def flag_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible readings per parsed low-performance flag value."""
    return readings.flag_value_profile(clean_readings(spark, folder))


def reading_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Zero and low readings, observed cap and cutoff."""
    return readings.reading_profile(_readings(spark, folder))


# Registry


def exclude_service_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic light rows without the service meters."""
    return registry.exclude_service_meters(load_table(spark, folder, "traffic_light_layer"))


def standardize_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Both layers in standard columns, stacked."""
    return registry.standardize_layers(_run(spark, folder).layers)


def asset_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per asset source and id."""
    return _run(spark, folder).registry


def registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows left out of the registry, with the reason."""
    return registry.registry_rejects(_run(spark, folder).layers)


def registry_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer: rows read, dropped per rule, kept."""
    return registry.registry_funnel(_run(spark, folder).layers)


def shared_asset_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present in both layers, with their separation."""
    return registry.shared_asset_ids(_run(spark, folder).registry)


def co_located_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Assets standing exactly on an earlier asset."""
    return registry.co_located_assets(_run(spark, folder).registry)


# Matching


def nearest_join(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible readings with their nearest asset within 100 ft."""
    run = _run(spark, folder)
    return nearest.nearest_join(run.typed, run.index, run.tolerance)


def unmatched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible readings with no asset within 100 ft."""
    run = _run(spark, folder)
    return nearest.unmatched_readings(run.typed, run.index, run.tolerance)


def unsurveyed_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Registry assets that received no matched reading."""
    run = _run(spark, folder)
    unsurveyed = run.registry.join(run.stats.select("asset_source", "asset_id"), ["asset_source", "asset_id"], "left_anti")
    return unsurveyed.select(
        "asset_source", "asset_id", "asset_latitude", "asset_longitude", "source_file", "source_row"
    )


def asset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset sums of matched readings."""
    return _run(spark, folder).stats


def asset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset low share and means, with position and attributes."""
    return _run(spark, folder).metrics.drop("layer_no", "source_file", "source_row")


def match_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Total, eligible, matched and unmatched readings."""
    return _run(spark, folder).funnel()


def upload_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: rows, eligible, matched, zero and low readings."""
    from luxrank.operators.funnel import upload_batch_profile as profile

    return profile(_run(spark, folder).annotated)


def flagged_asset_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Matched readings behind each priority asset."""
    run = _run(spark, folder)
    priority = run.priority().select("asset_source", "asset_id", "rank_overall", "severity_tier")
    priority = broadcast_if_small(priority, 64, ("asset_source", "asset_id", "severity_tier"))
    matches = nearest.nearest_join(run.typed, run.index, run.tolerance)
    joined = matches.join(priority, ["asset_source", "asset_id"])
    return joined.select(
        "rank_overall",
        "severity_tier",
        "asset_source",
        "asset_id",
        "Latitude",
        "Longitude",
        "Lux_mean",
        "Lux_mean_capped",
        "low_performance",
        "matched_distance_ft",
        "upload_batch",
        "received_at",
    )


def tolerance_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Matching and flagging at tolerances of 25 to 150 ft."""
    run = _run(spark, folder)
    return sensitivity.tolerance_sensitivity(run.typed, run.registry)


# Scoring and ranking


def asset_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag per matched asset."""
    return scoring.asset_flags(_run(spark, folder).metrics)


def severity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tier and tier rank per matched asset."""
    return scoring.severity_tiers(_run(spark, folder).metrics)


def ranked_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The asset-level ranked table."""
    return _run(spark, folder).ranked_table()


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and tier counts across thresholds and minimum observation counts."""
    return sensitivity.threshold_sensitivity(_run(spark, folder).metrics)


# Reports


def top_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty flagged assets, as the shortlist prints them."""
    return reports.top_assets(_run(spark, folder).ranked_table())


def example_asset(spark: SparkSession, folder: str) -> DataFrame:
    """The example asset row."""
    return reports.example_asset(_run(spark, folder).ranked_table())


def priority_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged Critical and High assets."""
    return _run(spark, folder).priority()


def top_assets_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty flagged assets of each source."""
    return reports.top_assets_per_source(_run(spark, folder).ranked_table())


def risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Asset counts of the risk summary."""
    return _run(spark, folder).risk_counts()


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Assets per tier."""
    return reports.tier_summary(_run(spark, folder).scored)


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source summary with the exact median."""
    return reports.source_summary(_run(spark, folder).scored)


def approx_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source summary with an approximate median."""
    return reports.approx_source_summary(_run(spark, folder).scored)


def observation_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of observations per asset, per source."""
    return reports.observation_count_quantiles(_run(spark, folder).metrics)


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered risk summary."""
    return _run(spark, folder).risk_summary()


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed figures beside the expected upstream figures."""
    expectations = load_table(spark, folder, "upstream_expectations")
    return reports.validation_report(expectations, reading_profile(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart data for the shortlist."""
    return reports.chart_series(_run(spark, folder).ranked_table())


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance map markers."""
    return reports.map_points(_run(spark, folder).priority())


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance map centre."""
    return reports.map_center(_run(spark, folder).priority())


# Jobs that write tables. Output goes to a fresh folder under the session's
# shared checkpoint folder.


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven report tables as CSV; rows written per report."""
    from luxrank.plans.reporting import export_reports as export

    return export(spark, _run(spark, folder), scratch_path(spark, "reports"))


def prioritize_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The whole prioritization with report and figure files; the ranked table."""
    from luxrank.plans.reporting import prioritize_assets as prioritize

    return prioritize(spark, _run(spark, folder), scratch_path(spark, "prioritization"))


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load reading uploads batch by batch into a typed table and a quarantine."""
    from luxrank.plans.ingest import ingest_readings as ingest

    return ingest(spark, load_readings(spark, folder), scratch_path(spark, "readings"))


def ingest_asset_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the asset registry and its quarantine."""
    from luxrank.plans.ingest import ingest_asset_layers as ingest

    return ingest(
        spark,
        load_table(spark, folder, "streetlight_layer"),
        load_table(spark, folder, "traffic_light_layer"),
        scratch_path(spark, "registry"),
    )


def merge_stored_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-asset sums with the newer uploads folded in, as the stored table's next version."""
    path = scratch_path(spark, "asset_stats")
    VersionedTable(spark, path).write(load_table(spark, folder, "stored_asset_stats"))
    return update_stored_stats(spark, path, _run(spark, folder))


def rescore_from_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked table from stored sums alone."""
    stored = load_table(spark, folder, "stored_asset_stats")
    return campaign.rescore_from_stats(stored, _run(spark, folder).registry)


def tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tier before and after this campaign's readings, per asset."""
    run = _run(spark, folder)
    stored = load_table(spark, folder, "stored_asset_stats")
    previous = campaign.scored_from_stored(stored, run.registry, run.score)
    current = campaign.scored_from_stored(merged_stats(stored, run), run.registry, run.score)
    return campaign.tier_changes(previous, current)


# Streaming jobs. Each runs its stream over the reading files available now,
# then returns the latest complete version of its output table.


def _survey_stream(spark: SparkSession, folder: str):
    from luxrank.streaming.survey_stream import SurveyStream, reading_stream

    run = _run(spark, folder)
    stream = reading_stream(spark, f"{folder.rstrip('/')}/lux_readings.parquet")
    root = scratch_path(spark, "stream")
    return SurveyStream(spark, stream, run.registry, run.index, f"{root}/tables", f"{root}/checkpoints")


def stream_asset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset sums kept current by a stream of reading files."""
    survey = _survey_stream(spark, folder)
    survey.start_asset_groups(ranked=False).awaitTermination()
    return survey.table("asset_stats").read()


def stream_reading_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Run counters kept current by a stream of reading files."""
    survey = _survey_stream(spark, folder)
    survey.start_asset_groups(ranked=False).awaitTermination()
    return survey.table("reading_counters").read()


def stream_ranked_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked table replaced after each batch of a stream of reading files."""
    survey = _survey_stream(spark, folder)
    survey.start_asset_groups(ranked=True).awaitTermination()
    return survey.table("ranked_assets").read()


def stream_upload_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file upload profile kept current by a stream of reading files."""
    survey = _survey_stream(spark, folder)
    survey.start_batch_profile().awaitTermination()
    return survey.table("upload_batch_profile").read()


def stream_flag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """When each light first met the flag rule, kept current by a stream of reading files."""
    survey = _survey_stream(spark, folder)
    survey.start_flag_alerts().awaitTermination()
    return survey.table("flag_alerts").read()


def fault_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Priority assets that stand close together, which may share a circuit fault."""
    run = _run(spark, folder)
    return groups.fault_groups(run.priority(), run.registry)


def unlisted_lit_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Lit areas that no inventory lists, from bright readings far from every known light."""
    return lit_areas.unlisted_lit_areas(unmatched_readings(spark, folder))


def rebuild_governed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without re-sent copies, with lux cap, cutoff and low flag worked out afresh."""
    from luxrank.plans.governed import rebuild_governed_readings as rebuild

    return rebuild(spark, load_readings(spark, folder), scratch_path(spark, "governed"))


def device_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor unit: rows, match rate and the share of its most-read asset."""
    from luxrank.operators.funnel import device_quality_profile as profile

    return profile(_run(spark, folder).annotated)


def asset_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and survey month: observations and low share."""
    return stats.asset_trend(_run(spark, folder).matches)


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of nights on which a light was out, and when it was next seen lit."""
    return outages.outage_episodes(_run(spark, folder).matches)


def light_level_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Light levels of all readings per web map tile, zoom 10 to 18."""
    return tiles.light_level_tiles(readings.clean_readings(_readings(spark, folder).select(*READING_COLUMNS)))


def survey_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor unit's passes by each light, so that a parked vehicle counts once."""
    run = _run(spark, folder)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(run.raw_readings.count() / passes.READINGS_PER_TASK))
    return passes.survey_passes(run.matches, tasks=tasks)


def low_light_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual the low shares around each light are, against the whole survey area."""
    return hot_spots.low_light_hot_spots(_run(spark, folder).metrics)
