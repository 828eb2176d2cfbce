"""Jobs that write tables: ingestion, stored-stats merge, reports and streams."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from luxrank.operators import campaign
from luxrank.operators.readings import clean_readings, rejected_readings
from luxrank.plans import ingest, reporting
from luxrank.plans.prioritize import Prioritization
from luxrank.session import write_and_read
from luxrank.sources.store import VersionedTable
from luxrank.sources.tables import load_table
from luxrank.streaming.survey_stream import SurveyStream, reading_stream
from tests.compare import assert_same_rows


def _rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_ingest_resumes_without_loading_a_batch_twice(spark, sf001):
    raw = load_table(spark, sf001, "lux_readings")
    out = tempfile.mkdtemp(prefix="ingest-")
    batches = sorted(r[0] for r in raw.select("upload_batch").distinct().collect())
    first_half = raw.filter(F.col("upload_batch").isin(batches[: len(batches) // 2]))
    ingest.ingest_readings(spark, first_half, out)
    # A run that stopped after writing its rows but before committing them.
    orphan = f"{out}/readings/run=stopped"
    first_half.limit(5).write.parquet(orphan)
    resumed = ingest.ingest_readings(spark, raw, out)
    again = ingest.ingest_readings(spark, raw, out)
    expected = clean_readings(raw)
    assert resumed.count() == expected.count() == again.count()
    assert_same_rows(_rows(resumed), _rows(expected), expected.columns)
    quarantine = ingest.read_quarantine(spark, out, raw)
    assert quarantine.count() == rejected_readings(raw).count()


def test_stopped_ingestion_keeps_committed_groups(spark, sf001, monkeypatch):
    raw = load_table(spark, sf001, "lux_readings").limit(400)
    raw = write_and_read(raw, "few-readings")
    out = tempfile.mkdtemp(prefix="ingest-")
    load, loaded = ingest._load_batches, []

    def stop_at_second(pending, root):
        if loaded:
            raise RuntimeError("stopped")
        loaded.append(pending.count())
        load(pending, root)

    monkeypatch.setattr(ingest, "_load_batches", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.ingest_readings(spark, raw, out, groups=2)
    monkeypatch.setattr(ingest, "_load_batches", load)
    kept = spark.read.parquet(f"{out}/commits").count()
    assert 0 < kept < raw.select("upload_batch").distinct().count()
    resumed = ingest.ingest_readings(spark, raw, out, groups=2)
    assert resumed.count() == clean_readings(raw).count()
    assert spark.read.parquet(f"{out}/commits").count() == raw.select("upload_batch").distinct().count()


def test_ingest_names_missing_columns(spark, sf001):
    raw = load_table(spark, sf001, "lux_readings").drop("Lux_mean_capped", "Latitude")
    with pytest.raises(ValueError, match="Latitude, Lux_mean_capped"):
        ingest.ingest_readings(spark, raw, tempfile.mkdtemp(prefix="ingest-"))


def test_merge_is_idempotent_and_adds_up(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    stored = load_table(spark, sf001, "stored_asset_stats")

    def merge(current):
        as_of = campaign.stored_as_of(current)
        fresh = campaign.new_readings(run.raw_readings, as_of)
        fresh_run = Prioritization(fresh, run.streetlights, run.traffic, registry=run.registry)
        return campaign.fold_new_stats(current, fresh_run.matches, campaign.latest_upload(fresh))

    store = VersionedTable(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(merge(stored))
    once = store.read()
    store.write(merge(once))
    twice = store.read()
    assert store.complete_versions() == [1, 2]
    assert_same_rows(_rows(twice), _rows(once), once.columns)
    total = once.agg(F.sum("observation_count")).first()[0]
    stored_total = stored.agg(F.sum("observation_count")).first()[0]
    later = F.col("received_at") > F.timestamp_micros(F.lit(campaign.stored_as_of(stored)))
    new_matched = run.matches.filter(later).count()
    assert total == stored_total + new_matched


def test_export_writes_readable_reports(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    out = tempfile.mkdtemp(prefix="reports-")
    counts = {r.report_name: r.row_count for r in reporting.export_reports(spark, run, out).collect()}
    assert counts["asset_risk_summary"] == 26
    assert counts["validation_template"] == 17
    for name, table in run.report_tables().items():
        back = spark.read.options(**reporting.CSV_OPTIONS).schema(table.schema).csv(f"{out}/{name}")
        assert back.count() == counts[name]
        assert_same_rows(_rows(back), _rows(table), table.columns)
    assert len(glob.glob(f"{out}/severity_tier_summary/part-*.csv")) == 1
    tiers = [r.severity_tier for r in spark.read.option("header", True).csv(f"{out}/severity_tier_summary").collect()]
    assert tiers == sorted(tiers)


def test_prioritize_fails_before_writing(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    empty = Prioritization(run.raw_readings, run.streetlights.limit(0), run.traffic)
    out = os.path.join(tempfile.mkdtemp(prefix="prioritize-"), "out")
    with pytest.raises(ValueError, match="no rows"):
        reporting.prioritize_assets(spark, empty, out)
    far = run.raw_readings.withColumn("Latitude", F.lit("-45.0"))
    with pytest.raises(ValueError, match="no reading matched"):
        reporting.prioritize_assets(spark, Prioritization(far, run.streetlights, run.traffic), out)
    assert not os.path.exists(out)


def test_stream_over_several_files_with_a_restart_equals_batch(spark, sf001):
    run = Prioritization.from_folder(spark, sf001)
    raw = run.raw_readings
    source = tempfile.mkdtemp(prefix="stream-src-")
    # The readings split into four files by upload time; the last two arrive after a stop.
    quarter = raw.select(F.ntile(4).over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("received_at")).alias("q"), "*")
    for q in range(1, 5):
        quarter.filter(F.col("q") == q).drop("q").coalesce(1).write.parquet(f"{source}/staging-{q}")
    os.makedirs(f"{source}/files")

    def arrive(q):
        (part,) = glob.glob(f"{source}/staging-{q}/part-*.parquet")
        os.rename(part, f"{source}/files/part-{q}.parquet")

    root = tempfile.mkdtemp(prefix="stream-")

    def survey():
        stream = reading_stream(spark, f"{source}/files", max_files_per_trigger=1)
        return SurveyStream(spark, stream, run.registry, run.index, f"{root}/tables", f"{root}/checkpoints")

    arrive(1)
    arrive(2)
    survey().start_asset_groups().awaitTermination()
    first = survey().table("asset_stats")
    assert first.latest() == 2
    arrive(3)
    arrive(4)
    s = survey()
    s.start_asset_groups().awaitTermination()
    s.start_batch_profile().awaitTermination()
    stats = s.table("asset_stats").read()
    assert s.table("asset_stats").latest() == 4
    assert_same_rows(_rows(stats), _rows(run.stats), stats.columns)
    ranked = s.table("ranked_assets").read()
    assert_same_rows(_rows(ranked), _rows(run.ranked_table()), ranked.columns)
    counters = s.table("reading_counters").read().first()
    funnel = run.funnel().first()
    assert (counters.total_rows, counters.eligible_rows, counters.matched_rows) == (
        funnel.total_rows,
        funnel.eligible_rows,
        funnel.matched_rows,
    )
    from luxrank.operators.funnel import upload_batch_profile

    profile = s.table("upload_batch_profile").read()
    assert_same_rows(_rows(profile), _rows(upload_batch_profile(run.annotated)), profile.columns)


def test_values_keep_their_spaces_and_microseconds_in_reports(spark):
    # Ids and times made up for the test.
    table = spark.sql("SELECT '10000192 ' AS asset_id, ' a,\"b\"' AS note, timestamp'2026-03-01 01:02:03.123456' AS t")
    out = tempfile.mkdtemp(prefix="report-values-")
    reporting.write_csv_reports(spark, {"one": table}, out)
    back = spark.read.options(**reporting.CSV_OPTIONS).schema(table.schema).csv(f"{out}/one")
    assert back.collect() == table.collect()


def test_stored_sums_are_updated_in_place_once(spark, sf001):
    from luxrank.plans.merge import update_stored_stats

    run = Prioritization.from_folder(spark, sf001)
    path = tempfile.mkdtemp(prefix="stored-")
    store = VersionedTable(spark, path)
    store.write(load_table(spark, sf001, "stored_asset_stats"))
    once = _rows(update_stored_stats(spark, path, run))
    again = update_stored_stats(spark, path, run)
    assert store.complete_versions() == [1, 2]
    assert_same_rows(_rows(again), once, again.columns)


def test_streams_read_a_table_of_part_files(spark, sf001):
    from luxrank.plans import queries

    folder = tempfile.mkdtemp(prefix="folder-table-")
    for name in ("lux_readings", "streetlight_layer", "traffic_light_layer"):
        load_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    found, expected = queries.stream_asset_stats(spark, folder), queries.asset_stats(spark, folder)
    assert_same_rows(_rows(found), _rows(expected), expected.columns)
    with pytest.raises(Exception, match="(?i)path|schema"):
        reading_stream(spark, tempfile.mkdtemp(prefix="empty-"))


def test_an_invalid_inventory_leaves_the_earlier_registry(spark, sf001):
    lights, traffic = load_table(spark, sf001, "streetlight_layer"), load_table(spark, sf001, "traffic_light_layer")
    out = tempfile.mkdtemp(prefix="registry-")
    before = ingest.ingest_asset_layers(spark, lights, traffic, out).count()
    nowhere = [t.withColumn("lat_", F.lit(None).cast("double")) for t in (lights, traffic)]
    with pytest.raises(ValueError, match="no rows"):
        ingest.ingest_asset_layers(spark, *nowhere, out)
    assert spark.read.parquet(f"{out}/registry").count() == before > 0
