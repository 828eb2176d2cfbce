"""Alerts, governed readings and campaign updates on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from luxrank.operators import percentiles
from luxrank.plans.campaign_update import folded_files, stored_sums, update_campaign
from luxrank.plans.governed import rebuild_governed_readings
from luxrank.plans.prioritize import Prioritization
from luxrank.sources.store import HadoopPaths, VersionedTable
from luxrank.streaming.survey_stream import SurveyStream, reading_stream
from tests.builders import T0, readings, streetlights, traffic


def test_percentiles_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "_ACCURACY", 20)  # so rough that the search has to narrow several times
    rng = random.Random(4)
    values = [*(rng.choice([0.0, 1.5, -2.0]) for _ in range(300)), *(rng.lognormvariate(0, 30) for _ in range(200))]
    table = spark.createDataFrame([(v,) for v in values], "value double").coalesce(2).cache()
    for percent in ("0.1", "15", "50", "61.7", "99.5", "100"):
        expected = next(v for i, v in enumerate(sorted(values), 1) if i * 1000 >= float(percent) * 10 * len(values))
        assert percentiles.percentile(table, percent) == expected
    assert percentiles.percentile(table.limit(0), "50") is None


def test_governed_readings_keep_versions_and_levels(spark):
    raw = readings(spark, [("1", "2", str(lux), None, None) for lux in range(200)] + [("1", "x", "5", None, None)])
    out = tempfile.mkdtemp(prefix="governed-")
    table = rebuild_governed_readings(spark, raw.unionByName(raw.withColumn("upload_batch", F.lit("later"))), out)
    assert table.count() == 200 and {r.upload_batch for r in table.collect()} == {"batch-a.csv"}
    levels = {r.level: r.lux for r in VersionedTable(spark, f"{out}/levels").read().collect()}
    assert levels == {"lux_cap": 198.0, "low_cutoff": 30.0}
    assert table.where("low_performance = 1").count() == 31 and table.agg(F.max("Lux_mean_capped")).first()[0] == 198.0
    assert rebuild_governed_readings(spark, raw.limit(0), out).count() == 0
    assert VersionedTable(spark, f"{out}/readings").complete_versions() == [1, 2]


def _alerts(rows):
    """First upload at which each light has 20 readings and 30 % low ones, by going through the uploads."""
    found = {}
    for light in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == light]
        for at in sorted({r[2] for r in own}):
            flags = [r[1] for r in own if r[2] <= at]
            if len(flags) >= 20 and sum(flags) / len(flags) >= 0.3:
                found[str(light)] = (at, len(flags), sum(flags))
                break
    return found


def test_alerts_move_with_late_uploads_and_survive_a_restart(spark):
    rng = random.Random(9)
    lights = streetlights(spark, [(str(i), 40.0 + i / 100, -75.0) for i in range(6)])
    run = Prioritization(None, lights, traffic(spark, [(1, 10.0, 10.0, None)]))
    rows = [(rng.randrange(6), int(rng.random() < 0.1 + 0.1 * (i % 6)), T0 + dt.timedelta(hours=rng.randrange(12))) for i in range(260)]
    source, root = tempfile.mkdtemp(prefix="alert-src-"), tempfile.mkdtemp(prefix="alerts-")

    def arrive(part):
        made = readings(spark, [(str(40.0 + light / 100), "-75.0", "3", "3", str(low), "b", at) for light, low, at in part])
        made.coalesce(1).write.mode("append").parquet(source)

    def survey():
        stream = reading_stream(spark, source, max_files_per_trigger=1)
        return SurveyStream(spark, stream, run.registry, run.index, f"{root}/tables", f"{root}/checkpoints")

    def found(name="flag_alerts"):
        return survey().table(name)

    late_first = sorted(rows, key=lambda r: r[2], reverse=True)
    arrive(late_first[:130])
    survey().start_flag_alerts().awaitTermination()
    arrive(late_first[130:])
    survey().start_flag_alerts().awaitTermination()  # goes on from the checkpoint
    alerts = {r.asset_id: (r.alert_at, r.observation_count, r.low_performance_count) for r in found().read().collect()}
    assert alerts == _alerts(rows) and alerts
    replayed = {}
    for version in found("flag_alert_changes").complete_versions():
        for r in found("flag_alert_changes").read(version).collect():
            replayed[r.asset_id] = None if r.change == "withdrawn" else (r.alert_at, r.observation_count, r.low_performance_count)
    assert {k: v for k, v in replayed.items() if v} == alerts


def test_campaign_folds_each_file_once(spark):
    lights, roads = streetlights(spark, [("1", 40.0, -75.0), ("2", 41.0, -75.0)]), traffic(spark, [(1, 10.0, 10.0, None)])
    root = tempfile.mkdtemp(prefix="campaign-")
    uploads = f"{root}/uploads"
    os.makedirs(f"{uploads}/night 2")

    def upload(name, header, *lines):
        with open(f"{uploads}/{name}", "w") as file:
            file.write("\n".join([header, *lines]) + "\n")

    def fold(store="sums"):
        return update_campaign(spark, uploads, f"{root}/{store}", lights, roads, f"{root}/reports-{store}")

    stored = [("city_streetlight", "1", 5, 1, 10.0, 10.0, 50.0, T0), ("city_streetlight", "gone", 7, 7, 1.0, 1.0, 1.0, T0)]
    schema = ("asset_source string, asset_id string, observation_count bigint, low_performance_count bigint, lux_mean_sum double, "
              "lux_mean_capped_sum double, distance_ft_sum double, as_of timestamp")
    for name in ("sums", "at-once"):
        VersionedTable(spark, f"{root}/{name}").write(spark.createDataFrame(stored, schema))
    store = VersionedTable(spark, f"{root}/sums")
    upload("a.csv", "Latitude,Longitude,Lux_mean,Lux_mean_capped,low_performance", "40.0,-75.0,2,2,1", "40.0,-75.0,2,2,1", "x,,,,")
    assert [(r.asset_id, r.observation_count, r.low_performance_count) for r in fold().collect()] == [("1", 7, 3)]
    upload("night 2/b.retry.csv", "note,low_performance,Lux_mean,Lux_mean_capped,Longitude,Latitude", ",0,3,3,-75.0,41.0", ",0,3,3,-75.0,40.0")
    once = {r.asset_id: r for r in fold().collect()}
    assert {k: (r.observation_count, r.low_performance_count) for k, r in once.items()} == {"1": (8, 3), "2": (1, 0)}
    assert {r.asset_id: r for r in fold().collect()} == once and store.complete_versions() == [1, 2, 3]
    assert folded_files(store.read()) == {"a.csv", "night 2/b.retry.csv"}
    assert {r.asset_id for r in stored_sums(store.read()).collect()} == {"1", "2", "gone"}
    assert {r.asset_id: r for r in fold("at-once").collect()} == once
    assert sorted(os.listdir(f"{root}/reports-sums")) == [
        "asset_level_ranked", "asset_source_summary", "severity_tier_summary", "top20_underperforming_assets"]
    upload("c.csv", "Latitude,Longitude,Lux_mean", "1,2,3")
    with pytest.raises(ValueError, match="c.csv .* lacks Lux_mean_capped, low_performance"):
        fold()
    assert store.complete_versions() == [1, 2, 3]


def test_upload_files_are_listed_with_their_headers(spark):
    root = tempfile.mkdtemp(prefix="listing-")
    files = {"a b%20c.csv": "x,y\n1,2\n", "day=1/ä+#.csv": "y\n", "day=2/empty.csv": "", "_hidden/c.csv": "x\n", ".d.csv": "x\n", "note.txt": "x\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    paths = HadoopPaths(spark)
    names = paths.files(root, ".csv")
    assert names == ["a b%20c.csv", "day=1/ä+#.csv", "day=2/empty.csv"]
    assert paths.first_lines(root, names) == ["x,y", "y", ""]
    assert paths.files(f"{root}/absent", ".csv") == []
