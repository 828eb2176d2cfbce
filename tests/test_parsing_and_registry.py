"""Parsing of reading text, eligibility, and the asset registry rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from luxrank.functions.parsing import parse_decimal, parse_flag
from luxrank.functions.rounding import round_half_even
from luxrank.operators import readings as R
from luxrank.operators import registry as G
from luxrank.sources.layers import STREETLIGHT_LAYER, TRAFFIC_LAYER
from tests import builders as B


def test_decimal_literals_only(spark):
    values = [" 3.5 ", "3.5e0", "NaN", "nan", "n/a", "1d", "12.5f", "abc", "", None, "1e400", "-0.01",
              ".5", "5.", "+3", "0x1p3", "Infinity", "\t7 ", "1e", "--1", "38.5x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [3.5, 3.5, None, None, None, None, None, None, None, None, None, -0.01,
                   0.5, 5.0, 3.0, None, None, 7.0, None, None, None]


def test_flag_truncates_and_reads_words(spark):
    values = ["1.9", "2", "-0.5", "True", "FALSE", "yes", "", None, "1.0", "0.0", "1e400"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_flag("v")).collect()]
    assert got == [1, 2, 0, 1, 0, None, None, None, 1, 0, None]


def test_round_half_even_in_double(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (2.675,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.55, 2.68, -0.12]


def test_clean_and_rejected_account_for_every_row(spark):
    raw = B.readings(
        spark,
        [
            ("38.4", "-121.9", "5", "5", "0"),
            ("38.4", "-121.9", "5", "5", "0"),  # repeated row stays repeated
            ("0", "0", "-0.01", "-0.01", "1"),  # (0, 0) is valid, negative lux kept
            ("n/a", "-121.9", "5", "5", "0"),
            ("38.4", None, "5", "5", "0"),
            ("38.4", "-121.9", "NaN", "5", "0"),
            ("38.4", "-121.9", "5", "", "0"),
            ("38.4", "-121.9", "5", "5", "yes"),
            ("91.5", "-121.9", "5", "5", "0"),
            ("38.4", "-180.5", "5", "5", "0"),
            ("90", "180", "1d", "5", "0"),
        ],
    )
    clean = R.clean_readings(raw).collect()
    assert len(clean) == 3
    assert sorted(r.Lux_mean for r in clean) == [-0.01, 5.0, 5.0]
    reasons = [r.reason for r in R.rejected_readings(raw).orderBy("received_at").collect()]
    assert reasons == [
        "missing_latitude",
        "missing_longitude",
        "missing_lux_mean",
        "missing_lux_mean_capped",
        "missing_low_performance",
        "latitude_out_of_range",
        "longitude_out_of_range",
        "missing_lux_mean",
    ]


def test_reading_profile_divides_by_all_rows(spark):
    raw = B.readings(
        spark,
        [("1", "1", "0", "0", "1"), ("1", "1", "0.4", "0.4", "1"), ("1", "1", "9", "9", "2"), ("x", "1", "0", "0", "1")],
    )
    p = R.reading_profile(raw).first()
    assert p.total_rows == 4
    assert p.zero_readings_count == 1
    assert p.zero_readings_pct == 25.0
    assert p.low_performance_count == 4
    assert p.observed_cap_lux == 9.0
    assert p.observed_cutoff_lux == 0.4


def _layers(spark, lights, roads):
    return [(B.streetlights(spark, lights), STREETLIGHT_LAYER), (B.traffic(spark, roads), TRAFFIC_LAYER)]


def test_registry_rules(spark):
    layers = _layers(
        spark,
        [
            ("7", 95.0, 1.0),  # bad latitude: the next valid row of id 7 wins
            ("7", 10.0, 1.0),
            ("7", 10.1, 1.0),
            (None, 11.0, 1.0),  # null ids collapse into one asset 'nan'
            (None, 12.0, 1.0),
            ("007", 13.0, 1.0),  # ids compare as exact text
            ("8", float("nan"), 1.0),
        ],
        [
            (7, 20.0, 2.0, "Roadway Light"),  # shared id with the street light layer
            (9, 21.0, 2.0, " service METER "),
            (10, 22.0, 2.0, "Pole -\tService Meter "),
            (11, 23.0, 2.0, None),
            (None, 24.0, -180.5, "Roadway Light"),
        ],
    )
    reg = {(r.asset_source, r.asset_id): r for r in G.build_registry(layers).collect()}
    assert set(reg) == {
        ("city_streetlight", "7"),
        ("city_streetlight", "nan"),
        ("city_streetlight", "007"),
        ("traffic_roadway_light", "7"),
        ("traffic_roadway_light", "11"),
    }
    assert reg[("city_streetlight", "7")].asset_latitude == 10.0
    assert reg[("city_streetlight", "nan")].asset_latitude == 11.0
    assert reg[("traffic_roadway_light", "11")].SUBTYPE is None
    rejects = sorted((r.asset_id, r.reason) for r in G.registry_rejects(layers).collect())
    assert rejects == sorted(
        [
            ("7", "coordinate_out_of_range"),
            ("7", "duplicate_id"),
            ("nan", "duplicate_id"),
            ("8", "missing_coordinate"),
            ("9", "service_meter"),
            ("10", "service_meter"),
            ("nan", "coordinate_out_of_range"),
        ]
    )
    funnel = {r.asset_source: r for r in G.registry_funnel(layers).collect()}
    assert funnel["city_streetlight"].rows_read == 7
    assert funnel["city_streetlight"].kept_rows == 3
    assert funnel["traffic_roadway_light"].service_meter_rows == 2
    shared = G.shared_asset_ids(G.build_registry(layers)).collect()
    assert [r.asset_id for r in shared] == ["7"]


def test_missing_exclusion_column_is_named(spark):
    roads = B.traffic(spark, [(1, 1.0, 1.0, "Roadway Light")]).drop("SUBTYPE")
    with pytest.raises(ValueError, match="SUBTYPE"):
        G.build_registry([(roads, TRAFFIC_LAYER)])


def test_missing_reading_columns_are_named_in_order(spark):
    raw = B.readings(spark, [("1", "1", "1", "1", "1")]).drop("Lux_mean", "Latitude")
    with pytest.raises(ValueError, match="Latitude, Lux_mean"):
        R.clean_readings(raw)


def test_csv_uploads_read_as_text_give_the_same_clean_rows(spark, sf001, tmp_path):
    from luxrank.sources.tables import load_table, read_uploads

    raw = load_table(spark, sf001, "lux_readings")
    path = str(tmp_path / "uploads")
    raw.select(*R.READING_COLUMNS).write.option("header", True).csv(path)  # only the columns a file must have
    back = read_uploads(spark, path)
    assert dict(back.dtypes)["Latitude"] == "string"
    assert back.where("upload_batch IS NULL OR received_at IS NULL").isEmpty()
    assert R.clean_readings(back).count() == R.clean_readings(raw).count()
    assert R.rejected_readings(back).count() == R.rejected_readings(raw).count()
