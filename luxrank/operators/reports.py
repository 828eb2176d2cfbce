"""Report tables built from the ranked assets and the run counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from luxrank.functions.rounding import round_half_even, safe_ratio
from luxrank.settings import JOIN_METHOD, TIERS, MatchSettings, ScoreSettings

# Attribute columns as the shortlists name them.
REPORT_ATTRIBUTES = [
    ("FIXTUREWAT", "fixture_wattage_type"),
    ("LASTUPDATE", "last_update"),
    ("pole_id", "pole_id"),
    ("Roadway", "roadway"),
    ("fixture_type", "fixture_type"),
    ("power_wattage", "power_wattage"),
    ("life_cycle", "life_cycle"),
    ("SUBTYPE", "subtype"),
]

# Upstream figures in the order the risk summary lists them.
RISK_EXPECTED_METRICS = [
    "ws1_final_csv_total_rows",
    "ws1_final_csv_zero_readings_pct",
    "ws1_cutoff_lux",
    "ws1_cap_lux",
    "ws1_baseline_non_zero_underperforming_pct",
    "ws1_final_csv_low_performance_pct",
]

# Upstream figures in the order the validation table lists them, with the
# names it gives them.
VALIDATION_EXPECTED_METRICS = [
    ("ws1_final_csv_total_rows", "ws1_final_csv_expected_total_rows"),
    ("ws1_final_csv_zero_readings_pct", "ws1_final_csv_expected_zero_readings_pct"),
    ("ws1_cap_lux", "ws1_expected_cap_lux"),
    ("ws1_cutoff_lux", "ws1_expected_cutoff_lux"),
    ("ws1_baseline_non_zero_underperforming_pct", "ws1_baseline_non_zero_underperforming_pct"),
    ("ws1_final_csv_low_performance_pct", "ws1_final_csv_expected_low_performance_pct"),
]


def _report_measures() -> list[Column]:
    return [
        "observation_count",
        "low_performance_count",
        round_half_even(F.col("pct_low_performance") * 100.0, 2).alias("pct_ws1_underperforming_pct"),
        round_half_even(F.col("mean_lux_mean"), 3).alias("mean_lux"),
        round_half_even(F.col("mean_lux_mean_capped"), 3).alias("mean_lux_capped"),
        round_half_even(F.col("mean_matched_distance_ft"), 2).alias("mean_match_distance_ft"),
    ]


def present(ranked: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Shortlist columns: report names, rounding, position and renamed attributes."""
    return ranked.select(
        *leading,
        F.col("rank_overall").alias("rank"),
        "asset_id",
        "asset_source",
        "severity_tier",
        F.col("asset_latitude").alias("latitude"),
        F.col("asset_longitude").alias("longitude"),
        *_report_measures(),
        *(F.col(src).alias(dst) for src, dst in REPORT_ATTRIBUTES),
    )


def top_assets(ranked: DataFrame, k: int = 20) -> DataFrame:
    """The flagged assets with the k smallest ranks, as the shortlist prints them."""
    top = ranked.filter(F.col("asset_flag")).orderBy("rank_overall").limit(k)
    return present(top)


def top_assets_per_source(ranked: DataFrame, k: int = 20) -> DataFrame:
    """The first k flagged assets of each source, numbered within the source.

    A row-number filter over a per-source window lets Spark keep only the
    first k rows per source in every task before the shuffle.
    """
    per_source = Window.partitionBy("asset_source").orderBy("rank_overall")
    top = (
        ranked.filter(F.col("asset_flag"))
        .withColumn("source_rank", F.row_number().over(per_source).cast("long"))
        .filter(F.col("source_rank") <= k)
    )
    return present(top, leading=("source_rank",))


def example_asset(ranked: DataFrame) -> DataFrame:
    """The first flagged asset, or the top-ranked asset when none is flagged."""
    first = ranked.orderBy(F.col("asset_flag").desc(), F.col("rank_overall").asc()).limit(1)
    return first.select(
        F.col("rank_overall").alias("rank"),
        "asset_id",
        "asset_source",
        "severity_tier",
        *_report_measures(),
        "asset_flag",
    )


def priority_assets(ranked: DataFrame) -> DataFrame:
    """Flagged assets in the Critical or High tier: the maintenance map."""
    return ranked.filter(F.col("asset_flag") & F.col("severity_tier").isin(TIERS[0], TIERS[1]))


def _tier_counts(tier: Column) -> list[Column]:
    names = ["critical", "high", "moderate", "low", "insufficient_data"]
    return [F.count_if(tier == F.lit(t)).alias(f"{n}_assets") for t, n in zip(TIERS, names)]


def risk_counts(ranked: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    """Distinct matched ids, assets meeting the minimum, flagged assets and tiers."""
    tier = F.col("severity_tier")
    counts = ranked.agg(
        F.count_distinct("asset_id").alias("total_assets_with_matches"),
        F.count_if(F.col("observation_count") >= F.lit(settings.min_observations)).alias(
            "assets_meeting_min_observations"
        ),
        F.count_if(F.col("asset_flag")).alias("flagged_assets_count"),
        F.count_if(tier == F.lit(TIERS[0])).alias("critical_assets_count"),
        F.count_if(tier == F.lit(TIERS[1])).alias("high_assets_count"),
        F.count_if(tier == F.lit(TIERS[2])).alias("moderate_assets_count"),
        F.count_if(tier == F.lit(TIERS[3])).alias("low_assets_count"),
        F.count_if(tier == F.lit(TIERS[4])).alias("insufficient_data_assets_count"),
        F.count_if(F.col("asset_flag") & tier.isin(TIERS[0], TIERS[1])).alias(
            "critical_high_assets_shown_on_map"
        ),
    )
    pct = safe_ratio(F.col("flagged_assets_count"), F.col("total_assets_with_matches")) * 100.0
    return counts.select(
        "total_assets_with_matches",
        "assets_meeting_min_observations",
        "flagged_assets_count",
        pct.alias("flagged_assets_pct"),
        "critical_assets_count",
        "high_assets_count",
        "moderate_assets_count",
        "low_assets_count",
        "insufficient_data_assets_count",
        "critical_high_assets_shown_on_map",
    )


def tier_summary(ranked: DataFrame) -> DataFrame:
    """Assets per tier that occurs, tiers in alphabetical order."""
    counts = ranked.groupBy("severity_tier").agg(F.count(F.lit(1)).alias("asset_count"))
    return counts.orderBy("severity_tier")


def _source_summary(ranked: DataFrame, median: Column) -> DataFrame:
    count = F.count(F.lit(1))
    flagged = F.count_if(F.col("asset_flag"))
    summary = ranked.groupBy("asset_source").agg(
        count.alias("assets_with_matches"),
        flagged.alias("flagged_assets"),
        *_tier_counts(F.col("severity_tier")),
        F.avg(F.col("pct_low_performance") * 100.0).alias("_avg_pct"),
        median.alias("_median"),
    )
    return summary.select(
        "asset_source",
        "assets_with_matches",
        "flagged_assets",
        "critical_assets",
        "high_assets",
        "moderate_assets",
        "low_assets",
        "insufficient_data_assets",
        round_half_even(F.col("_avg_pct"), 2).alias("avg_pct_low_performance"),
        round_half_even(F.col("_median"), 1).alias("median_observation_count"),
        round_half_even(safe_ratio(F.col("flagged_assets"), F.col("assets_with_matches")) * 100.0, 2).alias(
            "flag_rate_pct"
        ),
    ).orderBy("asset_source")


def source_summary(ranked: DataFrame) -> DataFrame:
    """Per source: tier counts, mean low share, exact median observations, flag rate.

    The exact median keeps one counter per distinct observation count, so its
    memory follows the number of distinct counts, not the number of assets.
    """
    return _source_summary(ranked, F.median(F.col("observation_count").cast("double")))


def approx_source_summary(ranked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``source_summary`` with a sketch-based median, within 1/accuracy in rank."""
    return _source_summary(
        ranked, F.percentile_approx(F.col("observation_count"), 0.5, accuracy).cast("double")
    )


def observation_count_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of observations per matched asset, per source."""
    qs = [round(i / 10, 1) for i in range(1, 10)]
    sketch = metrics.groupBy("asset_source").agg(
        F.percentile_approx("observation_count", qs, accuracy).alias("_values")
    )
    exploded = sketch.select("asset_source", F.posexplode("_values").alias("_i", "value"))
    q = F.element_at(F.array(*(F.lit(v) for v in qs)), F.col("_i") + 1)
    return exploded.select("asset_source", q.alias("q"), F.col("value").cast("long").alias("value"))


def _metric_rows(wide: DataFrame, columns: list[tuple[str, Column]], first_position: int) -> DataFrame:
    """Unpivot a one-row frame into (position, metric, value) rows, value as text."""
    texts = wide.select(*(value.cast("string").alias(name) for name, value in columns))
    names = [name for name, _ in columns]
    long = texts.unpivot([], names, "metric", "value")
    position = F.array_position(F.array(*(F.lit(n) for n in names)), F.col("metric")) + (first_position - 1)
    return long.select(position.cast("long").alias("position"), "metric", "value")


def _expected_rows(expectations: DataFrame, names: list[tuple[str, str]], first_position: int) -> DataFrame:
    sources = [src for src, _ in names]
    picked = expectations.filter(F.col("metric").isin(sources))
    position = F.array_position(F.array(*(F.lit(s) for s in sources)), F.col("metric"))
    label = F.element_at(F.array(*(F.lit(dst) for _, dst in names)), position.cast("int"))
    return picked.select(
        (position + (first_position - 1)).cast("long").alias("position"),
        label.alias("metric"),
        F.col("value").cast("string").alias("value"),
    )


def _settings_rows(
    anchor: DataFrame, match: MatchSettings, score: ScoreSettings, first_position: int
) -> DataFrame:
    return _metric_rows(
        anchor,
        [
            ("join_method", F.lit(JOIN_METHOD)),
            ("distance_tolerance_ft", F.lit(float(match.max_distance_ft))),
            ("min_observations", F.lit(int(score.min_observations))),
            ("asset_flag_threshold", F.lit(float(score.asset_flag_threshold))),
        ],
        first_position,
    )


def risk_summary(
    expectations: DataFrame,
    funnel: DataFrame,
    counts: DataFrame,
    match: MatchSettings = MatchSettings(),
    score: ScoreSettings = ScoreSettings(),
) -> DataFrame:
    """The ordered risk summary: upstream figures, match funnel, asset counts, settings."""
    expected = [(m, m) for m in RISK_EXPECTED_METRICS]
    funnel_rows = _metric_rows(
        funnel,
        [
            ("total_input_rows", F.col("total_rows")),
            ("eligible_rows_for_join", F.col("eligible_rows")),
            ("matched_rows_within_tolerance", F.col("matched_rows")),
            ("unmatched_rows_beyond_tolerance", F.col("unmatched_rows")),
            ("match_rate_of_eligible_rows", round_half_even(F.col("match_rate_of_eligible"), 6)),
            ("matched_rows_pct_of_total_input", round_half_even(F.col("matched_pct_of_total"), 4)),
        ],
        7,
    )
    count_rows = _metric_rows(
        counts,
        [
            ("total_assets_with_matches", F.col("total_assets_with_matches")),
            ("assets_meeting_min_observations", F.col("assets_meeting_min_observations")),
            ("flagged_assets_count", F.col("flagged_assets_count")),
            ("flagged_assets_pct_of_assets_with_matches", round_half_even(F.col("flagged_assets_pct"), 4)),
            ("critical_assets_count", F.col("critical_assets_count")),
            ("high_assets_count", F.col("high_assets_count")),
            ("moderate_assets_count", F.col("moderate_assets_count")),
            ("low_assets_count", F.col("low_assets_count")),
            ("insufficient_data_assets_count", F.col("insufficient_data_assets_count")),
            ("critical_high_assets_shown_on_map", F.col("critical_high_assets_shown_on_map")),
        ],
        13,
    )
    rows = (
        _expected_rows(expectations, expected, 1)
        .unionByName(funnel_rows)
        .unionByName(count_rows)
        .unionByName(_settings_rows(funnel, match, score, 23))
    )
    return rows.coalesce(1).orderBy("position")


def validation_report(
    expectations: DataFrame,
    profile: DataFrame,
    match: MatchSettings = MatchSettings(),
    score: ScoreSettings = ScoreSettings(),
) -> DataFrame:
    """Observed reading figures beside the expected upstream figures and settings."""
    observed = _metric_rows(
        profile,
        [
            ("observed_total_rows_in_input", F.col("total_rows")),
            ("observed_zero_readings_count", F.col("zero_readings_count")),
            ("observed_zero_readings_pct", round_half_even(F.col("zero_readings_pct"), 4)),
            ("observed_cap_value_used_lux", round_half_even(F.col("observed_cap_lux"), 6)),
            ("observed_cutoff_value_used_lux", round_half_even(F.col("observed_cutoff_lux"), 6)),
            ("observed_low_performance_count", F.col("low_performance_count")),
            ("observed_low_performance_share_pct", round_half_even(F.col("low_performance_share_pct"), 4)),
        ],
        1,
    )
    rows = (
        observed.unionByName(_expected_rows(expectations, VALIDATION_EXPECTED_METRICS, 8))
        .unionByName(_settings_rows(profile, match, score, 14))
    )
    return rows.coalesce(1).orderBy("position")


def chart_series(ranked: DataFrame, k: int = 20) -> DataFrame:
    """Bar chart rows for the shortlist, numbered in drawing order (largest rank first)."""
    top = ranked.filter(F.col("asset_flag")).orderBy("rank_overall").limit(k)
    drawn = Window.orderBy(F.col("rank_overall").desc())
    return top.select(
        F.row_number().over(drawn).cast("long").alias("bar_position"),
        "rank_overall",
        F.concat(F.col("asset_id"), F.lit(" ("), F.col("asset_source"), F.lit(")")).alias("label"),
        (F.col("pct_low_performance") * 100.0).alias("pct_low_performance_pct"),
    )


def fixed_decimals(c: Column, places: int) -> Column:
    """The correctly rounded value printed with exactly ``places`` decimals."""
    return F.regexp_replace(F.format_number(c, places), ",", "")


def map_points(priority: DataFrame) -> DataFrame:
    """Map markers of the priority assets: position, tier, colour and popup text."""
    tier = F.col("severity_tier")
    colour = F.when(tier == F.lit(TIERS[0]), "red").when(tier == F.lit(TIERS[1]), "orange").otherwise("black")
    popup = F.concat_ws(
        "<br>",
        F.concat(F.lit("Asset ID: "), F.col("asset_id")),
        F.concat(F.lit("Source: "), F.col("asset_source")),
        F.concat(F.lit("Severity: "), tier),
        F.concat(F.lit("Observation count: "), F.col("observation_count").cast("string")),
        F.concat(F.lit("WS1 underperforming count: "), F.col("low_performance_count").cast("string")),
        F.concat(
            F.lit("% WS1 underperforming: "), fixed_decimals(F.col("pct_low_performance") * 100.0, 2), F.lit("%")
        ),
        F.concat(F.lit("Mean lux capped: "), fixed_decimals(F.col("mean_lux_mean_capped"), 3)),
        F.concat(F.lit("Mean match distance ft: "), fixed_decimals(F.col("mean_matched_distance_ft"), 2)),
    )
    return priority.select(
        "asset_source",
        "asset_id",
        "severity_tier",
        "asset_latitude",
        "asset_longitude",
        colour.alias("colour"),
        popup.alias("popup"),
    )


def map_center(priority: DataFrame) -> DataFrame:
    """Mean position of the priority assets and their number."""
    return priority.agg(
        F.avg("asset_latitude").alias("center_latitude"),
        F.avg("asset_longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("asset_count"),
    )
