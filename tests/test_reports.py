"""Report tables checked against their own definitions."""

from __future__ import annotations

from luxrank.plans import queries


def test_approximate_median_and_deciles_are_within_bounds(spark, sf001):
    ranked = queries.ranked_assets(spark, sf001).collect()
    counts: dict[str, list[int]] = {}
    for r in ranked:
        counts.setdefault(r.asset_source, []).append(r.observation_count)

    def acceptable(values, v, q):
        n = len(values)
        below = sum(1 for x in values if x <= v)
        above = sum(1 for x in values if x >= v)
        return below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n

    for row in queries.approx_source_summary(spark, sf001).collect():
        assert acceptable(counts[row.asset_source], row.median_observation_count, 0.5)
    deciles = queries.observation_count_quantiles(spark, sf001).collect()
    assert len(deciles) == 9 * len(counts)
    last: dict[str, int] = {}
    for row in sorted(deciles, key=lambda r: (r.asset_source, r.q)):
        assert acceptable(counts[row.asset_source], row.value, row.q)
        assert row.value >= last.get(row.asset_source, row.value)
        last[row.asset_source] = row.value


def test_metric_tables_are_ordered_and_consistent(spark, sf001):
    risk = queries.risk_summary(spark, sf001).collect()
    assert [r.position for r in risk] == list(range(1, 27))
    values = {r.metric: r.value for r in risk}
    funnel = queries.match_funnel(spark, sf001).first()
    counts = queries.risk_counts(spark, sf001).first()
    assert int(values["total_input_rows"]) == funnel.total_rows
    assert int(values["matched_rows_within_tolerance"]) == funnel.matched_rows
    assert int(values["flagged_assets_count"]) == counts.flagged_assets_count
    assert float(values["distance_tolerance_ft"]) == 100.0
    assert float(values["ws1_cap_lux"]) > 0
    validation = queries.validation_report(spark, sf001).collect()
    assert [r.position for r in validation] == list(range(1, 18))
    assert validation[13].metric == "join_method"
    profile = queries.reading_profile(spark, sf001).first()
    assert int(validation[0].value) == profile.total_rows
    assert float(validation[3].value) == round(profile.observed_cap_lux, 6)


def test_ranking_laws(spark, sf001):
    ranked = queries.ranked_assets(spark, sf001).orderBy("rank_overall").collect()
    flagged = [r.rank_overall for r in ranked if r.asset_flag]
    assert flagged == list(range(1, len(flagged) + 1))
    assert all(r.severity_tier in ("Critical", "High") for r in ranked if r.asset_flag)
    tiers = [r.severity_tier for r in ranked]
    first_insufficient = tiers.index("Insufficient data") if "Insufficient data" in tiers else len(tiers)
    assert all(t == "Insufficient data" for t in tiers[first_insufficient:])
    priority = queries.priority_assets(spark, sf001).count()
    assert priority == len(flagged)
    stats_total = sum(r.observation_count for r in queries.asset_stats(spark, sf001).collect())
    assert stats_total == queries.match_funnel(spark, sf001).first().matched_rows
