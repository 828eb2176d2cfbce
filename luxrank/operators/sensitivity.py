"""How the results move with the match tolerance and the scoring parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luxrank.operators.nearest import build_cell_index, match_typed
from luxrank.operators.registry import KEY
from luxrank.operators.scoring import flag_column, tier_column
from luxrank.settings import TIERS, ScoreSettings

TOLERANCES_FT = (25.0, 50.0, 75.0, 100.0, 150.0)
THRESHOLDS = (0.20, 0.25, 0.30, 0.35, 0.40, 0.50)
MIN_OBSERVATIONS = (10, 20, 30)


def tolerance_sensitivity(
    typed: DataFrame,
    registry: DataFrame,
    tolerances: Sequence[float] = TOLERANCES_FT,
    score: ScoreSettings = ScoreSettings(),
) -> DataFrame:
    """Matched rows, matched assets, flagged assets and mean distance per tolerance.

    The nearest asset does not depend on the tolerance, so the readings are
    matched once at the largest tolerance; each smaller tolerance keeps the
    matches within it. Per-asset sums are then taken for all tolerances in one
    grouped pass.
    """
    widest = max(tolerances)
    index = build_cell_index(registry, widest)
    matches = match_typed(typed, index, widest).select(*KEY, "low_performance", "matched_distance_ft")
    within = [(F.col("matched_distance_ft") <= F.lit(float(t))) for t in tolerances]
    per_asset = matches.groupBy(*KEY).agg(
        *(F.count_if(w).alias(f"n{i}") for i, w in enumerate(within)),
        *(F.sum(F.when(w, F.col("low_performance"))).alias(f"low{i}") for i, w in enumerate(within)),
        *(F.sum(F.when(w, F.col("matched_distance_ft"))).alias(f"dist{i}") for i, w in enumerate(within)),
    )
    totals = []
    for i, _ in enumerate(tolerances):
        n = F.col(f"n{i}")
        share = F.try_divide(F.col(f"low{i}").cast("double"), n.cast("double"))
        flagged = (n >= F.lit(score.min_observations)) & (share >= F.lit(score.asset_flag_threshold))
        totals += [
            F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(f"m{i}"),
            F.count_if(n > 0).alias(f"a{i}"),
            F.count_if(F.coalesce(flagged, F.lit(False))).alias(f"f{i}"),
            F.try_divide(F.sum(F.col(f"dist{i}")), F.sum(n).cast("double")).alias(f"d{i}"),
        ]
    wide = per_asset.agg(*totals)
    stacked = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(float(t)).alias("max_distance_ft"),
                    F.col(f"m{i}").alias("matched_rows"),
                    F.col(f"a{i}").alias("assets_with_matches"),
                    F.col(f"f{i}").alias("flagged_assets"),
                    F.col(f"d{i}").alias("mean_matched_distance_ft"),
                )
                for i, t in enumerate(tolerances)
            )
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def threshold_sensitivity(
    metrics: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    min_observations: Sequence[int] = MIN_OBSERVATIONS,
) -> DataFrame:
    """Flagged assets and tier counts for every threshold and minimum pair.

    All pairs are counted in a single aggregation over the metrics.
    """
    names = ["critical", "high", "moderate", "low", "insufficient_data"]
    aggs = []
    pairs = [(t, m) for t in thresholds for m in min_observations]
    for j, (t, m) in enumerate(pairs):
        settings = ScoreSettings(min_observations=m, asset_flag_threshold=t)
        tier = tier_column(settings)
        aggs.append(F.count_if(flag_column(settings)).alias(f"f{j}"))
        aggs.extend(F.count_if(tier == F.lit(name)).alias(f"{n}{j}") for name, n in zip(TIERS, names))
    wide = metrics.agg(*aggs)
    stacked = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(float(t)).alias("asset_flag_threshold"),
                    F.lit(int(m)).cast("long").alias("min_observations"),
                    F.col(f"f{j}").alias("flagged_assets"),
                    *(F.col(f"{n}{j}").alias(f"{n}_assets") for n in names),
                )
                for j, (t, m) in enumerate(pairs)
            )
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")
