"""Run parameters and the fixed constants of the scoring rules."""

from __future__ import annotations

from dataclasses import dataclass

# Mean Earth radius in metres and the length of one foot in metres.
EARTH_RADIUS_M = 6_371_000.0
METRES_PER_FOOT = 0.3048

# Source tags of the two inventory layers, in registry order.
STREETLIGHT_SOURCE = "city_streetlight"
TRAFFIC_SOURCE = "traffic_roadway_light"

# Severity tiers from most to least severe; the position is the severity rank.
TIERS = ("Critical", "High", "Moderate", "Low", "Insufficient data")

# Name under which the reports record how readings were matched to assets.
JOIN_METHOD = "nearest_neighbor_haversine_cell_grid"


@dataclass(frozen=True)
class MatchSettings:
    """How readings are matched to assets."""

    max_distance_ft: float = 100.0


@dataclass(frozen=True)
class ScoreSettings:
    """How matched assets are flagged and tiered.

    The Critical and Moderate cuts are fixed by the scoring rules; the High
    cut is the flag threshold, so it moves with it.
    """

    min_observations: int = 20
    asset_flag_threshold: float = 0.30
    critical_cut: float = 0.50
    moderate_cut: float = 0.15
