"""luxrank: find the street and roadway lights that most need maintenance.

GPS-tagged light readings are cleaned, matched to the nearest inventory asset
within a distance tolerance, summed per asset, then flagged, tiered and ranked.
Every step is a DataFrame-to-DataFrame function, so the same plans run on a
laptop and on a large cluster; the streaming module keeps the per-asset sums
current while reading files arrive.
"""

from luxrank.settings import MatchSettings, ScoreSettings

__all__ = ["MatchSettings", "ScoreSettings"]
