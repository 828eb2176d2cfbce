"""The prioritization run: one object that composes every table lazily.

Each property builds its DataFrame once from the ones before it, so a report
job and an ad-hoc query share one plan: registry → cell index → matches →
per-asset sums → metrics → scores → ranking. The ranked table is numbered
through a written table (see ``number_rows``), and every report reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from luxrank.operators import funnel as funnel_ops
from luxrank.operators import nearest, readings, registry, reports, scoring, stats
from luxrank.session import broadcast_limit, write_and_read
from luxrank.settings import MatchSettings, ScoreSettings
from luxrank.sources.layers import STREETLIGHT_LAYER, TRAFFIC_LAYER
from luxrank.sources.tables import load_readings, load_table


class Prioritization:
    """All tables of one run over raw readings and the two inventory layers."""

    def __init__(
        self,
        raw_readings: DataFrame | None,
        streetlights: DataFrame,
        traffic: DataFrame,
        expectations: DataFrame | None = None,
        match: MatchSettings = MatchSettings(),
        score: ScoreSettings = ScoreSettings(),
        broadcast: bool | None = None,
        registry: DataFrame | None = None,
    ):
        self._raw_readings = raw_readings
        self.streetlights = streetlights
        self.traffic = traffic
        self._expectations = expectations
        self._source: tuple[SparkSession, str] | None = None
        self.match = match
        self.score = score
        self._broadcast = broadcast
        self._registry_size: tuple[int, int] | None = None
        if registry is not None:
            self.__dict__["registry"] = registry

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        match: MatchSettings = MatchSettings(),
        score: ScoreSettings = ScoreSettings(),
    ) -> Prioritization:
        """A run over the survey tables of a folder of Parquet files."""
        run = cls(
            None,
            load_table(spark, folder, "streetlight_layer"),
            load_table(spark, folder, "traffic_light_layer"),
            None,
            match,
            score,
        )
        run._source = (spark, folder)
        return run

    @property
    def raw_readings(self) -> DataFrame:
        """The readings as uploaded, read from the folder when first needed."""
        if self._raw_readings is None:
            self._raw_readings = load_readings(*self._source)
        return self._raw_readings

    @property
    def expectations(self) -> DataFrame | None:
        """Upstream figures for the reports, read from the folder when first needed."""
        if self._expectations is None and self._source is not None:
            self._expectations = load_table(*self._source, "upstream_expectations")
        return self._expectations

    @property
    def tolerance(self) -> float:
        return float(self.match.max_distance_ft)

    @cached_property
    def layers(self):
        return [(self.streetlights, STREETLIGHT_LAYER), (self.traffic, TRAFFIC_LAYER)]

    @cached_property
    def registry(self) -> DataFrame:
        """The asset registry, written once so every step reads the same small table.

        Its size is observed while it is written, for the broadcast check of
        the cell index.
        """
        size = Observation("registry_size")
        built = registry.build_registry(self.layers).observe(size, *nearest.registry_size_columns())
        written = write_and_read(built, "registry")
        self._registry_size = (int(size.get["n"]), int(size.get["t"]))
        return written

    @cached_property
    def index(self) -> nearest.CellIndex:
        assets = self.registry
        broadcast = self._broadcast
        if broadcast is None and self._registry_size is not None:
            limit = broadcast_limit(assets.sparkSession)
            broadcast = nearest.cell_bytes_estimate(*self._registry_size) <= limit
        return nearest.build_cell_index(assets, self.tolerance, broadcast=broadcast)

    @cached_property
    def clean(self) -> DataFrame:
        return readings.clean_readings(self.raw_readings)

    @cached_property
    def typed(self) -> DataFrame:
        """Every reading typed, with ``_eligible``; the input of every match."""
        return readings.typed_readings(self.raw_readings)

    @cached_property
    def matches(self) -> DataFrame:
        return nearest.match_typed(self.typed, self.index, self.tolerance)

    @cached_property
    def annotated(self) -> DataFrame:
        """Every reading with its match outcome (``_eligible``, ``_matched``)."""
        return nearest.match_typed(self.typed, self.index, self.tolerance, keep_unmatched=True)

    @cached_property
    def reading_groups(self) -> DataFrame:
        """The one pass over the readings that every table of the run uses.

        All readings are grouped by their matched asset, readings without one
        under a null asset, and each group keeps the per-asset sums and the
        run counters. Partial aggregation bounds the work of the large null
        group. The result has one row per matched asset plus one, and is
        written once.
        """
        return write_and_read(funnel_ops.reading_groups(self.annotated), "reading_groups")

    @cached_property
    def stats(self) -> DataFrame:
        return funnel_ops.stats_from_groups(self.reading_groups)

    @cached_property
    def metrics(self) -> DataFrame:
        """Per-asset metrics with registry order columns kept for ranking."""
        return stats.asset_metrics(self.stats, self.registry, keep_order=True)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_assets(self.metrics, self.score)

    @cached_property
    def ranked(self) -> DataFrame:
        """Scored assets numbered in maintenance order; written once, then reused."""
        return scoring.rank_scored(self.scored)

    def ranked_table(self) -> DataFrame:
        return scoring.ranked_table(self.ranked)

    def priority(self) -> DataFrame:
        return reports.priority_assets(self.ranked_table())

    def funnel(self) -> DataFrame:
        return funnel_ops.funnel_from_groups(self.reading_groups)

    def profile(self) -> DataFrame:
        return funnel_ops.profile_from_groups(self.reading_groups)

    def risk_counts(self) -> DataFrame:
        return reports.risk_counts(self.scored, self.score)

    def risk_summary(self) -> DataFrame:
        return reports.risk_summary(self.expectations, self.funnel(), self.risk_counts(), self.match, self.score)

    def validation_report(self) -> DataFrame:
        return reports.validation_report(self.expectations, self.profile(), self.match, self.score)

    def report_tables(self, k: int = 20) -> dict[str, DataFrame]:
        """The seven report tables, by the folder name each is written under."""
        ranked = self.ranked_table()
        return {
            "asset_level_ranked": ranked.orderBy("rank_overall"),
            "top20_underperforming_assets": reports.top_assets(ranked, k),
            "example_asset_metrics": reports.example_asset(ranked),
            "asset_risk_summary": self.risk_summary(),
            "severity_tier_summary": reports.tier_summary(ranked),
            "validation_template": self.validation_report(),
            "asset_source_summary": reports.source_summary(ranked),
        }

    def figure_tables(self, k: int = 20) -> dict[str, DataFrame]:
        """Data behind the bar chart and the maintenance map."""
        priority = self.priority()
        return {
            "chart_series": reports.chart_series(self.ranked_table(), k),
            "map_points": reports.map_points(priority),
            "map_center": reports.map_center(priority),
        }
