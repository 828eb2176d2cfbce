"""Keeping per-asset sums, run counters and the ranking current as files arrive.

Reading files are read as a stream, typed and matched against a fixed asset
registry (a stream-static join on the cell key), and folded into Spark's
state store by a streaming aggregation: one state row per matched asset,
plus one for readings without an asset, or one per upload batch. There is no
watermark, so late rows still count, and repeated rows count each time.

After each micro-batch the complete aggregate is written as a new version of
the output table (see ``VersionedTable``), numbered by the batch id. The
checkpoint folder holds the progress and the state, so a restarted query
resumes exactly: a replayed batch finds its version already complete and is
not written twice. A change of registry or tolerance needs a fresh
checkpoint; the flag and tier parameters only affect the ranked output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from luxrank.operators import alerts
from luxrank.operators import funnel as funnel_ops
from luxrank.operators.nearest import CellIndex, match_typed
from luxrank.operators.readings import typed_readings
from luxrank.operators.scoring import rank_scored, ranked_table, score_assets
from luxrank.operators.stats import STATS_COLUMNS, asset_metrics
from luxrank.settings import MatchSettings, ScoreSettings
from luxrank.sources.store import HadoopPaths, VersionedTable


def reading_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet table of readings as a stream of its files, in arrival order.

    The table is a folder of part files or one file. A path without any file
    is an error, as its stream would stay silent.
    """
    table = spark.read.parquet(path)
    if not table.inputFiles():
        raise ValueError(f"no reading files in {path}")
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if HadoopPaths(spark).is_file(path):  # streams read folders, so the file is picked from its own
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


class SurveyStream:
    """Streaming jobs over one reading stream and one fixed registry."""

    def __init__(
        self,
        spark: SparkSession,
        raw_stream: DataFrame,
        registry: DataFrame,
        index: CellIndex,
        out_root: str,
        checkpoint_root: str,
        match: MatchSettings = MatchSettings(),
        score: ScoreSettings = ScoreSettings(),
    ):
        self.spark = spark
        self.raw_stream = raw_stream
        self.registry = registry
        self.index = index
        self.out_root = out_root.rstrip("/")
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.match = match
        self.score = score

    def table(self, name: str) -> VersionedTable:
        """An output table of the stream jobs: asset_stats, reading_counters,
        ranked_assets, flag_alerts, flag_alert_changes or upload_batch_profile."""
        return VersionedTable(self.spark, f"{self.out_root}/{name}")

    def _annotated(self) -> DataFrame:
        typed = typed_readings(self.raw_stream)
        return match_typed(typed, self.index, float(self.match.max_distance_ft), keep_unmatched=True)

    def _start(self, aggregate: DataFrame, name: str, sink, trigger: dict) -> StreamingQuery:
        writer = (
            aggregate.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
            .foreachBatch(sink)
            .queryName(f"luxrank_{name}_{abs(hash(self.out_root))}")
        )
        return writer.trigger(**trigger).start()

    def start_asset_groups(self, trigger: dict | None = None, ranked: bool = True) -> StreamingQuery:
        """Keep per-asset sums and run counters current, and the ranking if asked.

        State is one row per matched asset plus one for unmatched readings.
        """
        groups = funnel_ops.reading_groups(self._annotated())
        groups_table = self.table("asset_groups")
        stats_table = self.table("asset_stats")
        counters_table = self.table("reading_counters")
        ranked_table_ = self.table("ranked_assets")

        def sink(batch: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            # Written first: a micro-batch that is used twice is read and matched twice.
            groups_table.write(batch, version)
            written_groups = groups_table.read(version)
            stats_table.write(funnel_ops.stats_from_groups(written_groups).select(*STATS_COLUMNS), version)
            counters_table.write(funnel_ops.counters_from_groups(written_groups), version)
            if ranked:
                written = stats_table.read(version)
                metrics = asset_metrics(written, self.registry, keep_order=True)
                ranked_table_.write(ranked_table(rank_scored(score_assets(metrics, self.score))), version)
                ranked_table_.drop_superseded()
            for table in (groups_table, stats_table, counters_table):
                table.drop_superseded()

        return self._start(groups, "asset_groups", sink, trigger or {"availableNow": True})

    def start_flag_alerts(self, trigger: dict | None = None) -> StreamingQuery:
        """Raise an alert for each light when its readings first meet the flag rule.

        State is one row per matched asset and upload time, so a late upload
        can move, add or withdraw an alert. Each micro-batch replaces the table
        ``flag_alerts`` and adds a version to ``flag_alert_changes`` that holds
        only the alerts it raised, changed or withdrew.
        """
        matches = match_typed(typed_readings(self.raw_stream), self.index, float(self.match.max_distance_ft))
        alerts_table, changes_table = self.table("flag_alerts"), self.table("flag_alert_changes")

        def sink(batch: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            alerts_table.write(alerts.flag_alerts(batch, self.score), version)
            earlier = [v for v in alerts_table.complete_versions() if v < version]
            before = alerts_table.read(earlier[-1]) if earlier else None
            changes_table.write(alerts.alert_changes(before, alerts_table.read(version)), version)
            alerts_table.drop_superseded()

        return self._start(alerts.upload_sums(matches), "flag_alerts", sink, trigger or {"availableNow": True})

    def start_batch_profile(self, trigger: dict | None = None) -> StreamingQuery:
        """Keep one profile row per upload batch current; state is one row per batch."""
        profile = funnel_ops.upload_batch_profile(self._annotated())
        table = self.table("upload_batch_profile")

        def sink(batch: DataFrame, batch_id: int) -> None:
            table.write(batch, batch_id + 1)
            table.drop_superseded()

        return self._start(profile, "upload_batch_profile", sink, trigger or {"availableNow": True})
