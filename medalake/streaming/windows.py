"""Tumbling, sliding and session windows over the result topic.

These jobs use no watermark because they must not drop late messages. Each upserts the windows
affected by a batch, so the tables also include windows that are still open.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import MEASURE_COLUMNS, RESULT_TOPIC, select_result_payload_fields
from medalake.functions.text import normalized, utf8_text
from medalake.functions.times import period_start, shifted, utc_date
from medalake.operators.averages import AveragesSpec
from medalake.operators.cleaning import normalize_text, require_present
from medalake.operators.increments import add_to_totals
from medalake.operators.joins import partners_of
from medalake.operators.latest import latest_by
from medalake.operators.messages import decode
from medalake.operators.ordered import merge_sessions
from medalake.plans.common import event_time, filter_finite_measures, medal_counts
from medalake.sources.tables import UpsertTable
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table
from medalake.workspace import cached

ALLOWED_LATENESS = timedelta(hours=2)
SLIDING_LENGTH = timedelta(hours=24)
SLIDING_STEP = timedelta(hours=6)
SESSION_GAP = timedelta(minutes=30)

_WINDOW_AVERAGES = AveragesSpec(
    "athlete_id", "athlete_id", ("window_start", "sport", "sex"), MEASURE_COLUMNS
)


class HourlyMedals(Consumer):
    """Count results and medals per event-time hour and country, with one state row per group."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, path)
        self.table = UpsertTable(spark, path, ["window_start", "country_noc"])
        self.late_after = allowed_lateness

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        fields = select_result_payload_fields("country_noc", "medal", "timestamp")
        on_time = F.col("on_time")
        counts = (
            decode(sources.message_stream(RESULT_TOPIC), fields)
            .withColumn("event_time", event_time())
            .withColumn(
                "on_time", F.col("broker_ts") <= shifted("event_time", self.late_after)
            )
            .withColumn("medal", F.when(on_time, normalized("medal")))
            .groupBy(
                F.window("event_time", "1 hour")["start"].alias("window_start"),
                normalized("country_noc").alias("country_noc"),
            )
            .agg(
                F.count_if(on_time).alias("on_time"),
                *medal_counts(),
                F.count_if(~on_time).alias("late"),
            )
        )
        return stream_to_table(
            self.table, counts, self.table.upsert, follow=follow, mode="update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RecentPhysique(Consumer):
    """Average height and weight per sport and sex over sliding windows of arrival time.

    Messages are joined and pre-aggregated once per slide interval. Only those partial totals are
    then exploded into the windows that cover the interval.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = UpsertTable(spark, path, _WINDOW_AVERAGES.group_by)

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        athlete_dim = filter_finite_measures(sources.bio).select(
            "athlete_id", "sex", *MEASURE_COLUMNS
        )
        slide_offsets = range(SLIDING_LENGTH // SLIDING_STEP)
        window_starts = F.array(
            *(
                shifted("window_start", -offset * SLIDING_STEP)
                for offset in slide_offsets
            )
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with partners_of(batch_df, athlete_dim, "athlete_id") as athletes:
                slide_totals = _WINDOW_AVERAGES.totals(
                    batch_df, normalize_text(athletes, ["sex"])
                )
                increments = slide_totals.withColumn(
                    "window_start", F.explode(window_starts)
                )
                add_to_totals(
                    self.table, _WINDOW_AVERAGES, increments, batch_id, "window_start"
                )

        messages = sources.message_stream(RESULT_TOPIC)
        facts = decode(
            messages, select_result_payload_fields("athlete_id", "sport")
        ).select(
            "athlete_id",
            normalized("sport").alias("sport"),
            period_start("broker_ts", SLIDING_STEP).alias("window_start"),
        )
        return stream_to_table(self.table, facts, write_batch, follow=follow)

    def read(self) -> DataFrame:
        return _WINDOW_AVERAGES.report(self.table.read())


class PublishSessions(Consumer):
    """Sessionize messages by key. A late message can extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, path)
        # Including last_date in the key lets reads that filter on it skip old files.
        self.table = UpsertTable(spark, path, ["key", "first_ts", "last_date"])
        self.gap = gap

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        intervals = require_present(
            sources.message_stream(RESULT_TOPIC), ["msg_key"]
        ).select(
            utf8_text("msg_key").alias("key"),
            F.col("broker_ts").alias("first_ts"),
            F.col("broker_ts").alias("last_ts"),
            F.lit(1).alias("messages"),
            F.coalesce(F.length("msg_value"), F.lit(0)).alias("payload_bytes"),
        )
        return stream_to_table(self.table, intervals, self._write, follow=follow)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_date")

    def _sessions_of(self, intervals: DataFrame) -> DataFrame:
        sessions = merge_sessions(
            intervals, "key", self.gap, ["messages", "payload_bytes"]
        )
        return sessions.withColumn("last_date", utc_date("last_ts"))

    def _write(self, intervals: DataFrame, batch_id: int) -> None:
        """Merge new intervals with stored sessions within the gap and delete superseded sessions."""
        if not self.table.exists():
            self.table.upsert(self._sessions_of(intervals), batch_id)
            return
        with cached(self._sessions_of(intervals)) as new_sessions:
            cutoff_date = new_sessions.agg(
                utc_date(shifted(F.min("first_ts"), -self.gap))
            ).first()[0]
            recent_sessions = self.table.read().filter(
                F.col("last_date") >= cutoff_date
            )
            candidates = recent_sessions.join(new_sessions, "key", "left_semi")
            tombstones = candidates.withColumn("messages", F.lit(0))
            merged_sessions = self._sessions_of(new_sessions.unionByName(candidates))
            changes = latest_by(
                merged_sessions.unionByName(tombstones), self.table.key, ["messages"]
            )
            self.table.upsert(changes, batch_id, delete_when=F.col("messages") == 0)


def stream_hourly_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results and medals per country and event-time hour, and late messages separately."""
    return HourlyMedals.drain(spark, data_dir)


def stream_sliding_physique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average height and weight per sport and sex over 24-hour arrival windows, every 6 hours."""
    return RecentPhysique.drain(spark, data_dir)


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's message sessions: initial publication, then replays and corrections."""
    return PublishSessions.drain(spark, data_dir)
