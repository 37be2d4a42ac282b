"""Current-state tables built from topics with duplicate, out-of-order and corrected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import (
    ENTRANT_KEY,
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    RESULT_FIELDS,
    RESULT_TOPIC,
    SUMMARY_TOPIC,
    select_result_payload_fields,
)
from medalake.functions.text import normalized
from medalake.operators.cleaning import normalize_text, require_present
from medalake.operators.increments import add_to_totals
from medalake.operators.joins import partners_of
from medalake.operators.messages import decode
from medalake.plans.common import (
    FINITE_BODY_MEASURE_AVERAGES,
    event_time,
    published_averages,
    build_silver_bio,
)
from medalake.plans.register import AthleteDimension
from medalake.session import default_settings
from medalake.sources.tables import UpsertTable
from medalake.sources.topics import POSITION
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table, start
from medalake.workspace import materialize

# The state has one entry per result, so use RocksDB to keep it on executor disks, off the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if all its occurrences share a batch timestamp.
    """
    flagged_df = (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


class ReplaySafeGold(Consumer):
    """Maintains gold averages using the batch job's rules, deduplicating replayed results."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = UpsertTable(spark, path, GROUP_COLUMNS)

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        # Building the silver table shuffles the whole register, so materialize it once per run.
        bio_df = materialize(
            build_silver_bio(sources.bio).select("athlete_id", "sex", *MEASURE_COLUMNS)
        )

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            with partners_of(batch_df, bio_df, "athlete_id") as athletes_df:
                increments_df = FINITE_BODY_MEASURE_AVERAGES.totals_by_key(
                    batch_df, athletes_df
                )
                add_to_totals(
                    self.table, FINITE_BODY_MEASURE_AVERAGES, increments_df, batch_no
                )

        results_df = decode(sources.message_stream(RESULT_TOPIC), RESULT_FIELDS).select(
            *RESULT_FIELDS
        )
        new_results_df = deduplicate_stream(
            normalize_text(require_present(results_df, ["athlete_id"]))
        )
        facts_df = new_results_df.select("athlete_id", "sport", "medal", "country_noc")
        with default_settings(self.spark, _LARGE_STATE_SETTINGS):
            return stream_to_table(
                self.table, facts_df, write_batch, follow=follow, mode="update"
            )

    def read(self) -> DataFrame:
        return FINITE_BODY_MEASURE_AVERAGES.report(self.table.read())


class Placings(Consumer):
    """Upserts each entrant's latest medal and place by event time. The table is the only state."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = UpsertTable(
            spark, path, ENTRANT_KEY, order_by=["event_time", *POSITION]
        )

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        fields = select_result_payload_fields(*ENTRANT_KEY, "medal", "pos", "timestamp")
        placings_df = (
            decode(sources.message_stream(RESULT_TOPIC), fields)
            .transform(require_present, ["result_id", "athlete_id"])
            .withColumns(
                {"entry_name": normalized("entry_name"), "event_time": event_time()}
            )
            .drop("timestamp", "broker_ts")
        )
        return stream_to_table(
            self.table, placings_df, self.table.upsert, follow=follow
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*POSITION)


class LatestAverages(Consumer):
    """Upserts each group's averages from the latest summary snapshot that contains the group."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = UpsertTable(
            spark, path, GROUP_COLUMNS, order_by=["computed_at", *POSITION]
        )

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        averages_df = published_averages(sources.message_stream(SUMMARY_TOPIC))
        return stream_to_table(
            self.table, averages_df, self.table.upsert, follow=follow
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*POSITION)


class CurrentRegister(Consumer):
    """Loads the athlete dimension from the register once, then applies the change stream to it."""

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        dimension = AthleteDimension.create(sources.bio, self.path)
        # The merge is idempotent, so there is no need to detect retried batches.
        writer = sources.change_stream().writeStream
        writer = writer.foreachBatch(lambda changes_df, _: dimension.merge(changes_df))
        return start(writer, dimension.table.checkpoint, follow)

    def read(self) -> DataFrame:
        return AthleteDimension(self.spark, self.path).read()


def stream_replay_safe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold averages for the result topic, unaffected by replayed results."""
    return ReplaySafeGold.drain(spark, data_dir)


def stream_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's medal and place after all corrections, regardless of arrival order."""
    return Placings.drain(spark, data_dir)


def stream_summary_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's latest averages across all snapshots in the summary topic."""
    return LatestAverages.drain(spark, data_dir)


def stream_bio_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the athlete dimension after applying the change stream."""
    return CurrentRegister.drain(spark, data_dir)
