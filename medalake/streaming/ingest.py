"""Streaming ingestion into the lake from topics and landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import (
    RESULT_FIELDS,
    RESULT_LINES,
    RESULT_TOPIC,
    RESULTS,
    SUMMARY_TOPIC,
    Fields,
)
from medalake.functions.names import to_ddl
from medalake.functions.payloads import strip
from medalake.functions.text import utf8_text
from medalake.functions.times import utc_date
from medalake.operators.cleaning import normalize_text, normalize_and_deduplicate
from medalake.operators.messages import decode
from medalake.sources import files
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, SILVER, Lake
from medalake.sources.landing import stream_csv
from medalake.sources.tables import AppendTable, DistinctTable
from medalake.sources.topics import POSITION, POSITION_FIELDS
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table, start
from medalake.streaming.sinks import console_sink

# Payload schema of the summary topic. Consumers read every field as a string.
SUMMARY_TEXT_FIELDS: Fields = dict.fromkeys(
    ("sport", "medal", "sex", "noc_country", "avg_height", "avg_weight", "timestamp"),
    "string",
)

_ARCHIVE_FIELDS: Fields = POSITION_FIELDS | {
    "broker_ts": "timestamp",
    "arrival_date": "date",
    "key": "string",
    "value": "string",
}


class TopicArchive(Consumer):
    """Archive every result message as raw text, partitioned by arrival date.

    Spark's file sink logs the files of each committed batch, so readers see every message
    exactly once.
    """

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        messages = sources.message_stream(RESULT_TOPIC).select(
            *POSITION,
            "broker_ts",
            utc_date("broker_ts").alias("arrival_date"),
            utf8_text("msg_key").alias("key"),
            utf8_text("msg_value").alias("value"),
        )
        writer = messages.writeStream.format("parquet").partitionBy("arrival_date")
        return start(
            writer.option("path", self.path),
            files.join(self.path, "_checkpoint"),
            follow,
        )

    def read(self) -> DataFrame:
        archive = self.spark.read.schema(to_ddl(_ARCHIVE_FIELDS)).parquet(self.path)
        return archive.select(*_ARCHIVE_FIELDS)


class SummaryRows(Consumer):
    """Store and print one row per summary message. Malformed messages become all-null rows."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Fields = SUMMARY_TEXT_FIELDS
    ):
        super().__init__(spark, path)
        self.table = AppendTable(spark, path)
        self.fields = fields

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        # Each snapshot republishes the groups, so expired messages can safely be skipped.
        messages = sources.message_stream(SUMMARY_TOPIC, skip_lost=True)
        summaries = decode(messages, self.fields, strip, keep_broken=True).select(
            *self.fields
        )
        sinks = [console_sink()]
        return stream_to_table(
            self.table, summaries, self.table.append, follow=follow, publish_to=sinks
        )

    def read(self) -> DataFrame:
        return self.table.read()


def archive_to_silver(lake: Lake) -> DataFrame:
    """Overwrite the result topic's silver table with normalized, deduplicated archived results."""
    archive_df = TopicArchive(lake.spark, lake.path(BRONZE, RESULT_TOPIC)).read()
    results = decode(archive_df.withColumnRenamed("value", "msg_value"), RESULT_FIELDS)
    return lake.replace(
        SILVER, RESULT_TOPIC, normalize_and_deduplicate(results.select(*RESULT_FIELDS))
    )


def stream_rows_to_silver(
    stream_df: DataFrame, silver_table: DistinctTable, *, follow: bool = False
) -> StreamingQuery:
    """Normalize a stream's rows and append them to a silver table, skipping duplicates.

    Rows are deduplicated against the table itself. Files arrive in a few large batches, so
    scanning the table's row hashes is cheaper than keeping a copy of every row in a state store.
    """
    return stream_to_table(
        silver_table, normalize_text(stream_df), silver_table.append, follow=follow
    )


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the result topic's backlog into the bronze archive and return the archive."""
    archive = TopicArchive(spark, Lake.scratch(spark).path(BRONZE, RESULT_TOPIC))
    archive.consume(Dataset(spark, data_dir))
    return archive.read()


def topic_archive_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver results from the bronze archive, which outlasts the topic's retention."""
    lake = Lake.scratch(spark)
    TopicArchive(spark, lake.path(BRONZE, RESULT_TOPIC)).consume(
        Dataset(spark, data_dir)
    )
    return archive_to_silver(lake)


def summary_topic_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary topic's messages as rows of strings, printing them as they are read."""
    return SummaryRows.drain(spark, data_dir)


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from the landing folder into the silver results table and return it."""
    dataset = Dataset(spark, data_dir)
    landing_df = stream_csv(
        spark,
        dataset.landed_files(RESULT_LINES),
        RESULT_FIELDS,
        dataset.files_per_batch,
    )
    silver_table = DistinctTable(spark, Lake.scratch(spark).path(SILVER, RESULTS))
    stream_rows_to_silver(landing_df, silver_table)
    return silver_table.read()
