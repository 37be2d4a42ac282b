"""Route result messages: enrich them with athlete data or dead-letter them with a reason.

Messages are decoded in the stream and joined to the athlete dimension per micro-batch, so that the
join can salt each batch's hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import GROUP_COLUMNS, MEASURE_COLUMNS, RESULT_TOPIC
from medalake.functions.parsing import evaluate_once, parse_as_type, to_double
from medalake.functions.payloads import parse_json, strip, unwrap
from medalake.functions.text import utf8_text
from medalake.operators.joins import enrich, partners_of, skew_join
from medalake.operators.skew import HotKeys
from medalake.plans.common import (
    count_valid_rows,
    build_stream_dimension,
    streamed_results,
)
from medalake.sources.dataset import Dataset
from medalake.sources.tables import AppendTable
from medalake.sources.topics import POSITION
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table
from medalake.workspace import materialize

_ID_ONLY_SCHEMA = "struct<athlete_id bigint>"

# Dead-letter reasons that more lenient payload parsing may resolve.
_RECOVERABLE_ERRORS = ("damaged_by_repair", "bad_id")


def enrich_with_athletes(
    results: DataFrame, athletes: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join decoded messages to `build_stream_dimension` rows, producing the rows to average."""
    parsed_athletes = athletes.withColumns(
        {name: to_double(name) for name in MEASURE_COLUMNS}
    )
    results = results.select(*POSITION, "athlete_id", "sport", "medal")
    enriched_df = enrich(
        results, parsed_athletes, "athlete_id", prefix="bio_", hot=hot_keys
    )
    return enriched_df.select(*POSITION, "athlete_id", *GROUP_COLUMNS, *MEASURE_COLUMNS)


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Return each message's text as ``value``, with its ``athlete_id`` or an error in ``flaw``."""
    value, payload = F.col("value"), F.col("payload")
    error_reason = (
        F.when(payload["athlete_id"].isNotNull(), None)
        .when(payload.isNotNull(), "bad_id")
        .when(value.isNull() | (value == ""), "empty")
        .when(
            parse_json(unwrap(value), _ID_ONLY_SCHEMA).isNotNull(), "damaged_by_repair"
        )
        .otherwise("malformed")
    )
    return (
        messages.select(*POSITION, utf8_text("msg_value").alias("value"))
        .withColumn("payload", evaluate_once(parse_json(strip(value), _ID_ONLY_SCHEMA)))
        .select(*POSITION, "value", "payload.athlete_id", error_reason.alias("flaw"))
    )


def dead_letters(validated_df: DataFrame, bio: DataFrame) -> DataFrame:
    """Return the messages excluded from the averages, with the rejection reason and raw text."""
    valid_row_count = F.col("valid_rows")
    reason = F.coalesce(
        "flaw",
        F.when(valid_row_count.isNull(), "unknown_athlete").when(
            valid_row_count == 0, "unusable_measures"
        ),
    )
    return (
        skew_join(validated_df, count_valid_rows(bio), ["athlete_id"], "left")
        .select(*POSITION, reason.alias("reason"), "value")
        .filter(F.col("reason").isNotNull())
    )


def redrive_dead_letters(dead_letters_df: DataFrame, bio: DataFrame) -> DataFrame:
    """Reparse recoverable dead letters leniently and return the enriched results.

    Escapes are decoded instead of deleted, and the id may be quoted or spelled ``Athlete_ID``.
    """
    fields = F.json_tuple(
        unwrap(F.col("value")), "athlete_id", "Athlete_ID", "sport", "medal"
    )
    results = (
        dead_letters_df.filter(F.col("reason").isin(*_RECOVERABLE_ERRORS))
        .select(*POSITION, fields.alias("usual_id", "other_id", "sport", "medal"))
        .withColumn(
            "athlete_id", parse_as_type(F.coalesce("usual_id", "other_id"), "bigint")
        )
    )
    return enrich_with_athletes(materialize(results), build_stream_dimension(bio))


class EnrichedResults(Consumer):
    """Enrich each result message with its athlete's sex, country and measures."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = AppendTable(spark, path)

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        athlete_dim = build_stream_dimension(sources.bio)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with partners_of(batch_df, athlete_dim, "athlete_id") as athletes:
                self.table.append(enrich_with_athletes(batch_df, athletes), batch_id)

        results = streamed_results(sources.message_stream(RESULT_TOPIC))
        return stream_to_table(self.table, results, write_batch, follow=follow)

    def read(self) -> DataFrame:
        return self.table.read()


class DeadLetters(Consumer):
    """Store result messages excluded from the running averages, with the reason and raw text."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = AppendTable(spark, path)

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        athlete_dim = sources.bio.select("athlete_id", *MEASURE_COLUMNS)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with partners_of(batch_df, athlete_dim, "athlete_id") as athletes:
                self.table.append(dead_letters(batch_df, athletes), batch_id)

        validated_df = validate_payloads(sources.message_stream(RESULT_TOPIC))
        return stream_to_table(self.table, validated_df, write_batch, follow=follow)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed results enriched with each athlete's sex, country and measures."""
    return EnrichedResults.drain(spark, data_dir)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages excluded from the running averages, with their rejection reasons."""
    return DeadLetters.drain(spark, data_dir)


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched results that can be recovered from the dead-letter table."""
    return redrive_dead_letters(
        DeadLetters.drain(spark, data_dir), Dataset(spark, data_dir).bio
    )
