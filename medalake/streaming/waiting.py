"""Match results that arrive before, or shortly after, their athlete's registration."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import EDITABLE_COLUMNS, RESULT_TOPIC, select_result_payload_fields
from medalake.functions.times import shifted
from medalake.operators.cleaning import require_present
from medalake.operators.joins import partners_of, skew_join
from medalake.operators.latest import earliest_by
from medalake.operators.messages import decode
from medalake.operators.ordered import asof_join
from medalake.sources import files
from medalake.sources.tables import AppendTable, UpsertTable
from medalake.sources.topics import POSITION
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table

MATCH_WINDOW = timedelta(hours=72)

# In the log, ``at`` is a message's arrival time or a registration's effective time.
_ARRIVAL_COLUMNS = ["athlete_id", "at"]
_MESSAGE_COLUMNS = [*_ARRIVAL_COLUMNS, *POSITION]
_REGISTRATION_COLUMNS = [*_ARRIVAL_COLUMNS, "change_id", *EDITABLE_COLUMNS]


def _match(
    messages: DataFrame, registrations: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left-join each message to its athlete's first registration within ``tolerance`` of arrival."""
    arrivals = (
        messages.select(_ARRIVAL_COLUMNS)
        .distinct()
        .withColumn("earliest", shifted("at", -tolerance))
    )
    events = earliest_by(
        registrations, _ARRIVAL_COLUMNS, ["change_id"]
    ).withColumnRenamed("at", "since")
    matches = asof_join(
        arrivals, events, "athlete_id", "earliest", "since", forward=True
    )
    matches_in_window = matches.filter(F.col("since") <= shifted("at", tolerance))
    joined_df = skew_join(messages, matches_in_window, _ARRIVAL_COLUMNS, "left")
    return joined_df.select(*POSITION, "athlete_id", "change_id", *EDITABLE_COLUMNS)


class WaitingResults(Consumer):
    """Match messages for athletes missing from the dimension to incoming registrations.

    Both streams are logged, and each batch rematches the logged messages it could affect. A
    stream-stream join would need a watermark to emit unmatched messages, and would then drop
    late ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, tolerance: timedelta = MATCH_WINDOW
    ):
        super().__init__(spark, path)
        self.log = AppendTable(spark, files.join(path, "log"))
        self.matches = UpsertTable(spark, files.join(path, "matches"), POSITION)
        self.within = tolerance

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        messages = sources.message_stream(RESULT_TOPIC)
        changes = sources.change_stream()
        results = require_present(
            decode(messages, select_result_payload_fields("athlete_id")), ["athlete_id"]
        )
        inserts = require_present(changes, ["athlete_id"]).filter(
            F.col("change_type") == "insert"
        )
        events = results.withColumnRenamed("broker_ts", "at").unionByName(
            inserts.withColumnRenamed("changed_at", "at").select(_REGISTRATION_COLUMNS),
            allowMissingColumns=True,
        )
        write_batch = partial(self._write, sources.bio.select("athlete_id"))
        return stream_to_table(self.matches, events, write_batch, follow=follow)

    def read(self) -> DataFrame:
        return self.matches.read()

    def _write(
        self, athlete_dim: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        with partners_of(batch_df, athlete_dim, "athlete_id") as registered_ids:
            unmatched_df = skew_join(
                batch_df, registered_ids.distinct(), ["athlete_id"], "left_anti"
            )
            self.log.append(unmatched_df, batch_id)
        new_entries = self.log.written_by(batch_id)
        affected, candidates = (
            (new_entries, new_entries) if batch_id == 0 else self._around(new_entries)
        )
        messages = affected.filter(F.col("change_id").isNull()).select(_MESSAGE_COLUMNS)
        registrations = require_present(candidates, ["change_id"]).select(
            _REGISTRATION_COLUMNS
        )
        self.matches.upsert(_match(messages, registrations, self.within), batch_id)

    def _around(self, new_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the same athletes' log entries within one and two match windows of the new ones.

        The time filter is pushed down to the Parquet scan, so older log data is not read.
        """
        time_range = new_entries.agg(
            F.min(F.unix_micros("at")), F.max(F.unix_micros("at"))
        ).first()
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(micros or 0)) for micros in time_range
        )
        athlete_ids = new_entries.select("athlete_id").distinct()

        def read_entries(margin: timedelta) -> DataFrame:
            in_range = F.col("at").between(
                shifted(min_ts, -margin), shifted(max_ts, margin)
            )
            return skew_join(
                self.log.read().filter(in_range),
                athlete_ids,
                ["athlete_id"],
                "left_semi",
            )

        return read_entries(self.within), read_entries(2 * self.within)


def stream_unmatched_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered athletes' messages, each with its registration within 72 hours, if any."""
    return WaitingResults.drain(spark, data_dir)
