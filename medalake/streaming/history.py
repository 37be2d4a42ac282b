"""A history of the running averages, with one full snapshot per message arrival date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalake.domain import GROUP_COLUMNS, RESULT_TOPIC
from medalake.functions.times import utc_date
from medalake.operators.increments import add_to_totals
from medalake.operators.joins import partners_of
from medalake.plans.common import (
    BODY_MEASURE_AVERAGES,
    build_stream_dimension,
    streamed_results,
)
from medalake.sources import files
from medalake.sources.tables import UpsertTable
from medalake.streaming.consumer import Consumer, Sources
from medalake.streaming.runner import stream_to_table

_DATE_COLUMN = "snapshot_date"
_DAILY_AVERAGES = BODY_MEASURE_AVERAGES.per(_DATE_COLUMN)


def _get_epoch_days(totals_df: DataFrame) -> list[int]:
    """Return the sorted, distinct snapshot dates as days since the Unix epoch."""
    return sorted(
        day
        for (day,) in totals_df.select(F.unix_date(_DATE_COLUMN)).distinct().collect()
    )


def _build_cumulative_snapshots(
    daily_totals_df: DataFrame, epoch_days: list[int]
) -> DataFrame:
    """Compute every group's cumulative averages as of each of the given days."""
    # The input is pre-aggregated, so each window partition has one row per day.
    window = Window.partitionBy(*GROUP_COLUMNS).orderBy(_DATE_COLUMN)
    running_totals = {
        name: F.sum(name).over(window) for name in _DAILY_AVERAGES.total_columns
    }
    cumulative_df = daily_totals_df.filter(F.col("pairs") > 0).withColumns(
        {**running_totals, "next_change": F.lead(_DATE_COLUMN).over(window)}
    )
    dates = F.array(*(F.date_from_unix_date(F.lit(day)) for day in epoch_days)).cast(
        "array<date>"
    )
    valid_from = F.col(_DATE_COLUMN)
    valid_to = F.col("next_change")
    snapshot_dates = F.filter(
        dates, lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to))
    )
    return _DAILY_AVERAGES.report(
        cumulative_df.withColumn(_DATE_COLUMN, F.explode(snapshot_dates))
    )


class DailySnapshots(Consumer):
    """Maintains a full snapshot of the running averages for each message arrival date.

    Each batch updates the daily totals, then upserts the snapshots from its earliest date onward.
    If a day spans batches or a message arrives late, the new snapshot supersedes the old one.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = UpsertTable(
            spark, files.join(path, "daily_totals"), _DAILY_AVERAGES.group_by
        )
        self.history = UpsertTable(
            spark, files.join(path, "history"), _DAILY_AVERAGES.group_by
        )

    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        messages_df = sources.message_stream(RESULT_TOPIC)
        dimension_df = build_stream_dimension(sources.bio)

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            with partners_of(batch_df, dimension_df, "athlete_id") as athletes_df:
                # Use a left join to retain dates on which no message matched an athlete.
                increments_df = _DAILY_AVERAGES.totals_by_key(
                    batch_df, athletes_df, how="left"
                )
                add_to_totals(
                    self.totals, _DAILY_AVERAGES, increments_df, batch_no, _DATE_COLUMN
                )
            self.history.upsert(
                _build_cumulative_snapshots(self.totals.read(), self._due(batch_no)),
                batch_no,
            )

        facts_df = streamed_results(messages_df).withColumn(
            _DATE_COLUMN, utc_date("broker_ts")
        )
        return stream_to_table(self.history, facts_df, write_batch, follow=follow)

    def read(self) -> DataFrame:
        return self.history.read()

    def _due(self, batch_no: int) -> list[int]:
        """Return the epoch days whose snapshots must be recomputed for this batch."""
        changed_days = _get_epoch_days(self.totals.written_by(batch_no))
        if batch_no == 0 or not changed_days:
            return changed_days
        earliest_date = F.date_from_unix_date(F.lit(changed_days[0]))
        return _get_epoch_days(
            self.totals.read().filter(F.col(_DATE_COLUMN) >= earliest_date)
        )


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day running averages for each day on which messages arrived."""
    return DailySnapshots.drain(spark, data_dir)
