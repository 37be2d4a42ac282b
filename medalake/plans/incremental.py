"""Incremental updates to silver and gold, without a full rebuild."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import BIO, GROUP_COLUMNS, RESULT_LINES, RESULTS
from medalake.functions.names import to_ddl
from medalake.operators.cleaning import (
    normalize_text,
    normalize_and_deduplicate,
    require_present,
)
from medalake.operators.increments import RevisableTotals, add_to_totals
from medalake.operators.joins import prefilter_by_keys
from medalake.operators.latest import latest_by
from medalake.plans.common import FINITE_BODY_MEASURE_AVERAGES, build_silver_bio
from medalake.plans.medallion import ATHLETES_SPEC, build_silver_table
from medalake.plans.register import AthleteDimension
from medalake.session import run_concurrently
from medalake.sources import files
from medalake.sources.dataset import Dataset
from medalake.sources.lake import GOLD, SILVER, Lake
from medalake.sources.landing import iter_delivery_files, read_csv
from medalake.sources.tables import (
    BATCH_NO,
    WRITTEN_IN,
    DistinctTable,
    ReplaceTable,
    UpsertTable,
)
from medalake.workspace import materialize

log = logging.getLogger(__name__)


class IncrementalLake:
    """Silver and gold tables that ingest landed files one delivery at a time.

    A journal records each delivery's date, files and batch number, shared by all three tables.
    Gold is written last, so the next run resumes an interrupted delivery and never rereads a
    processed file. Requires a dedicated lake, because the batch job overwrites silver.
    """

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.silver = {
            name: DistinctTable(lake.spark, lake.path(SILVER, name))
            for name in ATHLETES_SPEC.sources
        }
        self.gold = UpsertTable(
            lake.spark, lake.path(GOLD, "running_stats"), GROUP_COLUMNS
        )
        self._journal = files.join(self.gold.path, "_deliveries")

    def refresh(self, landing: str) -> list[date]:
        """Ingest new files from ``<landing>/<table>/landed_on=<date>`` and return their dates.

        Late-arriving files for an already ingested date form a new delivery, attributed to the
        latest ingested date. A new date must not be earlier than any date already ingested.
        """
        if not files.exists(self.spark, landing):
            raise FileNotFoundError(f"There is no landing folder {landing}")
        file_dates = {
            path: day
            for name in self.silver
            for path, day in iter_delivery_files(self.spark, landing, name)
        }
        journal = self._extend_journal(file_dates)
        pending_dates = [day for day, _ in journal[self.gold.last_batch() + 1 :]]

        def append_to_silver(name: str) -> None:
            for batch_no in range(self.silver[name].last_batch() + 1, len(journal)):
                day, paths = journal[batch_no]
                log.info("Taking in the %s of %s", name, day)
                table_paths = [
                    path
                    for path in paths
                    if path in file_dates and path.startswith(f"{name}/")
                ]
                df = self._rows(
                    name,
                    [
                        files.escape_glob(files.join(landing, path))
                        for path in table_paths
                    ],
                )
                self.silver[name].append(df, batch_no)

        try:
            run_concurrently(self.spark, append_to_silver, self.silver)
        finally:
            # A failed delivery must not block earlier ones from reaching gold.
            self._extend_gold()
        return sorted(set(pending_dates))

    def averages(self) -> DataFrame:
        """Return the current averages for every gold group."""
        return FINITE_BODY_MEASURE_AVERAGES.report(self.gold.read())

    def changed_groups(self) -> DataFrame:
        """Return an end-of-day snapshot of the groups that gained pairs on each ingested date."""
        daily_spec = FINITE_BODY_MEASURE_AVERAGES.per("landed_on")
        if not self.gold.exists():
            results = self._rows(RESULTS, []).withColumn(
                "landed_on", F.lit(None).cast("date")
            )
            return daily_spec.report(daily_spec.totals(results, self._rows(BIO, [])))
        batch_dates = F.lit([day for day, _ in self._read_journal()])
        changes = self.gold.all_batches().withColumn(
            "landed_on", batch_dates[F.col(BATCH_NO)]
        )
        return daily_spec.report(latest_by(changes, daily_spec.group_by, [BATCH_NO]))

    def gains_since(self, first_batch: int) -> DataFrame:
        """Compute the delta to the totals for every batch from ``first_batch`` on, in one query.

        A joined pair belongs to the later of its two rows' batches. New results are joined to all
        athletes, and earlier results only to new athletes.
        """
        is_new = F.col(BATCH_NO) >= first_batch
        results, athletes = (self.silver[name].all_batches() for name in (RESULTS, BIO))

        def compute_totals(facts: DataFrame, dimension: DataFrame) -> DataFrame:
            return FINITE_BODY_MEASURE_AVERAGES.per(
                "result_batch", "athlete_batch"
            ).totals_by_key(
                facts.withColumnRenamed(BATCH_NO, "result_batch"),
                dimension.withColumnRenamed(BATCH_NO, "athlete_batch"),
            )

        deltas = compute_totals(results.filter(is_new), athletes).unionByName(
            compute_totals(results.filter(~is_new), athletes.filter(is_new))
        )
        deltas_with_batch = deltas.withColumn(
            BATCH_NO, F.greatest("result_batch", "athlete_batch")
        )
        return FINITE_BODY_MEASURE_AVERAGES.per(BATCH_NO).add_up(deltas_with_batch)

    def _read_journal(self) -> list[tuple[date, list[str]]]:
        """Return the date and file paths of every started delivery, ordered by batch number."""
        entry_names = sorted(files.list_names(self.spark, self._journal), key=int)
        entries = (
            files.read_json(self.spark, files.join(self._journal, name))
            for name in entry_names
        )
        return [(date.fromisoformat(day), paths) for day, paths in entries]

    def _extend_journal(
        self, file_dates: dict[str, date]
    ) -> list[tuple[date, list[str]]]:
        """Record new files as one delivery per date and return the full journal."""
        journal = self._read_journal()
        if any(table.has(len(journal)) for table in self.silver.values()):
            raise FileExistsError(
                "The lake's silver tables have batches from another job."
            )
        known_dates = {day for day, _ in journal}
        known_paths = {path for _, batch_paths in journal for path in batch_paths}
        latest = max(known_dates, default=date.min)
        new_deliveries = {}
        for path in sorted(file_dates.keys() - known_paths):
            if file_dates[path] < latest and file_dates[path] not in known_dates:
                raise ValueError(
                    f"The delivery of {path} is older than that of {latest}."
                )
            new_deliveries.setdefault(max(file_dates[path], latest), []).append(path)
        for day, paths in sorted(new_deliveries.items()):
            entry_path = files.join(self._journal, str(len(journal)))
            files.write_json_if_absent(self.spark, entry_path, [day.isoformat(), paths])
            journal.append((day, paths))
        return journal

    def _rows(self, name: str, paths: list[str]) -> DataFrame:
        fields = ATHLETES_SPEC.csv_fields[name]
        if not paths:
            return self.spark.createDataFrame([], to_ddl(fields)).limit(0)
        return normalize_text(read_csv(self.spark, paths, fields))

    def _extend_gold(self) -> None:
        """Apply to gold, in order, the pending batches that both silver tables have committed."""
        first_batch = self.gold.last_batch() + 1
        last_batch = min(table.last_batch() for table in self.silver.values())
        if first_batch > last_batch:
            return
        deltas = materialize(self.gains_since(first_batch))
        for batch_no in range(first_batch, last_batch + 1):
            batch_deltas = deltas.filter(F.col(BATCH_NO) == batch_no)
            add_to_totals(
                self.gold, FINITE_BODY_MEASURE_AVERAGES, batch_deltas, batch_no
            )


def open_gold_totals(lake: Lake) -> RevisableTotals:
    """Open the lake's gold totals, which can be updated with corrections to the bio table."""
    return RevisableTotals(
        lake.spark, lake.path(GOLD, "revised_stats"), FINITE_BODY_MEASURE_AVERAGES
    )


def sync_gold(
    gold: RevisableTotals, results: DataFrame, dimension: AthleteDimension
) -> None:
    """Apply all unprocessed dimension versions to gold.

    The silver results of updated athletes are retracted with their old values and added with the
    new ones, so only those athletes' groups are written.
    """
    if not gold.table.exists():
        gold.add(results, normalize_text(dimension.read(0)), 0)
    for version in range(gold.table.last_batch() + 1, dimension.version() + 1):
        changes = materialize(normalize_text(dimension.differences(version)))
        gold.add(prefilter_by_keys(results, changes, ["athlete_id"]), changes, version)


def merge_export(silver: ReplaceTable, exported: DataFrame) -> None:
    """Replace the rows of every ``result_id`` in the export, without rewriting any others."""
    silver.replace(normalize_and_deduplicate(require_present(exported, ["result_id"])))


def open_silver_results(lake: Lake) -> ReplaceTable:
    """Open the silver results written by the batch job, for use with `merge_export`."""
    return ReplaceTable(lake.spark, lake.path(SILVER, RESULTS), ["result_id"])


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold groups changed by each daily delivery, as of that delivery.

    A result that arrives before its athlete is counted on the day the athlete arrives.
    Redelivered rows have no effect.
    """
    lake = IncrementalLake(Lake.scratch(spark))
    lake.refresh(Dataset(spark, data_dir).landing_folder(by_date=True))
    return lake.changed_groups()


def gold_after_bio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gold averages after applying the corrections to the bio table."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    results = build_silver_table(lake, RESULTS, dataset.path(RESULTS))
    gold = open_gold_totals(lake)
    dimension = AthleteDimension.create(
        build_silver_bio(dataset.bio), lake.path(SILVER, BIO)
    )
    sync_gold(gold, results, dimension)
    dimension.merge(dataset.changes)
    sync_gold(gold, results, dimension)
    return gold.report()


def results_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silver results after replacing the rows of re-exported contests."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    build_silver_table(lake, RESULTS, dataset.path(RESULTS))
    silver = open_silver_results(lake)
    merge_export(silver, dataset.exported_rows(RESULT_LINES))
    origin = F.when(F.col(WRITTEN_IN) > 0, "export").otherwise("table")
    return silver.with_origin().withColumn("origin", origin).drop(WRITTEN_IN)
