"""Upserts, version history and point-in-time joins based on the athlete bio change log."""

from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import EDITABLE_COLUMNS, RESULT_TOPIC, select_result_payload_fields
from medalake.operators.cleaning import require_present
from medalake.operators.joins import prefilter_by_keys
from medalake.operators.latest import latest_by
from medalake.operators.messages import decode
from medalake.operators.ordered import asof_join, collapse_runs
from medalake.plans.common import FINITE_BODY_MEASURE_AVERAGES, filter_finite_measures
from medalake.sources.dataset import Dataset
from medalake.sources.lake import SILVER, Lake
from medalake.sources.tables import DELETED, ReplaceTable
from medalake.workspace import materialize, create_temp_folder

HISTORY = "athlete_bio_history"

_CHANGE_ORDER = ("changed_at", "change_id")
_AVERAGES_BY_VERSION = replace(
    FINITE_BODY_MEASURE_AVERAGES,
    fact_key="version",
    dimension_key="version",
    times="messages",
)


def _is_delete() -> Column:
    return F.col("change_type") == "delete"


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    valid_df = require_present(changes, ["athlete_id"])
    return materialize(latest_by(valid_df, ["athlete_id", "changed_at"], ["change_id"]))


class AthleteDimension:
    """A persisted dimension table of each athlete's current sex, measures and country.

    Each row records the change that produced it, and deletes leave tombstones, so merges are
    idempotent and order-independent. The initial bio load is version 0. Each merge creates a new
    version by writing only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, ["athlete_id"])

    @classmethod
    def create(cls, bio: DataFrame, path: str) -> Self:
        """Open the dimension at ``path``, initializing it from ``bio`` if it does not exist."""
        dimension = cls(bio.sparkSession, path)
        if not dimension.table.exists():
            initial_metadata = {
                "changed_at": F.lit(None).cast("timestamp_ltz"),
                "change_id": F.lit(None).cast("bigint"),
                DELETED: F.lit(False),
            }
            dimension.table.replace(
                bio.select("athlete_id", *EDITABLE_COLUMNS).withColumns(
                    initial_metadata
                )
            )
        return dimension

    def merge(self, changes: DataFrame) -> None:
        """Apply each athlete's latest change, unless the same or a newer one is already applied."""
        changes = require_present(changes, ["athlete_id"]).select(
            "athlete_id", *EDITABLE_COLUMNS, *_CHANGE_ORDER, _is_delete().alias(DELETED)
        )
        applied_df = self.table.replacements().select(changes.columns)
        applied_df = prefilter_by_keys(applied_df, changes, ["athlete_id"]).withColumn(
            "applied", F.lit(True)
        )
        candidates_df = changes.withColumn("applied", F.lit(False)).unionByName(
            applied_df
        )
        latest_df = latest_by(
            candidates_df, ["athlete_id"], [*_CHANGE_ORDER, "applied"]
        )
        self.table.replace(latest_df.filter(~F.col("applied")).drop("applied"))

    def version(self) -> int:
        """Return the current version number."""
        return self.table.last_batch()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Unchanged rows have a null ``change_id``."""
        return self.table.read(version).drop("changed_at")

    def differences(self, version: int) -> DataFrame:
        """Return the rows a merge added or removed, counted in ``times`` (negative if removed)."""
        written_df = self.table.written_by(version)
        active_df = written_df.filter(~F.col(DELETED))
        added_df = active_df.select(
            "athlete_id", *EDITABLE_COLUMNS, F.lit(1).alias("times")
        )
        removed_df = (
            prefilter_by_keys(self.read(version - 1), written_df, ["athlete_id"])
            .groupBy("athlete_id", *EDITABLE_COLUMNS)
            .agg((-F.count("*")).alias("times"))
            .join(written_df, "athlete_id", "left_semi")
        )
        return added_df.unionByName(removed_df)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per period an athlete existed with the same values."""
    states_df = _deduplicate_changes(changes).withColumn("deleted", _is_delete())
    periods_df = collapse_runs(
        states_df, ["athlete_id"], "changed_at", [*EDITABLE_COLUMNS, "deleted"]
    )
    return periods_df.filter(~F.col("deleted")).drop("deleted", "run_length")


def compute_averages_as_of(
    messages: DataFrame, bio: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute averages over result messages using athlete attributes as of each arrival time.

    An as-of join finds the change in effect for each message. Attributes are then looked up with
    an equi-join on athlete and change ID, where the bio rows represent the state before any change.
    """
    changes = _deduplicate_changes(changes)
    results_df = decode(
        messages, select_result_payload_fields("athlete_id", "sport", "medal")
    )
    message_counts_df = materialize(
        require_present(results_df, ["athlete_id"])
        .groupBy("athlete_id", "broker_ts", "sport", "medal")
        .agg(F.count("*").alias("messages"))
    )
    change_times_df = changes.select("athlete_id", *_CHANGE_ORDER)
    facts_df = asof_join(
        message_counts_df, change_times_df, "athlete_id", "broker_ts", "changed_at"
    )
    athlete_versions_df = bio.select("athlete_id", *EDITABLE_COLUMNS).unionByName(
        changes.filter(~_is_delete()).select(
            "athlete_id", *EDITABLE_COLUMNS, "change_id"
        ),
        allowMissingColumns=True,
    )
    version_key = F.concat_ws("@", "athlete_id", "change_id")
    totals_df = _AVERAGES_BY_VERSION.totals(
        facts_df.withColumn("version", version_key),
        filter_finite_measures(athlete_versions_df).withColumn("version", version_key),
    )
    return _AVERAGES_BY_VERSION.report(totals_df)


def bio_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the athlete dimension and return the persisted result.

    An athlete's latest change replaces or deletes all their rows. Other rows are unchanged.
    """
    dataset = Dataset(spark, data_dir)
    dimension = AthleteDimension.create(dataset.bio, create_temp_folder(spark))
    dimension.merge(dataset.changes)
    return dimension.read()


def bio_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each athlete's attribute history with validity periods."""
    history_df = build_version_history(Dataset(spark, data_dir).changes)
    return Lake.scratch(spark).replace(SILVER, HISTORY, history_df)


def summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result topic's averages using point-in-time bio data for each message."""
    dataset = Dataset(spark, data_dir)
    return compute_averages_as_of(
        dataset.messages(RESULT_TOPIC), dataset.bio, dataset.changes
    )
