"""Parquet tables that are updated incrementally in batches.

Batches are numbered consecutively from 0. Each is a ``batch_no=<number>`` folder that is visible
only once its commit marker exists. Rewriting a committed batch is a no-op, so retries are
idempotent. Write cost scales with the batch, not the table. Concurrent writers are not supported.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from medalake.functions.names import column
from medalake.operators.joins import skew_join
from medalake.operators.latest import latest_by
from medalake.sources import files

log = logging.getLogger(__name__)

BATCH_NO = "batch_no"
WRITTEN_IN = "_written_in"
DELETED = "_deleted"
MERGE_AT = 8

_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
_SCHEMA_FILE = "_schema.json"
_DIGEST = "_digest"


class BatchTable(ABC):
    """Base class for tables that store numbered batches and their source stream's checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._schema: StructType | None = None
        self._last_seen = -1

    @property
    def checkpoint(self) -> str:
        """The stream's checkpoint location, kept with the table as they share batch numbers."""
        return files.join(self.path, "_checkpoint")

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_no <= self._last_seen or self._is_complete(self._folder(batch_no))

    def last_batch(self) -> int:
        """Find the latest committed batch number by exponential search; -1 if there is none."""
        last, step = self._last_seen, 1
        while step:
            if self.has(last + step):
                last, step = last + step, step * 2
            else:
                step //= 2
        self._last_seen = last
        return last

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return self.has(0)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows."""

    def written_by(self, batch_no: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._visible(self._load([self._folder(batch_no)]))

    def all_batches(self) -> DataFrame:
        """Read the rows of all committed batches, with their ``batch_no``."""
        rows = self._load([self.path], StructField(BATCH_NO, IntegerType()))
        return self._visible(rows.filter(F.col(BATCH_NO) <= self.last_batch()))

    def _visible(self, rows: DataFrame) -> DataFrame:
        """Strip the table's internal metadata from stored rows."""
        return rows

    def _settings(self) -> dict:
        """Return the constructor settings, besides the path, needed to reopen this table."""
        return {}

    def _note_layout(self) -> None:
        """Write the layout metadata for `read_table`, or validate it if it already exists."""
        path = files.join(self.path, _LAYOUT_FILE)
        layout = {"kind": type(self).__name__, "settings": self._settings()}
        files.write_json_if_absent(self.spark, path, layout)
        if files.read_json(self.spark, path) != layout:
            raise ValueError(
                f"{self.path} has another layout, so it belongs to another job."
            )

    def _folder(self, batch_no: int) -> str:
        return files.join(self.path, f"{BATCH_NO}={batch_no}")

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, files.join(folder, _COMMIT_MARKER))

    def _first_schema(self) -> StructType:
        return self.spark.read.parquet(self._folder(0)).schema

    def _load(
        self, folders: Sequence[str], *partition_fields: StructField
    ) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = self._first_schema() if self._schema is None else self._schema
        return self.spark.read.schema(StructType([*schema, *partition_fields])).parquet(
            *folders
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, mode="overwrite")

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        self._save(rows, folder)
        files.touch(self.spark, files.join(folder, _COMMIT_MARKER))
        log.info("Wrote %s", folder)

    def _write_batch(self, rows: DataFrame, batch_no: int) -> None:
        if self.has(batch_no):
            return
        if not self.has(batch_no - 1):
            raise ValueError(
                f"{self.path} lacks batch {batch_no - 1}; none may be left out."
            )
        if batch_no == 0:
            files.require_only_prefixed_entries(self.spark, self.path, f"{BATCH_NO}=")
        elif (
            self._schema is None
            and self.written_by(0).columns != self._visible(rows).columns
        ):
            raise ValueError(
                f"{self.path} has other columns, so it belongs to another job."
            )
        if self._schema is None:
            self._note_layout()
        self._write_folder(rows, self._folder(batch_no))
        self._schema, self._last_seen = rows.schema, batch_no


class AppendTable(BatchTable):
    """An append-only table, readable by other tools as Parquet partitioned by ``batch_no``."""

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append rows as the given batch, unless it is already committed."""
        self._write_batch(rows, batch_no)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.all_batches().drop(BATCH_NO)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog table."""
    table_name = f"medalake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _row_digest(rows: DataFrame) -> Column:
    """Hash each row with SHA-256, truncated to 128 bits. Adding zero normalizes -0.0 to 0.0."""
    values = (
        (
            column(name) + 0.0 if data_type in ("float", "double") else column(name)
        ).alias(name)
        for name, data_type in rows.dtypes
    )
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timeZone": "UTC",
        "timestampFormat": ts_format,
        "timestampNTZFormat": ts_format,
    }
    row_json = F.to_json(F.struct(*values), options | {"ignoreNullFields": "true"})
    return F.unhex(F.substring(F.sha2(row_json, 256), 1, 32))


class DistinctTable(AppendTable):
    """An append-only table that deduplicates rows using null-safe equality.

    Every row is stored with its digest, which is also the bucketing column. Deduplication shuffles
    only the incoming batch; from the table it reads just the digests, without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """``buckets`` is fixed at table creation and defaults to the shuffle partition count."""
        super().__init__(spark, path)
        layout = files.read_json(spark, files.join(path, _LAYOUT_FILE)) or {
            "settings": {}
        }
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets = layout["settings"].get("buckets", requested_buckets)

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append the distinct rows not yet in the table, unless the batch is already committed."""
        with self.unseen(rows) as new_rows:
            self._write_batch(new_rows, batch_no)

    @contextmanager
    def unseen(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct new rows with their digests, valid only inside the ``with`` block."""
        spark = rows.sparkSession
        rows = rows.withColumn(_DIGEST, _row_digest(rows))
        distinct_df = rows.dropDuplicates([_DIGEST]).repartition(self.buckets, _DIGEST)
        if not self.exists():
            yield distinct_df
            return
        with _temp_table_name(spark) as table_name:
            filesystem, path = files.get_filesystem_and_path(spark, self.path)
            spark.sql(
                f"CREATE TABLE {table_name} ({_DIGEST} binary, {BATCH_NO} int) USING parquet"
                f" PARTITIONED BY ({BATCH_NO}) CLUSTERED BY ({_DIGEST}) INTO {self.buckets} BUCKETS"
                " LOCATION {path}",
                path=filesystem.makeQualified(path).toString(),
            )
            partition_specs = (
                f"PARTITION ({BATCH_NO}={batch_no})"
                for batch_no in range(self.last_batch() + 1)
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            existing_df = spark.table(table_name).select(
                F.col(_DIGEST).alias("_stored")
            )
            yield distinct_df.join(
                existing_df, F.col(_DIGEST) == F.col("_stored"), "left_anti"
            )

    def _settings(self) -> dict:
        return {"buckets": self.buckets}

    def _first_schema(self) -> StructType:
        return StructType.fromJson(
            files.read_json(self.spark, files.join(self.path, _SCHEMA_FILE))
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        # Store the schema separately, since empty buckets produce no file to infer it from.
        files.write_json_if_absent(
            self.spark, files.join(self.path, _SCHEMA_FILE), rows.schema.jsonValue()
        )
        filesystem, path = files.get_filesystem_and_path(self.spark, folder)
        writer = (
            rows.write.bucketBy(self.buckets, _DIGEST)
            .format("parquet")
            .mode("overwrite")
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, path=filesystem.makeQualified(path).toString()
            )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop(_DIGEST)


class _KeyedTable(BatchTable):
    """A merge-on-read table whose batches supersede earlier rows with the same key.

    To limit the number of folders read, the newest are compacted once there are `MERGE_AT` of
    them. An older folder is included only when the others together are at least as large, so a
    row is rewritten at most once each time the table doubles in size. The base batch (batch 0) is
    never rewritten, and folders are not deleted after compaction.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot as of an earlier batch."""
        return self._visible(self.with_origin(as_of))

    def with_origin(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot as stored, including tombstones and the `WRITTEN_IN` batch number."""
        base_df = self._load([self._folder(0)]).withColumn(WRITTEN_IN, F.lit(0))
        change_folders = self._live_folders(
            self.last_batch() if as_of is None else as_of
        )
        return (
            self._overlay(base_df, self._load(list(change_folders.values())))
            if change_folders
            else base_df
        )

    def _settings(self) -> dict:
        return {"key": self.key}

    def _live_folders(self, end_batch: int) -> dict[int, str]:
        """Return the folders for batches 1 to ``end_batch``, newest first, keyed by start batch."""
        folders = {}
        while end_batch > 0:
            compaction_dir = files.join(self.path, "_merged", str(end_batch))
            compacted = {
                int(name): files.join(compaction_dir, name)
                for name in files.list_names(self.spark, compaction_dir)
            }
            start_batch = min(
                (
                    batch_no
                    for batch_no in compacted
                    if self._is_complete(compacted[batch_no])
                ),
                default=end_batch,
            )
            folders[start_batch] = compacted.get(start_batch, self._folder(end_batch))
            end_batch = start_batch - 1
        return folders

    def _write_changes(self, rows: DataFrame, batch_no: int) -> None:
        self._write_batch(rows.withColumn(WRITTEN_IN, F.lit(batch_no)), batch_no)
        live_folders = self._live_folders(batch_no)
        if len(live_folders) < MERGE_AT:
            return
        sizes = [files.size(self.spark, folder) for folder in live_folders.values()]
        compactable_counts = [
            n
            for n in range(MERGE_AT, len(live_folders) + 1)
            if 2 * max(sizes[:n]) <= sum(sizes[:n])
        ]
        if compactable_counts:
            start_batches, folders = zip(
                *list(live_folders.items())[: compactable_counts[-1]]
            )
            target = files.join(
                self.path, "_merged", str(batch_no), str(start_batches[-1])
            )
            self._write_folder(self._newest(self._load(folders)), target)

    @abstractmethod
    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest version of each key in ``rows``."""

    @abstractmethod
    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply later changes to the mostly unchanged base batch, keeping the latest versions."""

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop(WRITTEN_IN)


class UpsertTable(_KeyedTable):
    """A table with one row per key, where null is a valid key value.

    The row with the greatest ``order_by`` values is kept, regardless of its batch. Without
    ``order_by`` the latest batch wins, and keys must be unique within each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, key)
        self.order_by = list(order_by)

    def upsert(
        self, rows: DataFrame, batch_no: int, delete_when: Column | None = None
    ) -> None:
        """Upsert rows as the given batch. Rows matching ``delete_when`` delete their key."""
        if self.order_by:
            if delete_when is not None:
                raise ValueError(
                    "Keys can only be deleted where the later batch always wins."
                )
            rows = latest_by(rows, self.key, self.order_by)
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        self._write_changes(rows.withColumn(DELETED, is_deleted), batch_no)

    def _settings(self) -> dict:
        return {"key": self.key, "order_by": self.order_by}

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows, self.key, [*self.order_by, WRITTEN_IN])

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(F.struct(*self.key).alias("_touched"))
        join_condition = F.struct(*self.key) == F.col("_touched")
        if self.order_by:
            changes_df = changes_df.unionByName(
                base_df.join(changed_keys_df, join_condition, "left_semi")
            )
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            self._newest(changes_df)
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(DELETED)).drop(WRITTEN_IN, DELETED)


class ReplaceTable(_KeyedTable):
    """A table with any number of rows per key, where a batch replaces all rows for its keys.

    Rows whose first key column is null are never replaced; other key columns use null-safe
    equality. The base batch is plain Parquet, so another job's table can serve as the base.
    """

    def replace(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Replace all rows for the keys in ``rows``. ``batch_no`` defaults to the next batch."""
        self._write_changes(
            rows, self.last_batch() + 1 if batch_no is None else batch_no
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows. `DELETED` tombstones supersede older rows but are not returned."""
        rows = super().read(as_of)
        return (
            rows.filter(~F.col(DELETED)).drop(DELETED)
            if DELETED in rows.columns
            else rows
        )

    def replacements(self) -> DataFrame:
        """Read all current rows written after the base batch; may include superseded rows."""
        change_folders = list(self._live_folders(self.last_batch()).values())
        return (
            self._visible(self._load(change_folders))
            if change_folders
            else self.written_by(0).limit(0)
        )

    def _folder(self, batch_no: int) -> str:
        return (
            files.join(self.path, "_changes", str(batch_no)) if batch_no else self.path
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        super()._save(rows, folder)
        # Restore the layout file, since writing the base batch overwrites the whole table folder.
        self._note_layout()

    def _first_schema(self) -> StructType:
        return (
            self.spark.read.parquet(self.path).withColumn(WRITTEN_IN, F.lit(0)).schema
        )

    def _is_complete(self, folder: str) -> bool:
        is_existing_base = folder == self.path and files.exists(
            self.spark, f"{folder}/_SUCCESS"
        )
        return is_existing_base or super()._is_complete(folder)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return self._unreplaced(rows, rows)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._unreplaced(base_df.unionByName(changes_df), changes_df)

    def _unreplaced(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        changes_df = changes_df.filter(F.col(self.key[0]).isNotNull())
        latest_batch_df = changes_df.groupBy(*self.key).agg(
            F.max(WRITTEN_IN).alias("_newest")
        )
        is_current = F.col("_newest").isNull() | (F.col("_newest") == F.col(WRITTEN_IN))
        joined_df = skew_join(rows, latest_batch_df, self.key, "left", null_safe=True)
        return joined_df.filter(is_current).drop("_newest")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current, committed rows of any table type at a path, including plain Parquet."""
    layout = files.read_json(spark, files.join(path, _LAYOUT_FILE))
    if layout is None:
        return spark.read.parquet(path)
    table_classes = AppendTable, DistinctTable, UpsertTable, ReplaceTable
    (table_class,) = (cls for cls in table_classes if cls.__name__ == layout["kind"])
    return table_class(spark, path, **layout["settings"]).read()
