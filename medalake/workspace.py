"""Temporary storage shared by all executors, so that intermediate data survives executor loss."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from medalake.session import is_local
from medalake.sources import files

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="medalake-"))
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the checkpoint folder, deleted when the application exits."""
    folder = files.join(get_checkpoint_folder(spark), f"medalake-{uuid.uuid4().hex}")
    filesystem, path = files.get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def _remove_temp_folder(spark: SparkSession, temp_folder: str) -> None:
    filesystem, path = files.get_filesystem_and_path(spark, temp_folder)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from `create_temp_folder` and delete it when the block exits."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    This truncates the lineage and lets Spark plan later joins using the actual data size.
    """
    spark = rows.sparkSession
    folder = create_temp_folder(spark)
    rows.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the folder backing a `materialize` result, which must not be read afterwards."""
    _remove_temp_folder(
        materialized_df.sparkSession, _MATERIALIZED_FOLDERS.pop(materialized_df)
    )


class MaterializedCache:
    """A callable that returns a materialized DataFrame, refreshing it once its TTL has expired."""

    def __init__(self, rows: DataFrame, ttl_seconds: float):
        self._rows, self._max_age = rows, ttl_seconds
        self._copy, self._taken = None, 0.0

    def __call__(self) -> DataFrame:
        if self._copy is None or time.monotonic() - self._taken >= self._max_age:
            stale_df, self._copy = self._copy, materialize(self._rows)
            self._taken = time.monotonic()
            if stale_df is not None:
                release(stale_df)
        return self._copy


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
