"""File and path utilities for Hadoop-compatible file systems."""

import json
import re
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below the path."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def _iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, skipping hidden ones that Spark ignores."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        names = (
            entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def walk_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of non-hidden files in a folder."""
    for name in list_names(spark, folder):
        path = join(folder, name)
        if is_file(spark, path):
            yield name
        else:
            yield from (
                join(name, relative_path) for relative_path in walk_files(spark, path)
            )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-hidden file or contains a non-hidden entry."""
    return any(_iter_visible_names(spark, path))


def require_only_prefixed_entries(
    spark: SparkSession, folder: str, prefix: str
) -> None:
    """Raise ``FileExistsError`` if an output folder has a non-hidden entry without the prefix."""
    for name in _iter_visible_names(spark, folder):
        if not name.startswith(prefix):
            raise FileExistsError(
                f"{folder} holds {name}, so it belongs to something else."
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_json_if_absent(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value as JSON, unless the file already exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        _, temp_path = get_filesystem_and_path(
            spark,
            join(hadoop_path.getParent().toString(), f".{hadoop_path.getName()}.draft"),
        )
        with closing(filesystem.create(temp_path)) as stream:
            stream.write(json.dumps(value).encode())
        if not filesystem.rename(temp_path, hadoop_path):
            raise OSError(f"Could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json_if_absent`, or return None if the file is missing."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a Parquet table, oldest file first, whether it is a folder or a single file."""
    if is_file(spark, path):
        # The streaming file source only accepts folders and globs, so wrap the file name in a glob.
        folder, separator, name = str(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    if max_files is not None:
        options["maxFilesPerTrigger"] = max_files
    return spark.readStream.schema(schema).options(**options).parquet(str(path))
