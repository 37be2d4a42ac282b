"""Read and write database tables over JDBC."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.session import is_local

SCRATCH_URL_SETTING = "spark.medalake.scratchDatabase.url"

# Without a fetch size, many JDBC drivers load an entire partition into memory.
_TRANSFER_OPTIONS = {"fetchsize": "10000"}

# Allowed error in a partition boundary, as a fraction of one partition's size.
_RANGE_ERROR = 0.01

# Derby inserts are twice as fast with table-level locking and no lock timeout.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class KeyRanges:
    """Partitioning for a parallel JDBC read: ``count`` ranges of an integer column.

    With ``bounds``, ranges have equal strides; the first also includes lower and null keys, and the
    last all higher keys. Otherwise, an initial key-only scan finds ranges with similar row counts.
    """

    column: str
    bounds: tuple[int, int] | None = None
    count: int = 10


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = ""

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.jdbc(self.url, self.table_prefix + table, "append", self._properties())

    def read(self, table: str, ranges: KeyRanges) -> DataFrame:
        """Read a full table with one partition per non-overlapping key range."""
        if ranges.bounds:
            return self._read_strides(table, ranges, *ranges.bounds)
        min_key, max_key = self._bounds(table, ranges.column)
        # The quantile sketch stores doubles, so subtract the minimum to keep large keys distinct.
        offset = F.col(ranges.column).cast("decimal(20)") - min_key
        offsets_df = self._read_strides(table, ranges, min_key, max_key).select(
            offset.alias("offset")
        )
        probabilities = [range_no / ranges.count for range_no in range(1, ranges.count)]
        quantiles = offsets_df.approxQuantile(
            "offset", probabilities, _RANGE_ERROR / ranges.count
        )
        return self.read_between(
            table, ranges.column, [min_key + int(quantile) for quantile in quantiles]
        )

    def read_between(
        self, table: str, column: str, boundaries: Sequence[int]
    ) -> DataFrame:
        """Read a full table with one partition per inclusive upper bound and one for the rest."""
        key = self._quoted(column)
        upper_bounds = sorted({int(boundary) for boundary in boundaries}) or [0]
        predicates = [
            f"{key} IS NULL OR {key} <= {upper_bounds[0]}",
            *(
                f"{key} > {low} AND {key} <= {high}"
                for low, high in pairwise(upper_bounds)
            ),
            f"{key} > {upper_bounds[-1]}",
        ]
        return self._scan(self.table_prefix + table, predicates=predicates)

    def _properties(self) -> dict[str, str]:
        return {**_TRANSFER_OPTIONS, **self.options}

    def _scan(self, relation: str, **partitioning: object) -> DataFrame:
        properties = self._properties()
        return self.spark.read.jdbc(
            self.url, relation, properties=properties, **partitioning
        )

    def _read_strides(
        self, table: str, ranges: KeyRanges, lower: int, upper: int
    ) -> DataFrame:
        return self._scan(
            self.table_prefix + table,
            column=ranges.column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=ranges.count,
        )

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _bounds(self, table: str, column: str) -> tuple[int, int]:
        key = self._quoted(column)
        table = self.table_prefix + table
        query = (
            f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
        )
        min_key, max_key = self._scan(query).first()
        return int(min_key or 0), int(max_key or 0)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database, visible only to the driver JVM and dropped on exit."""
    java = spark._jvm.java
    error_log = str(Path(tempfile.gettempdir()) / f"medalake-derby-{os.getpid()}.log")
    for name, value in {
        **_DERBY_PROPERTIES,
        "derby.stream.error.file": error_log,
    }.items():
        java.lang.System.getProperties().putIfAbsent(name, value)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def scratch_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for a scratch database with an empty table namespace.

    Uses the URL in `SCRATCH_URL_SETTING` with a unique table prefix; those tables are not dropped
    on exit. If the setting is unset, a local session falls back to `embedded_database`.
    """
    if url := spark.conf.get(SCRATCH_URL_SETTING, None):
        return nullcontext(
            Database(spark, url, table_prefix=f"run_{uuid.uuid4().hex[:12]}_")
        )
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SCRATCH_URL_SETTING} to a database that all executors can reach."
        )
    return embedded_database(spark)
