"""Mitigate data skew by spreading hot keys across tasks: salting for joins, time chunks for windows.

Hot keys and chunk boundaries are estimated with sketches, but they only affect partitioning. The
results do not depend on the estimates.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.functions.names import column
from medalake.operators.frequent import find_frequent_values
from medalake.sources import files

# A key with less than this share of the rows is never hot, which bounds the number of hot keys at
# twice its inverse. Spark's adaptive skew join splits the partitions of less frequent keys.
MIN_HOT_KEY_SHARE = 0.001

# Salt buckets hash to arbitrary shuffle partitions, so an even load takes several per partition.
_SALTS_PER_PARTITION = 4

# Each time chunk has a fixed overhead, so limit their number for a small batch on a large cluster.
_FEWEST_CHUNKS, _LEAST_CHUNK_BYTES = 256, 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is huge for a source without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets to spread an entire table across."""
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detect and salt join keys that have too many rows for a single task.

    Detection is lazy and runs at most once, in a scan of the key columns.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = table
        self.on = on

    @cached_property
    def lanes(self) -> dict[int, int]:
        """Salt bucket count by hot key hash, proportional to the key's share of the rows."""
        return self._find_lanes()

    def _find_lanes(self) -> dict[int, int]:
        if can_broadcast(self.table):
            return {}
        num_buckets = _num_salt_buckets(self.table.sparkSession)
        key_hashes = self.table.select(self._hash().alias("key"))
        hot_keys = find_frequent_values(
            key_hashes, max(1 / num_buckets, MIN_HOT_KEY_SHARE)
        ).collect()
        return {key.value: math.ceil(key.share * num_buckets) for key in hot_keys}

    def salt(
        self, skewed_df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt_col`` to ``skewed_df`` and replicate ``other_df`` across each key's salts."""
        buckets_by_hash = F.map_from_arrays(
            F.lit(list(self.lanes)), F.lit(list(self.lanes.values()))
        )
        num_buckets = F.when(
            self._hash().isin(*self.lanes), buckets_by_hash[self._hash()]
        ).otherwise(1)
        # The partition id separates exact duplicates. Unlike a random salt, this is retry-safe.
        row_hash = F.xxhash64(F.spark_partition_id(), *map(column, skewed_df.columns))
        salted = skewed_df.withColumn(
            salt_col, F.pmod(row_hash, num_buckets).cast("int")
        )
        replicated = other_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted, replicated

    def _hash(self) -> Column:
        # The casts give a key the same hash in a table that stores it in a wider or narrower type.
        schema = self.table.schema
        return F.xxhash64(
            *(column(name).try_cast(schema[name].dataType) for name in self.on)
        )


class StreamingHotKeys(HotKeys):
    """Hot keys for a streaming query, which is planned before its data is known.

    Combines the ``declared`` keys with those detected in the backlog on first start. Detected keys
    are persisted to the JSON file at ``note``, so a restart does not rescan the backlog.
    """

    def __init__(
        self, backlog: DataFrame, key: str, declared: Sequence[object], note: str
    ):
        super().__init__(backlog, [key])
        self.declared = declared
        self.note = note

    def _find_lanes(self) -> dict[int, int]:
        spark = self.table.sparkSession
        if not files.exists(spark, self.note):
            files.write_json_if_absent(
                spark, self.note, list(super()._find_lanes().items())
            )
        declared_keys = spark.range(1).select(
            F.explode(F.lit(list(self.declared))).alias(*self.on)
        )
        declared_buckets = {
            key_hash: _num_salt_buckets(spark)
            for (key_hash,) in declared_keys.select(self._hash()).collect()
        }
        return declared_buckets | dict(files.read_json(spark, self.note))


def with_time_chunks(df: DataFrame, time_col: str, chunk_col: str) -> DataFrame:
    """Bucket rows into time ranges of similar row counts and add the index as ``chunk_col``.

    Boundaries come from an extra scan of the timestamps, so even a burst is spread over all tasks.
    """
    max_chunks = max(_FEWEST_CHUNKS, estimate_size_bytes(df) // _LEAST_CHUNK_BYTES)
    num_chunks = min(_num_salt_buckets(df.sparkSession), max_chunks)
    with_micros = df.withColumn("_micros", F.unix_micros(time_col))
    boundaries = with_micros.approxQuantile(
        "_micros", [i / num_chunks for i in range(num_chunks)], 0.5 / num_chunks
    )
    splits = sorted({-math.inf, *(boundaries or [0.0]), math.inf})
    chunked = Bucketizer(
        splits=splits, inputCol="_micros", outputCol="_bucket"
    ).transform(with_micros)
    return chunked.withColumn(chunk_col, F.col("_bucket").cast("int")).drop(
        "_micros", "_bucket"
    )
