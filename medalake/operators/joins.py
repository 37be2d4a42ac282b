"""Joins optimized for skewed keys and inputs of very different sizes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from medalake.functions.names import column
from medalake.operators.skew import HotKeys, estimate_size_bytes, can_broadcast
from medalake.workspace import cached

# Thresholds for `prefilter_by_keys`: maximum 8-byte hashes to broadcast, and minimum table size.
BROADCAST_KEYS = 1_000_000
LARGE_TABLE_BYTES = 256 * 2**20


def prefix_conflicting_columns(
    table: DataFrame, other: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Prefix the columns of ``table`` that also exist in ``other``, except the join key."""
    conflicting_cols = (
        name for name in table.columns if name in other.columns and name != key
    )
    return table.withColumnsRenamed({name: prefix + name for name in conflicting_cols})


def _join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the key columns from the left side."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` to a lookup table that has no hot keys.

    Spark broadcasts the lookup if it is small enough; otherwise hot keys are salted. Detecting them
    takes an extra scan, so if ``rows`` is expensive, pass its source table's hot keys as ``hot``.
    """
    keys, hot = list(on), hot or HotKeys(rows, on)
    if not can_broadcast(lookup) and hot.lanes:
        rows, lookup = hot.salt(rows, lookup, "_lane")
        keys.append("_lane")
    joined = (
        _join_null_safe(rows, lookup, keys, how)
        if null_safe
        else rows.join(lookup, keys, how)
    )
    return joined.drop("_lane")


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    prefix: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner-join facts to a dimension on ``key``, prefixing conflicting dimension columns.

    Handles skew on either side. For streaming facts, the hot keys must be passed as ``hot``.
    """
    dimension = prefix_conflicting_columns(dimension, facts, key, prefix)
    output_cols = [*facts.columns, *(name for name in dimension.columns if name != key)]
    join_keys = [key]
    if not can_broadcast(dimension):
        facts, dimension = (
            df.filter(column(key).isNotNull()) for df in (facts, dimension)
        )
        fact_hot_keys = hot or HotKeys(facts, [key])
        dimension_hot_keys = HotKeys(dimension, [key])
        if dimension_hot_keys.lanes:
            dimension, facts = dimension_hot_keys.salt(
                dimension, facts, "_dimension_lane"
            )
            join_keys.append("_dimension_lane")
        if fact_hot_keys.lanes:
            facts, dimension = fact_hot_keys.salt(facts, dimension, "_fact_lane")
            join_keys.append("_fact_lane")
    return facts.join(dimension, join_keys).select(*map(column, output_cols))


def _widen_integer_keys(rows: DataFrame, on: Sequence[str]) -> list[Column]:
    """Return the key columns with integers cast to bigint, so equal keys hash identically."""
    int_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    return [
        column(name).cast("bigint") if name in int_cols else column(name) for name in on
    ]


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by a small batch's join keys to avoid shuffling the whole table.

    Keeps every row with a null-safe match in the batch, but may include false positives.
    The table is returned unchanged if the batch has too many rows to broadcast.
    """
    if estimate_size_bytes(table) < LARGE_TABLE_BYTES:
        return table
    table_keys = _widen_integer_keys(table, on)
    batch_keys = _widen_integer_keys(batch, on)
    same_types = table.select(table_keys).dtypes == batch.select(batch_keys).dtypes
    if not same_types or batch.count() > BROADCAST_KEYS:
        return table
    key_hashes = F.broadcast(batch.select(F.xxhash64(*batch_keys).alias("_wanted")))
    return table.join(
        key_hashes, F.xxhash64(*table_keys) == F.col("_wanted"), "left_semi"
    )


@contextmanager
def partners_of(batch: DataFrame, table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``table`` prefiltered for a join with a micro-batch. Run the join inside the block.

    A table too large to broadcast requires extra passes over the batch. In that case the batch is
    cached so that its messages are decoded only once.
    """
    with nullcontext() if can_broadcast(table) else cached(batch):
        yield prefilter_by_keys(table, batch, [key])
