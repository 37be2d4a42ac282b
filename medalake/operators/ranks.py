"""Exact ranks and quantiles within groups of any size.

Rows are aggregated to a count per distinct value, and cumulative counts are computed in value
buckets, so neither a large group nor a frequent value is sorted in a single task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.operators.ordered import running_aggregate

# A bucket spans about 0.1% of its values' magnitude, so all doubles fit in 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def _log_bucket(value_col: str) -> Column:
    log_magnitude = F.log1p(F.abs(F.col(value_col).cast("double")))
    return F.floor(F.signum(value_col) * log_magnitude * _BUCKETS_PER_LOG_UNIT)


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct finite value, with its cumulative count.

    ``copies`` is the value's row count or total weight. ``at_most`` is the running total up to and
    including the value, and ``group_size`` the group total. Null gets a row but counts in neither.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts = (
        df.groupBy(*group_cols, value_col)
        .agg(frequency.alias("copies"))
        .withColumn("_ranked", F.nvl2(value_col, "copies", F.lit(0)))
    )
    return running_aggregate(
        counts, group_cols, _log_bucket(value_col), [value_col], "_ranked", F.sum
    ).select(
        *group_cols,
        value_col,
        "copies",
        (F.col("_in_chunk") + F.coalesce("_before", F.lit(0))).alias("at_most"),
        F.col("_overall").alias("group_size"),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `rank_values` output to the value at rank ``ceil(probability * group_size)``."""
    reaches_rank = (
        F.col("at_most") * probability.denominator
        >= F.col("group_size") * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
