"""Aggregate functions for pre-aggregated rows, each representing ``count`` source rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medalake.functions.names import column


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum ``count`` over the rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, column(count))), F.lit(0))


def weighted_mode(value: str, count: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    sort_key = F.struct(-column(count), column(value))
    return F.min_by(column(value), F.when(column(value).isNotNull(), sort_key))
