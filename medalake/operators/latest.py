"""Select the earliest or latest row per key.

Uses aggregations instead of ranking windows: with map-side partial aggregation, a hot key
shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    values = [name for name in df.columns if name not in keys]
    agg_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*values), F.struct(*order_by)).alias("_row")
    )
    return agg_df.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _select_row_per_key(F.min_by, df, keys, order_by)
