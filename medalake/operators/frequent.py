"""Approximate detection of frequent values (heavy hitters)."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Merge the per-task sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256

# Sketch sizes, in multiples of 1 / min_share, chosen to keep the error below min_share / 4.
_NUM_TRACKED = 21
_NUM_REPORTED = 8


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return ``column_name``, ``value`` and estimated ``rows`` and ``share`` per frequent value.

    Finds every value that occurs in at least ``min_share`` of the rows, and none below half that
    threshold. All columns must have the same type; null counts as a value. A single scan builds
    frequent-items sketches, so memory, shuffle and output are bounded regardless of cardinality.
    """
    sketch_sizes = (
        F.lit(math.ceil(size / min_share)) for size in (_NUM_REPORTED, _NUM_TRACKED)
    )
    sketches = (
        df.unpivot([], None, "column_name", "value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.call_function("approx_top_k", "value", *sketch_sizes).alias("top"),
            F.count("*").alias("seen"),
        )
    )
    estimates = (
        sketches.withColumn(
            "total", F.sum("seen").over(Window.partitionBy("column_name"))
        )
        .select("column_name", "total", F.inline("top"))
        .groupBy("column_name", F.col("item").alias("value"))
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") / F.max("total")).alias("share"),
        )
    )
    return estimates.filter(F.col("share") >= 0.75 * min_share)
