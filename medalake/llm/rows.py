"""Shared helpers for document DataFrames, which have ``doc_id`` and ``text`` columns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.operators.joins import skew_join
from medalake.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key: documents match only if both id and text match. Neither column is ever null.
DOC_KEY = ["id_hash", "text_hash"]


def null_to_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions that make up `DOC_KEY`."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(null_to_empty()).alias("text_hash"),
    ]


def packed(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return packed_df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    packed_df = packed(df, struct_col.alias("result"))
    return unpack_rows(
        packed_df.select("row", "result.*"), *packed_df.schema["result"].dataType.names
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_per_label(
    df: DataFrame, label_col: str, sample_key: Column, limit: int
) -> DataFrame:
    """For each label, keep the rows with the ``limit`` smallest values of a `uniform` sample key.

    Keys are prefiltered by a threshold derived from each label's row count, so a task collects
    only slightly more than ``limit`` of them per label. The rows themselves are only filtered.
    """
    oversample_size = limit + 8 * math.sqrt(limit) + 32
    thresholds_df = materialize(
        df.groupBy(label_col).agg((oversample_size / F.count("*")).alias("_reach"))
    )
    smallest_keys = F.slice(F.sort_array(F.collect_set(sample_key)), 1, limit)
    cutoffs_df = (
        skew_join(df, thresholds_df, [label_col])
        .filter(sample_key <= F.col("_reach"))
        .groupBy(label_col)
        .agg(F.array_max(smallest_keys).alias("_cutoff"))
    )
    sample_df = skew_join(df, materialize(cutoffs_df), [label_col]).filter(
        sample_key <= F.col("_cutoff")
    )
    return sample_df.drop("_cutoff")
