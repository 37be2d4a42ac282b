"""Exact deduplication with a two-pass Bloom filter, using native Spark functions.

In the first pass, each text's hash sets a few bits, and the bits set more than once form the
filter. In the second pass, a row with any bit missing from the filter is guaranteed to be unique
and skips the shuffle. Only the remaining candidates are shuffled and grouped by full SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.llm.bloom import FILTER_BYTES, BloomFilter
from medalake.llm.rows import null_to_empty, packed, unpack_rows
from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.workspace import materialize


def text_digest() -> Column:
    """Return the SHA-256 hex digest of a document's whitespace-normalised text."""
    return F.sha2(F.regexp_replace(null_to_empty(), r"[\x09-\x0D]\s*| \s+", " "), 256)


def build_duplicate_filter(digests: DataFrame, max_bytes: int) -> BloomFilter:
    """Build the first-pass Bloom filter over ``text_sha256`` from bits set at least twice."""
    return BloomFilter(digests, ["text_sha256"], times=2, max_bytes=max_bytes)


def find_exact_duplicates(
    docs: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Each duplicate group keeps exactly one row: the one with the smallest id, nulls last, with ties
    broken by row order. Null text is treated as empty, and long texts are hashed in full.
    Other input columns are ignored. Empty input returns an empty DataFrame.
    """
    row_id = F.monotonically_increasing_id().alias("row_no")
    digests = materialize(
        docs.select("doc_id", text_digest().alias("text_sha256"), row_id)
    )
    unique, candidates = build_duplicate_filter(digests, filter_bytes).split(digests)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_no"))
    groups = candidates.groupBy("text_sha256").agg(
        first.alias("first"), F.count("*").alias("size")
    )
    join_keys = ["text_sha256"]
    joined = skew_join(
        candidates, materialize(groups), join_keys, hot=HotKeys(digests, join_keys)
    ).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "text_sha256",
    )
    return joined.union(
        unique.select("doc_id", "doc_id", F.lit(1), F.lit(True), "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, preserving all columns regardless of name."""
    rows = packed(docs, text_digest().alias("text_sha256"))
    unique, candidates = build_duplicate_filter(rows.drop("row"), filter_bytes).split(
        rows
    )
    first = F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id"))
    deduplicated = candidates.groupBy("text_sha256").agg(first.alias("row"))
    return unpack_rows(unique.unionByName(deduplicated))
