"""Match strings within an edit distance of one, without pairwise comparison.

A *pattern* is a string with a wildcard that replaces one character or is inserted at one position.
Two distinct strings share a pattern if and only if they are one edit apart, so a pattern matches at
most one string per character of the alphabet, regardless of the number of strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalake.functions.text import blank_to_null
from medalake.operators.joins import skew_join
from medalake.workspace import materialize

# A pattern stores this many characters around its wildcard verbatim, and a digest of the rest.
_SEGMENT_LENGTH = 64


def _split_into_halves(
    distinct_texts: DataFrame, blocking_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Explode each string to four rows: a substituted or inserted wildcard, in either half.

    ``_first`` and ``_last`` bound the wildcard position; ``_intact`` is a hash of the other half.
    """
    remaining_length = F.length(text_col) - F.col("_covered")
    in_head = F.col("_in_head")
    midpoint = F.shiftright(remaining_length, 1)
    other_half = F.when(
        in_head, F.right(text_col, remaining_length - midpoint)
    ).otherwise(F.left(text_col, midpoint))
    return (
        distinct_texts.withColumn("_covered", F.explode(F.lit([0, 1])))
        .withColumn("_in_head", F.explode(F.lit([True, False])))
        .withColumn("_first", F.when(in_head, 0).otherwise(midpoint))
        .withColumn("_last", F.when(in_head, midpoint).otherwise(remaining_length))
        .withColumn(
            "_intact", F.xxhash64(*blocking_cols, remaining_length, in_head, other_half)
        )
    )


def _filter_candidate_halves(halves: DataFrame) -> DataFrame:
    """The halves whose patterns another spelling may share. Most have none, and are spared them."""
    hash_stats = halves.groupBy("_intact").agg(
        F.count("*").alias("n"), F.max("_covered").alias("most")
    )
    candidate_hashes = hash_stats.filter("n > 1 AND most = 1").select("_intact")
    return skew_join(halves, candidate_hashes, ["_intact"], "left_semi")


def _remove_substring(text_col: str, start: Column, length: Column) -> Column:
    return F.concat(F.left(text_col, start), F.substr(text_col, start + length + 1))


def _generate_wildcard_patterns(halves: DataFrame, text_col: str) -> DataFrame:
    """Return one row per wildcard position ``_at``, with the surrounding segment in ``_near``.

    ``_far`` hashes the rest, once per segment rather than per position, to keep long strings cheap.
    """
    wildcard_width = F.col("_covered")
    first = F.col("_first")
    start = F.col("_start")
    segment_starts = F.sequence(
        first - first % _SEGMENT_LENGTH, "_last", F.lit(_SEGMENT_LENGTH)
    )
    positions = F.sequence(
        F.greatest(first, start), F.least("_last", start + _SEGMENT_LENGTH - 1)
    )
    remainder_hash = F.unhex(
        F.sha2(
            blank_to_null(
                _remove_substring(text_col, start, wildcard_width + _SEGMENT_LENGTH)
            ),
            256,
        )
    )
    return (
        halves.withColumn("_start", F.explode(segment_starts))
        .withColumns(
            {
                "_segment": F.substr(
                    text_col, start + 1, wildcard_width + _SEGMENT_LENGTH
                ),
                "_far": remainder_hash,
            }
        )
        .withColumn("_at", F.explode(positions))
        .withColumn(
            "_near", _remove_substring("_segment", F.col("_at") - start, wildcard_width)
        )
    )


def build_one_edit_edges(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str, node_col: str
) -> DataFrame:
    """Build edges ``a``, ``b`` connecting nodes in a block whose texts are at most one edit apart.

    Each node links to the minimum node with the same text, which links to the minimum node of each
    of its patterns. This yields the same connected components as linking all matching pairs.
    """
    text_key = [*blocking_cols, text_col]
    distinct_texts = materialize(
        df.groupBy(text_key).agg(
            F.min(node_col).alias("_smallest"), F.max(node_col).alias("_greatest")
        )
    )
    exact_matches = skew_join(
        df, distinct_texts.filter("_smallest < _greatest"), text_key
    )
    exact_edges = exact_matches.select(
        F.col("_smallest").alias("a"), F.col(node_col).alias("b")
    )

    patterns = _generate_wildcard_patterns(
        _filter_candidate_halves(
            _split_into_halves(
                distinct_texts.drop("_greatest"), blocking_cols, text_col
            )
        ),
        text_col,
    )
    pattern_key = [*blocking_cols, "_at", "_near", "_far"]
    # Leading with a hash lets the sort order almost all rows without comparing strings.
    min_node = F.min("_smallest").over(
        Window.partitionBy(F.xxhash64(*pattern_key), *pattern_key)
    )
    return exact_edges.unionByName(
        patterns.select(min_node.alias("a"), F.col("_smallest").alias("b"))
    )
