"""Detect benchmark contamination in training text with spaced-seed hashing in native Spark.

An overlap is a token window that a document shares with a benchmark item, allowing for a few
substitutions. A *seed* is the hash of the tokens at a mask's set bits. For any placement of the
substitutions in a window, at least one mask avoids them all, so there are no false negatives
(Burkhardt and Kärkkäinen, "Better filtering with gapped q-grams", 2003).

Corpus seeds are generated and matched against benchmark seeds map-side. Only the hits and their
context tokens are shuffled, then verified against the benchmark item's tokens.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.llm.bloom import BloomFilter
from medalake.llm.rows import DOC_KEY, key_columns, null_to_empty, packed, unpack_rows
from medalake.operators.joins import enrich, skew_join
from medalake.workspace import materialize

# Maximum number of 8-byte seeds per broadcast. Larger benchmarks need one corpus scan per block.
SEEDS_PER_BLOCK = 8_000_000

# The benchmark item columns needed to verify a seed hit.
_SEED_CONTEXT_COLUMNS = ["seed", "item_around", "item_tokens", "offset"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds and the spaced-seed masks used to detect matches.

    A window of ``length`` aligned tokens may have up to ``substitutions`` mismatches. Shorter items
    must match exactly and in full. Items with fewer than ``shortest_item`` tokens are ignored.
    """

    length: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _set_bit_offsets(mask)}
            for mask in self.masks
            for shift in range(self.length - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.length), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"No mask fits between substitutions at {mismatches}.")
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits into the shortest item.")
        if self.reach + self.length > 63:
            raise ValueError(
                "The tokens around a seed must fit the bits of a 64-bit number."
            )

    @property
    def reach(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return self.length - min(map(len, self.masks))


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Generate one ``seed`` per token ``position`` and ``mask``; ``tokens`` is the token count.

    This runs for every token in the corpus, so the generated code must stay small enough for the
    JVM to compile. Padding both ends of the token array with nulls avoids bounds checks.
    """
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    position = F.col("position")
    null_token = F.lit(None).cast("string")
    left_pad, right_pad = (
        F.array_repeat(null_token, count) for count in (rule.reach, rule.length)
    )
    seeds = (
        F.xxhash64(
            F.lit(mask_id),
            *(F.get("padded", position + rule.reach + i) for i in offsets),
        )
        for mask_id, offsets in enumerate(map(_set_bit_offsets, rule.masks))
    )
    return (
        df.withColumn("padded", F.concat(left_pad, tokens, right_pad))
        .withColumn("tokens", F.size("padded") - rule.reach - rule.length)
        .withColumn("position", F.explode(F.sequence(F.lit(0), "tokens")))
        .select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))
    )


def _around(rule: OverlapRule) -> Column:
    """Return the context tokens spanning every window that could contain a seed."""
    return F.slice("padded", F.col("position") + 1, rule.reach + rule.length)


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits that satisfy the rule, adding the ``start`` and ``end`` of each matching window."""
    match_bits = F.col("agree")
    aligned_bits = F.col("aligned")
    item_tokens = F.col("item_tokens")

    def build_bitmask(predicate: Callable[[Column, Column], Column]) -> Column:
        offsets = range(rule.reach + rule.length)
        conditions = [
            predicate(F.col("around")[i], F.col("item_around")[i]) for i in offsets
        ]
        return sum(
            F.when(conditions[i], 1 << i).otherwise(0).cast("long") for i in offsets
        )

    def get_match_start(shift: int) -> Column:
        window_bits = (2**rule.length - 1) << shift
        is_match = (
            F.bit_count(match_bits.bitwiseAND(window_bits))
            >= rule.length - rule.substitutions
        )
        is_complete = aligned_bits.bitwiseAND(window_bits) == window_bits
        return F.when(is_complete & is_match, F.col("position") + shift - rule.reach)

    item_start = F.when(
        F.bit_count(match_bits) == item_tokens, F.col("position") - F.col("offset")
    )
    starts = [*map(get_match_start, range(rule.reach + 1)), item_start]
    return (
        hits.withColumn("agree", build_bitmask(operator.eq))
        .withColumn(
            "aligned", build_bitmask(lambda x, y: x.isNotNull() & y.isNotNull())
        )
        .withColumn("start", F.explode(F.array_compact(F.array(*starts))))
        .withColumn("end", F.col("start") + F.least(item_tokens, F.lit(rule.length)))
    )


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per benchmark seed, with ``item_id`` and `_SEED_CONTEXT_COLUMNS`."""
    token_count = F.col("tokens")
    position = F.col("position")
    mask_length = F.lit([len(mask) for mask in rule.masks])[F.col("mask")]
    return (
        _generate_seeds(benchmark.select("item_id", "text"), rule)
        .filter(
            (position + mask_length <= token_count)
            & (token_count >= rule.shortest_item)
        )
        .select(
            "item_id",
            "seed",
            _around(rule).alias("item_around"),
            F.when(token_count < rule.length, token_count).alias("item_tokens"),
            F.when(token_count < rule.length, position).alias("offset"),
        )
    )


def _find_matches(
    docs: DataFrame,
    index: DataFrame,
    rule: OverlapRule,
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Return verified document hits against an index deduplicated on `_SEED_CONTEXT_COLUMNS`."""
    num_blocks = max(1, math.ceil(index.count() / seeds_per_block))
    doc_seeds = _generate_seeds(docs.select(*key_columns(), "text"), rule)

    def find_block_hits(block: int) -> DataFrame:
        block_seeds = (
            index.select("seed")
            .filter(F.pmod("seed", F.lit(num_blocks)) == block)
            .distinct()
        )
        hits = doc_seeds.join(F.broadcast(block_seeds), "seed")
        return hits.select(*DOC_KEY, "seed", "position", _around(rule).alias("around"))

    # The few seeds of a widely quoted passage become hot keys and skew the join.
    candidates = materialize(
        reduce(DataFrame.union, map(find_block_hits, range(num_blocks)))
    )
    return _verify_hits(skew_join(candidates, index, ["seed"]), rule)


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Return the overall token span for each overlapping pair of document key and ``item_id``.

    A passage shared by several items, such as a common preamble, is verified once for the whole
    group. Only the aggregated span per document and group is then expanded to each member.
    """
    # Wrap item_id in a struct so collect_set does not drop null ids.
    contexts = materialize(
        _build_benchmark_seeds(benchmark, rule)
        .groupBy(*_SEED_CONTEXT_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct("item_id"))).alias("items"))
        .withColumn("group", F.unhex(F.sha2(F.to_json("items"), 256)))
    )
    group_members = contexts.dropDuplicates(["group"]).select(
        "group", F.inline("items")
    )
    span_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    matches = _find_matches(docs, contexts.drop("items"), rule, seeds_per_block)
    group_spans = materialize(matches.groupBy(*DOC_KEY, "group").agg(*span_aggs))
    item_spans = enrich(group_spans, materialize(group_members), "group", "item_")
    return item_spans.groupBy(*DOC_KEY, "item_id").agg(*span_aggs)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps`` for every input row.

    The benchmark must have ``item_id`` and ``text`` columns. Tokens are lowercased alphanumeric
    sequences, so matching ignores case, punctuation and line breaks. ``overlaps`` is a
    comma-separated list of ``item_id:start:end`` entries, using document token offsets with an
    exclusive end. Items that share a passage, or their entire text, are each listed and counted.

    Null and empty texts never match, on either side, and long texts are not truncated. Null ids are
    treated like any other id, and duplicate rows get identical results. Other input columns are
    ignored. An empty benchmark marks every document as clean; an empty corpus returns no rows.
    """
    formatted = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "end", "item_id"))),
        lambda span: F.format_string("%s:%d:%d", span.item_id, span.start, span.end),
    )
    per_doc = overlaps(docs, benchmark, rule).groupBy(*DOC_KEY)
    per_doc = per_doc.agg(
        F.count("*").alias("n_items"), F.array_join(formatted, ",").alias("overlaps")
    )
    return (
        docs.select("doc_id", *key_columns())
        .join(materialize(per_doc), DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            null_to_empty("overlaps").alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    index = materialize(
        _build_benchmark_seeds(benchmark, rule).select(_SEED_CONTEXT_COLUMNS).distinct()
    )
    contaminated = materialize(
        _find_matches(docs, index, rule).select(DOC_KEY).distinct()
    )
    clean, candidates = BloomFilter(contaminated, DOC_KEY).split(
        packed(docs, *key_columns())
    )
    return unpack_rows(
        clean.unionByName(candidates.join(contaminated, DOC_KEY, "left_anti"))
    )
