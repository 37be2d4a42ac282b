"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

1. Count suffixes by prefix. A prefix is *hot* if it has too many to fit in a task's memory.
2. Shuffle each suffix by its shortest non-hot prefix, so each task receives complete subtrees of
   bounded size (Mansour et al., "ERA", 2011), and sort the leaves within each partition.
3. Find each subtree's maximal repeats from its deep internal nodes, comparing word by word.
4. Join the repeated spans back to their documents and remove them.

The tree is sparse; see `suffix_tree`. If a head is itself hot, each of its windows becomes a
separate leaf, with the full window as its prefix. If that is also hot, the count already shows that
it repeats, so it is flagged by its 64-bit hash and no text is shuffled. This bounds every group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from medalake.llm.rows import DOC_KEY, key_columns, null_to_empty, packed, unpack_rows
from medalake.llm.suffix_tree import (
    Suffixes,
    has_sibling_leaf,
    find_maximal_repeats,
    sample_suffixes,
)
from medalake.llm.words import (
    TokenizedTexts,
    map_slices,
    sequence_hashes,
    normalize_word_spacing,
    slice_by_size,
)
from medalake.session import default_settings
from medalake.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_HEAD_WORDS = 5

# Hot prefixes are broadcast at 8 bytes each. Above this limit, the group size is increased.
_MAX_HOT_PREFIXES = 2**24

# Approximate bytes of prose per leaf. Only used to balance load across tasks.
_BYTES_PER_LEAF = 100
_LEAVES_PER_BATCH = 20_000
_MIN_GROUP_SIZE = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LEAF_TEXT_COLUMNS = ["lead", "head", "tail"]
_KEY_FIELDS = [(name, pa.int64()) for name in DOC_KEY]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_REPEAT_SCHEMA = pa.schema(_KEY_FIELDS + _SPAN_FIELDS)
_LEAF_SCHEMA = pa.schema(
    _KEY_FIELDS
    + [("prefix", pa.int64()), ("position", pa.int32()), ("known_repeat", pa.int32())]
    + [(name, pa.string()) for name in _LEAF_TEXT_COLUMNS]
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "kept_text": pa.string(),
    }
)


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns suffixes to subtrees. ``crowded`` holds the sorted hashes of the hot prefixes."""

    window: int
    head: int
    crowded: Broadcast | None = None

    def is_crowded(self, prefixes: np.ndarray) -> np.ndarray:
        hot_prefixes = self.crowded.value
        return np.searchsorted(hot_prefixes, prefixes, "right") > np.searchsorted(
            hot_prefixes, prefixes
        )

    def prefixes(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """Return prefix hashes by length: up to the head at first, then windows of hot heads."""
        suffixes = sample_suffixes(texts, self.window, self.head)
        head_prefixes = dict(enumerate(suffixes.prefixes(self.head), start=1))
        if self.crowded is None:
            return head_prefixes
        starts = suffixes.window_starts(self.is_crowded(head_prefixes[self.head]))
        return {self.window: sequence_hashes(suffixes.words.codes, starts, self.window)}

    def count(self, batches: Batches, per_byte: float) -> Batches:
        """Yield per-batch counts of prefixes with at least ``per_byte`` occurrences per byte."""
        for batch in batches:
            texts = batch["text"]
            chunk_prefixes = [
                self.prefixes(texts[chunk]) for chunk in slice_by_size(texts)
            ]
            min_count = per_byte * pc.binary_length(texts).to_numpy().sum()
            for length in chunk_prefixes[0]:
                hashes = np.concatenate(
                    [chunk[length] for chunk in chunk_prefixes]
                ).view(np.int64)
                hashes, counts = np.unique(hashes, return_counts=True)
                columns = {
                    "length": np.full(len(hashes), length),
                    "prefix": hashes,
                    "leaves": counts,
                }
                yield pa.record_batch(columns).filter(counts >= min_count)

    def leaves(self, batches: Batches, turn: int, passes: int) -> Batches:
        """Yield the leaves of the subtrees assigned to pass number ``turn``."""
        for docs in (
            batch[chunk] for batch in batches for chunk in slice_by_size(batch["text"])
        ):
            suffixes = sample_suffixes(docs["text"], self.window, self.head)
            prefixes, boundaries, repeat_starts = self._route(suffixes)
            in_pass = prefixes % passes == turn
            yield from _iter_leaf_batches(
                docs, suffixes.words, prefixes[in_pass], boundaries[:, in_pass]
            )
            if turn == 0 and len(repeat_starts):
                yield _build_known_repeat_batch(
                    docs, suffixes.words, repeat_starts, self.window
                )

    def _route(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each leaf's prefix, its four lead/head/tail boundaries, and the known repeats.

        Known repeats are the start positions of windows that are themselves hot.
        """
        anchors = suffixes.anchors
        first_starts = suffixes.firsts
        prefixes = np.zeros(len(anchors), np.uint64)
        is_hot = np.ones(len(anchors), bool)
        for longer_prefixes in suffixes.prefixes(self.head):
            prefixes[is_hot] = longer_prefixes[is_hot]
            is_hot &= self.is_crowded(longer_prefixes)
        ends = first_starts + suffixes.windows - 1 + self.window
        sparse_bounds = np.stack([first_starts, anchors, anchors + self.head, ends])

        starts = suffixes.window_starts(is_hot)
        window_hashes = sequence_hashes(suffixes.words.codes, starts, self.window)
        dense_bounds = np.stack(
            [starts, starts, starts + self.window, starts + self.window]
        )
        is_repeat = self.is_crowded(window_hashes)
        prefixes = np.concatenate([prefixes[~is_hot], window_hashes[~is_repeat]]).view(
            np.int64
        )
        return (
            prefixes,
            np.hstack([sparse_bounds[:, ~is_hot], dense_bounds[:, ~is_repeat]]),
            starts[is_repeat],
        )


def _resolve_doc_positions(
    docs: pa.RecordBatch, words: TokenizedTexts, positions: np.ndarray
) -> dict:
    """Map batch-wide word positions to a document key and a ``position`` within that document."""
    doc_indices = words.text_of(positions)
    doc_keys = {name: docs[name].to_numpy()[doc_indices] for name in DOC_KEY}
    return doc_keys | {"position": positions - words.bounds[doc_indices]}


def _iter_leaf_batches(
    docs: pa.RecordBatch,
    words: TokenizedTexts,
    prefixes: np.ndarray,
    boundaries: np.ndarray,
) -> Batches:
    text, offsets = normalize_word_spacing(docs["text"])
    for chunk_start in range(0, len(prefixes), _LEAVES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _LEAVES_PER_BATCH)
        leaves = _resolve_doc_positions(docs, words, boundaries[1, chunk])
        leaves |= {
            "prefix": prefixes[chunk],
            "known_repeat": np.zeros_like(prefixes[chunk]),
        }
        for name, (starts, stops) in zip(
            _LEAF_TEXT_COLUMNS, pairwise(offsets[boundaries[:, chunk]].tolist())
        ):
            leaves[name] = [text[start:stop] for start, stop in zip(starts, stops)]
        yield pa.record_batch(leaves, schema=_LEAF_SCHEMA)


def _build_known_repeat_batch(
    docs: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build one row without text per run of known repeated windows; any partition can take it."""
    run_starts = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
    columns = _resolve_doc_positions(docs, words, starts[run_starts]) | dict.fromkeys(
        _LEAF_TEXT_COLUMNS, [""] * len(run_starts)
    )
    columns["known_repeat"] = np.diff(run_starts, append=len(starts)) + window - 1
    columns["prefix"] = columns["id_hash"] ^ starts[run_starts]
    return pa.record_batch(columns, schema=_LEAF_SCHEMA)


def _build_partitioner(
    texts: DataFrame, window: int, group_leaves: int, corpus_bytes: int
) -> _PrefixPartitioner:
    """Extend prefixes until each has at most ``group_leaves`` leaves or spans a full window.

    Batches omit low counts, which undercounts a prefix by less than half a group in total.
    """
    partitioner = _PrefixPartitioner(window, min(_HEAD_WORDS, window))
    hot_prefixes = np.zeros(0, np.uint64)
    while True:
        count_prefixes = partial(
            partitioner.count, per_byte=group_leaves / 2 / max(corpus_bytes, 1)
        )
        hot_prefixes_df = materialize(
            texts.mapInArrow(count_prefixes, "length long, prefix long, leaves long")
            .groupBy("length", "prefix")
            .agg(F.sum("leaves").alias("leaves"))
            .where(F.col("leaves") > group_leaves / 2)
            .drop("leaves")
        )
        if hot_prefixes_df.count() > _MAX_HOT_PREFIXES:
            return _build_partitioner(texts, window, 2 * group_leaves, corpus_bytes)
        lengths, prefixes = (
            column.to_numpy() for column in hot_prefixes_df.toArrow().columns
        )
        hot_prefixes = np.union1d(hot_prefixes, prefixes.view(np.uint64))
        partitioner = replace(
            partitioner, crowded=texts.sparkSession.sparkContext.broadcast(hot_prefixes)
        )
        if partitioner.head == window or partitioner.head not in lengths:
            return partitioner


def _rebatch_by_node(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted leaves so equal heads stay in one batch, and assign each head a node id."""
    carryover = []
    for batch in batches:
        leaves = pa.concat_batches([*carryover, batch])
        heads = leaves["head"]
        is_known_repeat = leaves["known_repeat"].to_numpy() > 0
        head_changed = pc.not_equal(heads[1:], heads[:-1]).to_numpy(
            zero_copy_only=False
        )
        node_ids = np.append(0, np.cumsum(head_changed | is_known_repeat[1:]))
        last_node_start = int(np.searchsorted(node_ids, node_ids[-1]))
        yield leaves[:last_node_start], node_ids[:last_node_start]
        carryover = [leaves[last_node_start:]]
    for leaves in carryover:
        yield leaves, np.zeros(len(leaves), int)


def _find_partition_repeats(batches: Batches, window: int) -> Batches:
    """Yield the repeated word spans found in one partition's subtrees."""
    for leaves, node_ids in _rebatch_by_node(batches):
        left_lengths = np.zeros(len(node_ids), np.int32)
        right_lengths = leaves["known_repeat"].to_numpy().copy()
        has_sibling = has_sibling_leaf(node_ids)
        if has_sibling.any():
            leads, heads, tails = (
                leaves.select(_LEAF_TEXT_COLUMNS).filter(has_sibling).columns
            )
            suffixes = pc.binary_join_element_wise(
                heads, tails, pa.scalar("", heads.type)
            )
            left_lengths[has_sibling], right_lengths[has_sibling] = (
                find_maximal_repeats(node_ids[has_sibling], leads, suffixes, window)
            )
        positions = leaves["position"].to_numpy()
        spans = [
            *leaves.select(DOC_KEY).columns,
            positions - left_lengths,
            positions + right_lengths,
        ]
        yield pa.record_batch(spans, schema=_REPEAT_SCHEMA).filter(right_lengths > 0)


def find_repeated_spans(
    docs_df: DataFrame, window: int, group_leaves: int, passes: int
) -> DataFrame:
    """Return document keys and possibly overlapping word spans covering every repeated window."""
    spark = docs_df.sparkSession
    texts_df = docs_df.select(*key_columns(), null_to_empty().alias("text"))
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    leaves_per_pass = corpus_bytes // _BYTES_PER_LEAF // passes
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    balanced_group_size = max(
        math.ceil(leaves_per_pass / num_partitions / 2), _MIN_GROUP_SIZE
    )
    partitioner = _build_partitioner(
        texts_df.select("text"),
        window,
        min(group_leaves, balanced_group_size),
        corpus_bytes,
    )

    def run_pass(turn: int) -> DataFrame:
        make_leaves = partial(partitioner.leaves, turn=turn, passes=passes)
        return materialize(
            texts_df.mapInArrow(make_leaves, from_arrow_schema(_LEAF_SCHEMA))
            .repartition(num_partitions, "prefix")
            .sortWithinPartitions("head", "tail")
            .mapInArrow(
                partial(_find_partition_repeats, window=window),
                from_arrow_schema(_REPEAT_SCHEMA),
            )
        )

    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return reduce(DataFrame.union, [run_pass(turn) for turn in range(passes)])


def _remove_spans(text: bytes, spans: list[int]) -> tuple:
    """Remove sorted word spans from a text, each encoded as ``start * 2**32 + end``."""
    words = text.split()
    kept_words = []
    removed_spans = []
    cursor = 0
    for start, end in (divmod(span, 2**32) for span in spans):
        if start > cursor or not removed_spans:
            kept_words += words[cursor:start]
            removed_spans.append({"start": start})
        cursor = removed_spans[-1]["end"] = max(cursor, end)
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_spans,
        b" ".join(kept_words),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        [_remove_spans(text, doc_spans or []) for text, doc_spans in pairs],
        _RESULT_TYPE,
    )


def remove_repeated_substrings(
    docs_df: DataFrame, window: int = 35, group_leaves: int = 50_000, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within one document. Every input row is returned with ``n_words``, ``n_removed``,
    ``removed_spans`` (word offsets, end exclusive) and ``kept_text`` (the remaining words joined by
    spaces). These replace input columns of the same name; other columns pass through.

    Null and empty texts have no words, and texts shorter than the window lose none. Long texts are
    never truncated. Each row is a separate document regardless of its id, so duplicate rows count
    as repeats of each other. An empty input returns an empty DataFrame.

    ``group_leaves`` limits the size of the subtree a task holds in memory. Subtrees are built in
    ``passes`` scans; the leaves total three times the size of the corpus text, and only one pass's
    leaves are on disk at a time. Neither setting changes the result.
    """
    if window < 2 or group_leaves < 2 or passes < 1:
        raise ValueError(
            "It takes two words to a window, two leaves to a group, and one pass."
        )
    encoded_span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    spans_df = find_repeated_spans(docs_df, window, group_leaves, passes)
    doc_spans_df = spans_df.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(encoded_span)).alias("spans")
    )
    remove_spans_udf = F.arrow_udf(
        lambda *arrays: map_slices(_remove_spans_batch, *arrays),
        from_arrow_type(_RESULT_TYPE),
    )
    packed_df = packed(docs_df, *key_columns()).join(
        materialize(doc_spans_df), DOC_KEY, "left"
    )
    packed_df = packed_df.select(
        "row", remove_spans_udf(null_to_empty("row.text"), "spans").alias("cut")
    )
    return unpack_rows(packed_df.select("row", "cut.*"), *_RESULT_TYPE.names)
