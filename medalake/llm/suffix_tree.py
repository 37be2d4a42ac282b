"""Build the leaves of a sparse word-level suffix tree and find maximal repeats in its subtrees.

The tree stores one suffix per window, the *anchor* (a minimizer): the suffix whose first words, the
*head*, have the lowest hash. Identical windows select the same anchor, so every repeated window
passes through an internal node at least one head deep. Adjacent windows usually share an anchor, so
about one suffix in sixteen is stored. A leaf holds the words of all windows that selected it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from medalake.llm.words import (
    TokenizedTexts,
    extend_hash,
    hash_words,
    ranges,
    split_words,
)

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Suffixes:
    """Sampled anchors, each selected by ``windows`` consecutive windows starting at ``firsts``."""

    words: TokenizedTexts
    anchors: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray

    def prefixes(self, max_length: int) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of all anchors for each length from 1 to ``max_length`` words."""
        hashes = np.zeros(len(self.anchors), np.uint64)
        for offset in range(max_length):
            hashes = extend_hash(hashes, self.words.codes[self.anchors + offset])
            yield hashes

    def window_starts(self, anchor_mask: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that belong to the selected anchors."""
        return ranges(self.firsts[anchor_mask], self.windows[anchor_mask])


def sample_suffixes(texts: pa.Array, window: int, head_length: int) -> Suffixes:
    """Find each window's anchor, breaking ties by the leftmost position."""
    words = hash_words(texts)
    head_hashes = words.grams(head_length)
    starts = words.starts(window)
    minimizers = head_hashes & ~_POSITION_MASK | np.arange(
        len(head_hashes), dtype=np.uint64
    )
    covered = 1
    num_candidates = window - head_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return Suffixes(
        words,
        anchors[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _word_matrix(texts: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Return one row of word codes per text, padded with a sentinel unique to that row."""
    words = split_words(texts)
    matrix = np.repeat(
        -1 - np.arange(len(texts), dtype=np.int32)[:, None], width, axis=1
    )
    rows = np.repeat(np.arange(len(texts)), words.counts)
    positions = np.arange(len(words.codes))
    cols = (
        words.bounds[rows + 1] - 1 - positions
        if backwards
        else positions - words.bounds[rows]
    )
    matrix[rows, cols] = words.codes
    return matrix


def has_sibling_leaf(node_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted leaves that share a node with another leaf."""
    return (np.diff(node_ids, prepend=-1) == 0) | (np.diff(node_ids, append=-1) == 0)


def find_maximal_repeats(
    node_ids: np.ndarray, left_contexts: pa.Array, suffixes: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least ``window`` words extend left and right from each anchor.

    Leaves must be sorted by suffix, each with its head's node id and the words before its anchor.
    In that order, internal nodes are where adjacent suffixes diverge, and a node's depth (their
    longest common prefix) is the length of a right-maximal repeat. Following Weiner links, which
    prepend the preceding word, extends the repeat to the left until it is maximal.
    """
    right = _word_matrix(suffixes, window + 1)
    left = _word_matrix(left_contexts, window, backwards=True)
    left_lengths, right_lengths = np.zeros((2, len(node_ids)), np.int32)
    leaves = np.arange(len(node_ids))
    for left_length in range(window):
        pair_starts = np.flatnonzero(node_ids[1:] == node_ids[:-1])
        depths = (right[leaves[pair_starts]] == right[leaves[pair_starts + 1]]).argmin(
            axis=1
        )
        is_repeat = left_length + depths >= window
        for repeated in (
            leaves[pair_starts[is_repeat]],
            leaves[pair_starts[is_repeat] + 1],
        ):
            left_lengths[repeated] = left_length
            right_lengths[repeated] = np.maximum(
                right_lengths[repeated], depths[is_repeat]
            )

        preceding = left[leaves, left_length]
        order = np.lexsort((preceding, node_ids))
        linked_node_ids = np.cumsum(
            np.diff([node_ids[order], preceding[order]], prepend=-1).any(axis=0)
        )
        has_sibling = has_sibling_leaf(linked_node_ids)
        leaves = leaves[order][has_sibling]
        node_ids = linked_node_ids[has_sibling]
        if not len(leaves):
            break
    return left_lengths, right_lengths
