"""Language identification using prediction by partial matching (PPM, escape method C).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context found in the tree. If it never followed that context, an escape is encoded and the
model backs off to the next shorter context, excluding bytes already ruled out. The model is static,
so a byte's cost depends only on its n-gram and is computed once per batch. The predicted language
is the one that encodes the whole text in the fewest bits (Teahan and Harper, 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medalake.llm.rows import (
    sample_per_label,
    null_to_empty,
    uniform,
    with_struct_fields,
)
from medalake.llm.words import SLICE_BYTES, map_slices, slice_by_size

UNDETERMINED = "und"

_LETTER = r"\pL"

# Pads the context before the start of a text. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF

_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)

# One level of a context tree: sorted ``grams`` with ``counts``, and sorted ``contexts`` with their
# ``totals``, number of ``distinct`` next bytes, and those bytes' count in the ``parent`` context.
TreeLevel = dict[str, np.ndarray]


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of integer-packed n-grams, one per byte, with the text offsets in each chunk."""
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    padded = np.append(np.zeros(order, np.uint8), data)
    for start in range(0, len(data), 2 * SLICE_BYTES):
        size = min(2 * SLICE_BYTES, len(data) - start)
        ngrams = np.zeros((size, 8), np.uint8)
        for lag in range(order + 1):
            ngrams[:, lag] = padded[order + start - lag :][:size]
            pad_indices = (offsets[:, None] - start + np.arange(lag)).ravel()
            ngrams[pad_indices[(pad_indices >= 0) & (pad_indices < size)], lag] = (
                _PADDING_BYTE
            )
        yield ngrams.view("<i8").ravel(), np.clip(offsets - start, 0, size)


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (256**count - 1)


def _search_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in a sorted table and whether the key was found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


def build_context_tree(
    full_ngrams: np.ndarray, frequencies: np.ndarray, order: int
) -> list[TreeLevel]:
    """Build a language's context tree, root first, from its highest-order n-gram frequencies."""
    tree: list[TreeLevel] = []
    for depth in range(order + 1):
        ngrams, inverse = np.unique(
            _last_bytes(full_ngrams, depth + 1), return_inverse=True
        )
        counts = np.bincount(inverse, frequencies)
        contexts, starts, distinct = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        parent_counts = np.ones(len(ngrams))
        if tree:
            parent_counts = tree[-1]["counts"][
                _search_sorted(tree[-1]["grams"], _last_bytes(ngrams, depth))[0]
            ]
        level = {
            "grams": ngrams,
            "counts": counts,
            "contexts": contexts,
            "distinct": distinct,
        }
        sums = {
            "totals": np.add.reduceat(counts, starts),
            "parent": np.add.reduceat(parent_counts, starts),
        }
        tree.append(level | sums)
    return tree


def code_lengths(tree: list[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte. The order -1 fallback is uniform."""
    probs = np.ones(len(ngrams))
    excluded = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], depth + 1)
        node, has_context = _search_sorted(level["contexts"], suffixes >> 8)
        edge, has_ngram = _search_sorted(level["grams"], suffixes)
        escapes = level["distinct"][node]
        weight = np.where(has_ngram, level["counts"][edge], escapes)
        total = level["totals"][node] + escapes - excluded[pending]
        probs[pending[has_context]] *= weight[has_context] / total[has_context]
        excluded[pending[has_context]] = level["parent"][node[has_context]]
        pending = pending[~has_ngram]
    probs[pending] /= 256 - excluded[pending]
    return -np.log2(probs)


def text_code_lengths(texts: pa.Array, trees: list[list[TreeLevel]]) -> np.ndarray:
    """Return the code length of every text (rows) under every tree (columns)."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, offsets in iter_byte_ngrams(texts, len(trees[0]) - 1):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        text_indices = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            costs = code_lengths(tree, distinct)[codes]
            bits[text_indices, column] += np.add.reduceat(costs, offsets[text_indices])
    return bits


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model: its languages, in code point order, and their context trees."""

    languages: list[str]
    trees: Broadcast

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            texts = texts.filter(has_letter)
            bits = text_code_lengths(texts, self.trees.value)
            labels[has_letter] = np.array(self.languages, object)[bits.argmin(axis=1)]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
            bits_per_byte[has_letter] = (
                bits.min(axis=1) / pc.binary_length(texts).to_numpy()
            )
        columns = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))

    def prediction(self) -> Column:
        """Return the output fields of `identify_languages` as a struct column."""
        identify_udf = F.arrow_udf(
            lambda v: map_slices(self._identify, v), from_arrow_type(_RESULT_TYPE)
        )
        return identify_udf(null_to_empty())


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_size(texts):
                for ngrams, _ in iter_byte_ngrams(texts[chunk], order):
                    ngrams, counts = pa.array(ngrams).value_counts().flatten()
                    columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, names=["lang", "gram", "seen"])


def train_language_model(
    docs: DataFrame, order: int = 3, docs_per_language: int = 5000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, with contexts of up to ``order`` bytes.

    At most ``docs_per_language`` distinct documents per language are sampled by hash, which bounds
    the model size. Rows with a null language or a null or empty text are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    lang = F.col("lang").cast("string")
    sample_key = uniform("doc_id", null_to_empty())
    labelled = docs.select(
        lang, null_to_empty().alias("text"), sample_key.alias("draw")
    )
    labelled = labelled.where(F.col("lang").isNotNull() & (F.col("text") != ""))
    counts = (
        sample_per_label(labelled, "lang", F.col("draw"), docs_per_language)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, seen long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    tables = (counts.filter(pc.equal(counts["lang"], lang)) for lang in languages)
    trees = [
        build_context_tree(table["gram"].to_numpy(), table["seen"].to_numpy(), order)
        for table in tables
    ]
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(trees))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability among the languages as ``score``, and ``bits_per_byte``.

    Only the text is used, and it is never truncated. The result is ``und`` with score 0 and null
    ``bits_per_byte`` if the text is null or has no letters, or if the model is empty. Ties go to
    the first language in code point order, and duplicate rows get identical results. Output columns
    overwrite input columns of the same name; others pass through. Empty input produces empty output.
    """
    return with_struct_fields(docs, model.prediction())


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits: float = 8.0,
) -> DataFrame:
    """Keep rows confidently identified as one of the model's languages, with columns unchanged.

    A text is dropped if it is undetermined, scores below ``min_score``, or costs more than
    ``max_bits`` per byte even in its best language, as text in an unknown script does. An empty
    model cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    prediction = model.prediction()
    return docs.where(
        (prediction["score"] >= min_score) & (prediction["bits_per_byte"] <= max_bits)
    )
