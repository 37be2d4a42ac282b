"""Detect toxic passages as maximal-scoring segments and use them to score documents.

A token's score is its log-odds of appearing in toxic versus clean text, minus a margin that gives
neutral text a negative expected score. The odds are smoothed with hierarchical Dirichlet priors:
the corpus rate is the prior for a token's shortest stem, each stem for the next longer one, and the
longest for the token itself. Rare forms thus back off to their stems, and a single chance
occurrence has little effect.

A linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text of n tokens,
K n exp(-lambda S) segments are expected to reach score S, so the top score follows a Gumbel
distribution (Karlin and Altschul, 1990) and long texts are not penalized for their length. The log
p-values of significant segments are summed into a document's evidence, which logistic regression
maps to a probability. K, lambda and the regression are fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from medalake.llm.rows import (
    sample_per_label,
    null_to_empty,
    uniform,
    with_struct_fields,
)
from medalake.llm.words import (
    TokenizedTexts,
    map_slices,
    ranges,
    slice_by_size,
    split_words,
)
from medalake.workspace import materialize

Batches = Iterator[pa.RecordBatch]
Segment = tuple[int, int, float]

# Token forms and their scores. A form is a stem, or a whole token marked by a trailing space.
Lexicon = tuple[pa.Array, np.ndarray]

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_NUM_FOLDS = 5

# Prior strength, as a pseudocount of occurrences in toxic texts.
_PRIOR_WEIGHT = 0.8

# A token must be e**2 times likelier in toxic text to score above zero; others get a small penalty.
_MARGIN = 2.0
_DEFAULT_TOKEN_SCORE = -0.02

_SIGNIFICANCE_LEVEL = 0.05

_LEXICON_SCHEMA = pa.schema(
    {"fold": pa.int64(), "form": pa.string(), "score": pa.float64()}
)
_SCAN_SCHEMA = pa.schema(
    {"toxic": pa.bool_(), "tokens": pa.int64(), "scores": pa.list_(pa.float64())}
)
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "p_value": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase alphanumeric tokens."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    word_tokens = split_words(normalized)
    counts = word_tokens.counts[words.codes]
    codes = word_tokens.codes[ranges(word_tokens.bounds[words.codes], counts)]
    return TokenizedTexts(
        codes, np.append(0, np.cumsum(counts))[words.bounds], word_tokens.vocabulary
    )


def _iter_token_forms(tokens: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield token indices and their forms, from the shortest stem up to the whole token."""
    lengths = pc.utf8_length(tokens).to_numpy()
    for length in _STEM_LENGTHS:
        indices = np.flatnonzero(lengths >= length)
        yield indices, pc.utf8_slice_codeunits(tokens.take(indices), 0, length)
    yield np.arange(len(tokens)), pc.binary_replace_slice(tokens, 2**31, 2**31, " ")


def _fit_lexicon(
    tokens: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
) -> Lexicon:
    """Score token forms from each token's document frequency in toxic and clean texts.

    ``base_rate`` is the toxic fraction of those counts across all tokens. Only forms that score
    above the default, or that override a stem that does, are retained.
    """
    lexicon_forms = [tokens[:0]]
    lexicon_scores = [np.zeros(0)]
    if 0 < base_rate < 1:
        priors = np.tile([[base_rate], [1 - base_rate]], len(tokens))
        stem_scores = np.full(len(tokens), _DEFAULT_TOKEN_SCORE)
        for indices, forms in _iter_token_forms(tokens):
            codes = forms.dictionary_encode().indices.to_numpy()
            counts = np.stack(
                [
                    np.bincount(codes, class_counts[indices])[codes]
                    for class_counts in (toxic_counts, clean_counts)
                ]
            )
            counts = counts + priors[:, indices] * _PRIOR_WEIGHT / base_rate
            priors[:, indices] = counts / counts.sum(axis=0)
            log_odds = np.log(counts[0] / counts[1] * (1 - base_rate) / base_rate)
            scores = np.maximum(log_odds - _MARGIN, _DEFAULT_TOKEN_SCORE)
            retained = np.flatnonzero(
                np.maximum(scores, stem_scores[indices]) > _DEFAULT_TOKEN_SCORE
            )
            retained = retained[np.unique(codes[retained], return_index=True)[1]]
            stem_scores[indices] = scores
            lexicon_forms.append(forms.take(retained))
            lexicon_scores.append(scores[retained])
    return pa.concat_arrays(lexicon_forms), np.concatenate(lexicon_scores)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the start, exclusive end and sum of every maximal-scoring segment, in linear time."""
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    end_sums = prefix_sums[positive_indices]
    # Each entry's last field is the index of the nearest earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in zip(
        positive_indices.tolist(),
        (end_sums - scores[positive_indices]).tolist(),
        end_sums.tolist(),
    ):
        start, prev_index = position, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            del stack[prev_index + 1 :]
            start, _, start_sum, _, prev_index = stack.pop()
        stack.append((start, position + 1, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def _scan(texts: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's token count and maximal segments, scoring tokens by longest known form."""
    tokens, (lexicon_forms, lexicon_scores) = tokenize(texts), lexicon
    scores = np.full(len(tokens.vocabulary), _DEFAULT_TOKEN_SCORE)
    for indices, forms in _iter_token_forms(tokens.vocabulary):
        matches = pc.index_in(forms, lexicon_forms).fill_null(-1).to_numpy()
        scores[indices[matches >= 0]] = lexicon_scores[matches[matches >= 0]]
    scores = scores[tokens.codes]
    for start, stop in pairwise(tokens.bounds.tolist()):
        yield stop - start, find_maximal_segments(scores[start:stop])


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: segments per token and the exponential decay of their scores."""

    rate: float
    decay: float

    def log_p(self, score: float, num_tokens: int) -> float:
        """Return the log probability that a segment reaches ``score`` in clean text this long."""
        log_expected = math.log(self.rate * num_tokens) - self.decay * score
        return (
            log_expected
            if log_expected < -30
            else math.log(-math.expm1(-math.exp(log_expected)))
        )

    def evidence(self, scores: list[float], num_tokens: int) -> float:
        """Return the log-scaled total surprisal of the top segment and other significant ones."""
        log_p_values = sorted(self.log_p(score, num_tokens) for score in scores)
        other_log_p_sum = sum(
            log_p
            for log_p in log_p_values[1:]
            if log_p <= math.log(_SIGNIFICANCE_LEVEL)
        )
        return math.log1p(-sum(log_p_values[:1]) - other_log_p_sum)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope using Newton steps with a fixed bound on the Hessian.

    Weak L2 regularization keeps both finite when the classes are perfectly separable.
    """
    features = np.stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    l2_penalty = 0.01
    inverse_hessian = np.linalg.inv(
        (features * weights / 4) @ features.T + l2_penalty * np.eye(2)
    )
    while True:
        step = inverse_hessian @ (
            features @ (weights * (labels - _sigmoid(coefficients @ features)))
            - l2_penalty * coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-3:
            return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast `Lexicon`, its score distribution on clean text, and a logistic calibration."""

    lexicon: Broadcast
    clean: ExtremeValueDistribution
    offset: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability and significant passages."""
        results = []
        for num_tokens, segments in _scan(texts, self.lexicon.value):
            evidence = self.clean.evidence(
                [score for _, _, score in segments], num_tokens
            )
            candidates = (
                (start, end, math.exp(self.clean.log_p(score, num_tokens)))
                for start, end, score in segments
            )
            passages = [
                passage for passage in candidates if passage[2] <= _SIGNIFICANCE_LEVEL
            ]
            results.append((_sigmoid(self.offset + self.slope * evidence), passages))
        return pa.array(results, _RESULT_TYPE)


def _group_by_fold_and_label(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Yield chunks of texts grouped by ``cell``, which encodes ``2 * fold + toxic``."""
    for batch in batches:
        for cell in batch["cell"].unique():
            texts = batch["text"].filter(pc.equal(batch["cell"], cell))
            yield from ((cell.as_py(), texts[chunk]) for chunk in slice_by_size(texts))


def _count_tokens(batches: Batches) -> Batches:
    for cell, texts in _group_by_fold_and_label(batches):
        tokens = tokenize(texts)
        doc_token_pairs = np.sort(
            np.repeat(np.arange(len(texts)), tokens.counts) << 32 | tokens.codes
        )
        doc_counts = np.bincount(
            doc_token_pairs[np.diff(doc_token_pairs, prepend=-1) > 0] & (2**32 - 1)
        )
        columns = [tokens.vocabulary, np.full(len(doc_counts), cell), doc_counts]
        yield pa.record_batch(columns, names=["token", "cell", "texts"])


def _out_of_fold_counts(cell_counts: np.ndarray) -> list[np.ndarray]:
    """Return the clean and toxic counts with each fold held out, followed by the overall totals."""
    by_fold = cell_counts.reshape(_NUM_FOLDS, 2, *cell_counts.shape[1:])
    return [*(by_fold.sum(axis=0) - by_fold), by_fold.sum(axis=0)]


def _fit_lexicons(sample_df: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds.

    Only tokens with the same shortest stem share a prior, so fitting is partitioned by that stem.
    """
    counts_df = sample_df.mapInArrow(
        _count_tokens, "token string, cell long, texts long"
    )
    counts_df = (
        counts_df.groupBy("token")
        .pivot("cell", list(range(2 * _NUM_FOLDS)))
        .sum("texts")
    )
    counts_df = materialize(counts_df.fillna(0))
    totals = np.array([total or 0 for total in counts_df.groupBy().sum().first()])
    base_rates = [
        toxic / max(clean + toxic, 1) for clean, toxic in _out_of_fold_counts(totals)
    ]

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        tokens, *cell_counts = (column.combine_chunks() for column in bucket.columns)
        tables = []
        for fold, (clean_counts, toxic_counts) in enumerate(
            _out_of_fold_counts(np.stack(cell_counts))
        ):
            forms, scores = _fit_lexicon(
                tokens, toxic_counts, clean_counts, base_rates[fold]
            )
            tables.append(
                pa.table(
                    [np.full(len(forms), fold), forms, scores], schema=_LEXICON_SCHEMA
                )
            )
        return pa.concat_tables(tables)

    num_buckets = int(sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = F.pmod(
        F.xxhash64(F.substring("token", 1, _STEM_LENGTHS[0])), num_buckets
    )
    lexicon_table = (
        counts_df.groupBy(bucket_id)
        .applyInArrow(fit_bucket, from_arrow_schema(_LEXICON_SCHEMA))
        .toArrow()
    )
    fold_tables = (
        lexicon_table.filter(pc.equal(lexicon_table["fold"], fold))
        for fold in range(_NUM_FOLDS + 1)
    )
    return [
        (table["form"].combine_chunks(), table["score"].to_numpy())
        for table in fold_tables
    ]


def _scan_out_of_fold(batches: Batches, lexicons: Broadcast) -> Batches:
    for cell, texts in _group_by_fold_and_label(batches):
        token_counts, segments = zip(*_scan(texts, lexicons.value[cell // 2]))
        scores = [[score for _, _, score in doc_segments] for doc_segments in segments]
        yield pa.record_batch(
            [[cell % 2 == 1] * len(token_counts), token_counts, scores],
            schema=_SCAN_SCHEMA,
        )


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, docs_per_class: int = 10_000
) -> ToxicityModel:
    """Train a model on documents joined by ``doc_id`` to a ``toxic`` label of 1 or 0.

    At most ``docs_per_class`` ids per class are sampled by hash, which bounds the model and
    broadcast sizes. Null ids and labels are ignored, texts are deduplicated, and conflicting labels
    resolve to 1. If either class is missing, the model gives all texts the same score.
    """
    sc = docs_df.sparkSession.sparkContext
    labels_df = (
        labels_df.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .where("toxic IN (0, 1)")
    )
    sampled_labels_df = sample_per_label(
        labels_df, "toxic", uniform("doc_id"), docs_per_class
    ).distinct()
    sample_df = materialize(
        docs_df.select("doc_id", null_to_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(
            (F.pmod(F.xxhash64("text"), _NUM_FOLDS) * 2 + F.max("toxic")).alias("cell")
        )
    )
    lexicons = _fit_lexicons(sample_df)
    scan = partial(_scan_out_of_fold, lexicons=sc.broadcast(lexicons[:-1]))
    scored_rows = sorted(
        sample_df.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA)).collect()
    )
    clean_scores = [
        score for row in scored_rows if not row.toxic for score in row.scores
    ] + [1.0]
    num_clean_tokens = sum(row.tokens for row in scored_rows if not row.toxic) + 1
    null_model = ExtremeValueDistribution(
        len(clean_scores) / num_clean_tokens, len(clean_scores) / sum(clean_scores)
    )

    # Sampling changes the class balance, so reweight to match the original label distribution.
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    weights = np.array(
        [max(1, class_counts[row.toxic] / docs_per_class) for row in scored_rows]
    )
    evidence = np.array(
        [null_model.evidence(row.scores, row.tokens) for row in scored_rows]
    )
    coefficients = _fit_logistic_regression(
        evidence, np.array([row.toxic for row in scored_rows]), weights
    )
    return ToxicityModel(sc.broadcast(lexicons[-1]), null_model, *coefficients.tolist())


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has ``start`` and exclusive ``end`` token offsets and a ``p_value``. Scoring uses
    only the text, which is never truncated. Null and empty texts get no passages and the baseline
    score for zero evidence, and duplicate rows get identical results. The results replace input
    columns of the same name; other columns pass through. An empty input returns an empty DataFrame.
    """
    score_udf = F.arrow_udf(
        lambda texts: map_slices(model.judge, texts), from_arrow_type(_RESULT_TYPE)
    )
    return with_struct_fields(docs_df, score_udf(null_to_empty()))
