import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from medalake.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    tokenize,
    train_toxicity_model,
)
from tests.llm.corpora import (
    documents,
    passed_through,
    prose,
    text,
    with_clashing_columns,
)

# Made-up insults.
INSULTS = ["grumblefish", "snarkwit", "blorthead"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [prose(i, 80, 400) for i in range(400)]
    for words in texts[:60]:
        words[20:40:8] = rng.choices(INSULTS, k=3)
    label_rows = [(i, int(i < 60)) for i in range(401)] + [
        (0, 0),
        (None, 1),
        (70, None),
        (999, 1),
    ]
    docs = documents(spark, [*map(text, texts), None])
    return train_toxicity_model(
        with_clashing_columns(docs), with_clashing_columns(labels(spark, label_rows))
    )


def brute_force_segments(scores, start, stop):
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on each side."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left, right = (
        brute_force_segments(scores, *bounds) for bounds in ((start, a), (b, stop))
    )
    return [*left, (a, b, sum(scores[a:b])), *right]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    expected = brute_force_segments(scores, 0, len(scores))
    assert find_maximal_segments(np.array(scores, float)) == expected


def test_tokens_ignore_case_and_punctuation():
    tokens = tokenize(pa.array(["You,FOOL!! | é1", "", "..."]))
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == ["you", "fool", "é1"]
    assert tokens.counts.tolist() == [3, 0, 0]


def test_finds_all_toxic_passages_in_long_text_without_length_bias(spark, model):
    filler = prose("filler", 100_000, 400)
    docs = documents(
        spark, [text(filler, INSULTS * 2, filler, INSULTS * 2), text(filler, filler)]
    )
    toxic, clean = score_toxicity(docs, model).collect()
    assert [passage[:2] for passage in toxic.passages] == [
        (100_000, 100_006),
        (200_006, 200_012),
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_edge_case_rows(spark, model):
    unseen_forms = "SNARKWITS!! w1 blortheaded, grumblefishy"
    docs = documents(
        spark, [None, "", "w1 w2", (None, unseen_forms), (None, unseen_forms)]
    )
    rows = score_toxicity(with_clashing_columns(docs), model).collect()
    assert 0 < rows[0].score == rows[1].score == rows[2].score < 0.1
    assert 0.9 < rows[3].score == rows[4].score <= 1 and passed_through(
        rows[0], "score"
    )


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, marks):
    docs = documents(spark, ["some words", text(INSULTS)])
    first, second = score_toxicity(
        docs, train_toxicity_model(docs, labels(spark, marks))
    ).collect()
    assert first.score == second.score <= 0.5


def test_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
