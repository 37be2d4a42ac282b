import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from medalake.llm.language import (
    code_lengths,
    identify_languages,
    filter_by_language_confidence,
    text_code_lengths,
    train_language_model,
)
from medalake.llm.rows import sample_per_label, uniform
from tests.llm.corpora import documents, passed_through, with_clashing_columns

# Synthetic training sentences.
TRAINING_TEXTS = {
    "en": [
        "the weather is nice and the children are playing",
        "she thinks that this is the way",
    ],
    "de": [
        "das Wetter ist schön und die Kinder spielen",
        "sie denkt, daß dies der Weg ist",
        "ja",
    ],
}


def make_labelled_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, body, lang) for lang, texts in TRAINING_TEXTS.items() for body in texts
    ]
    return train_language_model(
        make_labelled_docs(
            spark, [*rows, (1, None, "fr"), (2, "", "fr"), (3, "x", None)]
        )
    )


def reference_ppmc_bits(training_texts, body, order=3):
    """Compute the code length in bits using PPMC with exclusion, one byte at a time."""

    def iter_contexts(sentence):
        data = b"\xff" * order + sentence.encode()
        for i in range(order, len(data)):
            yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]

    counts_by_context, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair for sentence in training_texts for pair in iter_contexts(sentence)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in iter_contexts(body):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppmc(model):
    texts = ["the way is nice", "", "a", "schöne Grüße, 世界", "ja", "xq\x00z the"]
    expected = [
        [reference_ppmc_bits(TRAINING_TEXTS[lang], body) for lang in ("de", "en")]
        for body in texts
    ]
    assert model.languages == ["de", "en"]
    assert text_code_lengths(pa.array(texts), model.trees.value) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"the", b"qhe", b"qqq", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-code_lengths(model.trees.value[1], ngrams)).sum() == pytest.approx(
        1
    )


def test_edge_case_rows(spark, model):
    long_text = "the children think " * 60_000 + "die Kinder spielen " * 150_000
    texts = [
        None,
        "",
        "12 34 !?",
        "this is the weather",
        "this is the weather",
        long_text,
        "世界",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows[:6]] == ["und"] * 3 + ["en", "en", "de"]
    assert [round(row.score) for row in rows[:6]] == [0, 0, 0, 1, 1, 1]
    assert rows[6].lang_pred in TRAINING_TEXTS and passed_through(rows[0], "score")
    filtered_rows = filter_by_language_confidence(docs, model).collect()
    assert [row.doc_id for row in filtered_rows] == [3, 4, 5] and passed_through(
        filtered_rows[0]
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_docs(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    row = identify_languages(documents(spark, ["some"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_docs(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )


def test_training_sample_is_bounded_and_keeps_rare_labels(spark, any_size):
    df = spark.range(20_000).withColumn("rare", F.col("id") < 3)
    sample = sample_per_label(df, "rare", uniform("id"), 100)
    assert dict(sample.groupBy("rare").count().collect()) == {True: 3, False: 100}
