import random
from collections import Counter

import pytest

from medalake.llm import substrings
from medalake.llm.substrings import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    passed_through,
    prose,
    text,
    with_clashing_columns,
)


def brute_force_substring_dedup(rows, window):
    texts = [
        [word.decode() for word in (body or "").encode().split()] for _, body in rows
    ]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, texts, ngrams_by_doc):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_brute_force(spark, rows, window=35, **options):
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    result = remove_repeated_substrings(documents(spark, rows), window, **options)
    expected = list(brute_force_substring_dedup(rows, window))
    assert_same_rows(
        result.select("doc_id", "n_words", "n_removed", "kept_text"), expected
    )


@pytest.mark.parametrize(
    "window, vocabulary, group_leaves",
    [(35, 5000, 50_000), (35, 2, 8), (9, 3, 40), (3, 30, 4)],
)
def test_random_shared_passages_match_brute_force(
    spark, window, vocabulary, group_leaves
):
    rng = random.Random(window)
    source = prose("source", 1500, vocabulary)

    def make_segment():
        start = rng.randrange(len(source))
        filler = prose(rng.random(), rng.randrange(40), vocabulary)
        return filler + source[start : start + rng.randrange(70)]

    texts = [
        text(*(make_segment() for _ in range(rng.randrange(5)))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window, group_leaves=group_leaves)


def test_repeat_requires_full_window_and_is_reported_as_one_span(spark):
    long_passage = prose("long", 36)
    short_passage = prose("short", 34)
    docs = documents(
        spark,
        [
            text(["a"], long_passage, ["b"], short_passage),
            text(short_passage, ["c"], long_passage),
        ],
    )
    rows = remove_repeated_substrings(docs, passes=1).orderBy("doc_id").collect()
    assert [row.removed_spans for row in rows] == [[(1, 37)], [(35, 71)]]
    assert rows[0].kept_text == text(["a", "b"], short_passage)


def test_edge_case_rows(spark):
    passage = prose("passage", 50)
    duplicate_text = text(prose("twice", 40))
    rows = [
        *[None, "", " \t\n", "few words", "few words"],
        "\n" + "\t \x0b".join(passage) + "\r",
        text(["é ß"], passage, ["😀"]),
        text(passage).upper(),
        text(["again"] * 35),
        text(["over"] * 36),
        text(prose("long", 250_000), passage, prose("long", 100)),
        *[
            (100, duplicate_text),
            (100, duplicate_text),
            (100, text(prose("same id", 40))),
        ],
        *[(None, text(passage, ["end"])), (None, text(prose("no id", 60)))],
    ]
    assert_matches_brute_force(spark, rows)


def test_frequent_passages_and_duplicates_do_not_skew_subtrees(spark):
    line = prose("line", 20)
    passage = prose("passage", 60)
    duplicate_text = text(prose("copy", 90))
    texts = [text(prose(i, 30), line, prose(-i, 30), passage) for i in range(1, 150)]
    texts += [duplicate_text] * 150
    assert_matches_brute_force(spark, texts, group_leaves=16)

    keyed_docs = documents(spark, texts).selectExpr(
        "doc_id id_hash", "doc_id text_hash", "text"
    )
    partitioner = substrings._build_partitioner(
        keyed_docs, 35, 16, sum(map(len, texts))
    )
    leaves = partitioner.leaves(keyed_docs.toArrow().to_batches(), turn=0, passes=1)
    subtree_sizes = Counter(
        prefix for batch in leaves for prefix in batch["prefix"].to_pylist()
    )
    assert max(subtree_sizes.values()) <= 16


def test_other_columns_pass_through(spark):
    row = remove_repeated_substrings(
        with_clashing_columns(documents(spark, ["a b"]))
    ).first()
    assert row.n_words == 2 and passed_through(row, "n_words")


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
