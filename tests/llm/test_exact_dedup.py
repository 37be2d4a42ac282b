import hashlib

import pytest
from pyspark.sql import functions as F

from medalake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
    text_digest,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, passed_through, with_clashing_columns

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    *[
        (5, "a b"),
        (3, "a \t\x0b\r\nb"),
        (None, "a\nb"),
        (6, " a b"),
        (7, "A b"),
        (8, "a b"),
    ],
    *[(10, None), (9, ""), (11, "same"), (11, "same"), (None, "alone")],
    *[(12, LONG_TEXT + "x"), (13, LONG_TEXT + "y"), (14, LONG_TEXT + " x")],
]


def test_edge_case_rows(spark, any_size):
    result = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        result.drop("text_sha256"),
        [
            (5, 3, 3, False),
            (3, 3, 3, True),
            (None, 3, 3, False),
            (10, 9, 2, False),
            (9, 9, 2, True),
        ]
        + [(11, 11, 2, True), (11, 11, 2, False), (12, 12, 2, True), (14, 12, 2, False)]
        + [(doc_id, doc_id, 1, True) for doc_id in (6, 7, 8, 13, None)],
    )
    assert (
        result.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_deduplication_preserves_all_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and all(
        map(passed_through, deduped.collect())
    )
    assert_same_rows(
        deduped.select("doc_id"), [(i,) for i in (3, 6, 7, 8, 9, 11, None, 12, 13)]
    )


@pytest.mark.parametrize(
    "filter_bytes, most_suspects", [(2**20, 10_400), (4096, 12_000)]
)
def test_unique_rows_pass_the_filter_without_a_shuffle(
    spark, filter_bytes, most_suspects
):
    body = F.when(F.col("id") < 10_000, F.greatest(F.col("id") % 5000, F.lit(4900)))
    docs = spark.range(30_000).select(
        F.coalesce(body, "id").cast("string").alias("text"), "id"
    )
    digests = docs.select("id", text_digest().alias("text_sha256"))
    unique, candidates = build_duplicate_filter(digests, filter_bytes).split(digests)
    assert unique.filter("id < 10000").count() == 0
    assert 10_000 <= candidates.count() == 30_000 - unique.count() < most_suspects
    assert "hashpartitioning" not in get_physical_plan(
        unique
    ) and "Python" not in get_physical_plan(unique)
    assert (
        drop_exact_duplicates(
            docs.withColumnRenamed("id", "doc_id"), filter_bytes
        ).count()
        == 20_100
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
