from collections import Counter

import pytest
from pyspark.sql import functions as F

from medalake.llm.mixing import (
    mix_sources,
    prose_quality,
    explode_epochs,
    round_robin_weights,
)
from medalake.llm.queries import build_standard_mix
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    passed_through,
    prose,
    text,
    with_clashing_columns,
)


def make_corpus(spark, sizes_by_source):
    """Create a corpus from a mapping of source to document word counts."""
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(i, text(prose(i, size)), source) for i, (source, size) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark, any_size):
    sizes_by_source = {"B": [10] * 10, "a": [7] * 100, "é": [5] * 120, None: [10] * 160}
    rows = build_standard_mix(make_corpus(spark, sizes_by_source)).collect()
    # Of 4500 words, B is capped at 200, pushing é over its 1200 cap. The other 3100 are split 1:3.
    targets = {"B": 200, "a": 775, "é": 1200, None: 2325}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, sizes in sizes_by_source.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sum(sizes)}
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(sizes) / 2
        )
        assert {row.copies for row in source_rows} == (
            {2} if source in ("B", "é") else {1, 2}
        )


def test_large_source_meets_budget_with_quality_weighted_sampling(spark):
    docs = make_corpus(spark, {"web": [2] * 20_000})
    quality = F.when(F.col("doc_id") % 2 == 0, 4).otherwise(1)
    mixed = mix_sources(docs, F.lit(1), share=0.05, quality=quality)
    sampled_counts = Counter(
        row.doc_id % 2 for row in mixed.filter("copies > 0").collect()
    )
    assert (
        sampled_counts.total() == 1000 and 3 < sampled_counts[0] / sampled_counts[1] < 5
    )
    assert "Python" not in get_physical_plan(mixed).replace(
        "applySchemaToPythonRDD", ""
    )


def test_sampling_is_deterministic_and_depends_on_seed(spark):
    docs = make_corpus(spark, {"a": range(40), "b": range(60)})

    def get_copy_counts(df, seed):
        mixed = mix_sources(df, round_robin_weights([1]), 0.5, seed=seed)
        return dict(mixed.select("doc_id", "copies").collect())

    assert (
        get_copy_counts(docs, 0)
        == get_copy_counts(docs.repartition(5), 0)
        != get_copy_counts(docs, 1)
    )


def test_edge_case_rows(spark):
    rows = [(1, None, "blank"), (2, " ", "blank"), (None, "a\tb", "x")]
    rows += [(3, "c", "x"), (3, "c", "x"), (4, "word " * 300_000, "unwanted")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = F.when(F.col("source") != "unwanted", 1)
    mixed = mix_sources(with_clashing_columns(docs), weight, quality=F.lit(None))
    assert_same_rows(
        mixed.select("doc_id", "size", "target", "taken"),
        [(1, 0, 0.0, 0), (2, 0, 0.0, 0), (None, 2, 8.0, 4), (4, 300_000, 0.0, 0)]
        + [(3, 1, 8.0, 2)] * 2,
    )
    assert passed_through(mixed.first(), "size copies")
    assert sorted(row.epoch for row in explode_epochs(mixed).collect()) == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_symbols_lower_the_default_quality(spark):
    docs = documents(spark, ["Plain words, no more.", "menu | log", None])
    assert [row[0] for row in docs.select(prose_quality()).collect()] == [1, 0.25, 1]


def test_empty_input(spark):
    assert build_standard_mix(make_corpus(spark, {})).collect() == []
