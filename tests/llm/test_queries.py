"""Validate the queries on the sample dataset against SQL, brute force and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from medalake.llm import queries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_pii import REFERENCE_RULES, reference_spans


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.exact_copies, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_empty_pages_table_produces_no_archive_records(spark, sample_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{sample_dir}/pages.parquet")[:0], tmp_path / "pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, texts):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(body.split()) for doc_id, body in texts.items()
    }
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_flags_only_documents_with_benchmark_passages(spark, sample_dir, texts):
    def extract_ngrams(body):
        tokens = re.findall(r"[^\W_]+", body.lower())
        return {tuple(tokens[i : i + 11]) for i in range(len(tokens) - 10)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column(sample_dir, "benchmark", "text").values())
    )
    expected = [
        (doc_id, bool(extract_ngrams(body) & benchmark_ngrams))
        for doc_id, body in texts.items()
    ]
    result = queries.benchmark_contamination(spark, sample_dir)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


def test_personal_data_matches_reference_patterns(spark, sample_dir, texts):
    def build_expected_row(doc_id, body):
        spans = reference_spans(body)
        serialized = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        type_counts = Counter(s[0] for s in spans)
        counts = (type_counts[pii_type] for pii_type in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result = queries.personal_data(spark, sample_dir)
    assert_same_rows(
        result, [build_expected_row(*document) for document in texts.items()]
    )


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        return "\n\n".join(" ".join(words) for words in blocks if words)

    articles = {
        page_id: extract_article(markup)
        for page_id, markup in column(sample_dir, "pages", "html").items()
    }
    result = queries.main_text(spark, sample_dir).drop("url")
    assert_same_rows(
        result, [(page_id, body, len(body)) for page_id, body in articles.items()]
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = brute_force_clusters([body.split() for body in texts.values()])
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) >= 0.97 * len(rows)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    labels = column(sample_dir, "labels", "toxic")
    rows = queries.toxic_documents(spark, sample_dir).where("held_out").collect()
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )
