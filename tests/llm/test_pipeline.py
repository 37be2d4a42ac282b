import pytest

import corpus_pipeline
from tests.llm.corpora import passed_through, prose, text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string"
ITEM = prose("item", 30)
STORY = prose("story", 200)
ROWS = [
    (1, text(STORY), "w", "a"),
    (1, text(STORY), "w", "a"),
    (2, text(STORY).replace(" ", "\n", 3), None, "a"),
    (3, text(STORY, ["w1"]), "w", "b"),
    (4, text(prose(4, 50), ITEM), "w", "b"),
    (5, None, "w", "b"),
    (6, "", "w", "b"),
    (7, "12 + 34", "w", "b"),
    (8, text(prose(8, 150_000)), "w", None),
    (None, text(prose(9, 100)), None, "b"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame([(1, text(ITEM))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir):
    docs = with_clashing_columns(spark.createDataFrame(ROWS, SCHEMA))
    expected_ids_by_stage = [[1, 1, 2, 3, 4, 8], [1, 3, 4, 8], [1, 4, 8], [1, 8]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        rows = docs.orderBy("doc_id").collect()
        assert [row.doc_id for row in rows] == [None, *expected_ids], name
        assert docs.dtypes == input_docs.dtypes and all(map(passed_through, rows))


def test_mix_upsamples_retained_documents(spark, data_dir):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    mix = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "epoch")
        .orderBy("doc_id", "epoch")
    )
    assert mix.collect() == [(None, 1), (None, 2), (1, 1), (1, 2), (8, 1)]


def test_empty_input_produces_empty_mix(spark, data_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
