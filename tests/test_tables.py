"""Tests for tables written incrementally in batches."""

import re
from math import nan

import pytest
from pyspark.sql import functions as F

from medalake.sources import tables
from medalake.sources.lake import SILVER, Lake
from medalake.sources.tables import (
    AppendTable,
    DistinctTable,
    ReplaceTable,
    UpsertTable,
)
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, value int"
    ).coalesce(1)


def test_append_ignores_already_committed_batch(spark, tmp_path, rows):
    AppendTable(spark, tmp_path).append(rows(("a", 1)), 0)
    table = AppendTable(spark, tmp_path)
    table.append(rows(("a", 99)), 0)
    table.append(rows(("a", 1)), 1)
    assert_same_rows(table.read(), [("a", 1), ("a", 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 1, 0), ("a", 1, 1)])


def test_uncommitted_batch_is_hidden_and_overwritten_on_retry(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path)
    table.append(rows(("a", 1)), 0)
    rows(("half", 0)).write.parquet(str(tmp_path / "batch_no=1"))
    assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(tables.read_table(spark, str(tmp_path)), [("a", 1)])
    table.append(rows(("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_skipping_batch_or_reading_unwritten_table_raises(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path)
    with pytest.raises(ValueError, match="lacks batch 0"):
        table.append(rows(("a", 1)), 1)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_writes_reject_mismatched_table_type_or_schema(spark, tmp_path, rows):
    lake = Lake(spark, str(tmp_path))
    lake.replace(SILVER, "plain", rows(("a", 1)))
    AppendTable(spark, lake.path(SILVER, "batches")).append(rows(("b", 2)), 0)
    with pytest.raises(FileExistsError):
        lake.replace(SILVER, "batches", rows())
    with pytest.raises(FileExistsError):
        AppendTable(spark, lake.path(SILVER, "plain")).append(rows(), 0)
    with pytest.raises(ValueError, match="other columns"):
        AppendTable(spark, lake.path(SILVER, "batches")).append(spark.range(1), 1)
    assert_same_rows(lake.read(SILVER, "plain"), [("a", 1)])
    assert_same_rows(lake.read(SILVER, "batches"), [("b", 2)])


def test_deduplicates_null_and_nan_across_batches(spark, any_size, tmp_path):
    table = DistinctTable(spark, tmp_path / "it's here")
    for batch_no, values in enumerate(
        [[None, nan, 0.0, 0.0], [None, nan, -0.0, 1.5, 1.5]]
    ):
        batch_df = spark.createDataFrame([(value,) for value in values], "`a.b` double")
        table.append(batch_df, batch_no)
    assert_same_rows(table.all_batches(), [(None, 0), (nan, 0), (0.0, 0), (1.5, 1)])


def test_deduplication_shuffles_only_incoming_batch(
    spark, huge, configure, tmp_path, rows
):
    DistinctTable(spark, tmp_path).append(rows(("a", 1), ("b", 1)), 0)
    configure({"spark.sql.shuffle.partitions": "7"})
    with DistinctTable(spark, tmp_path).unseen(
        rows(("a", 1), ("a", None), (None, 1))
    ) as new_df:
        plan = get_physical_plan(new_df)
        assert_same_rows(new_df.select("key", "value"), [("a", None), (None, 1)])
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<_digest:binary>"]
    assert "Bucketed: true" in plan and "hashpartitioning(_stored" not in plan


def test_small_upserts_are_compacted_without_rewriting_unchanged_rows(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["id"])
    for i in range(66):
        id_range = (i * 10_000, i * 10_000 + 10_000) if i < 2 else (i, i + 1)
        table.upsert(
            spark.range(*id_range, numPartitions=1).withColumn("by", F.lit(i)), i
        )
    compacted_df = spark.read.parquet(*map(str, tmp_path.glob("_merged/*/*")))
    assert compacted_df.filter("by < 2").isEmpty()
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) < 10
    assert table.read().agg(F.count("*"), F.count_if(F.expr("by > 1"))).first() == (
        20_000,
        64,
    )


def test_upserts_replace_and_delete_keys_across_compactions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AT", 3)
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 0), (None, 2)],
        [("c", 3)],
        [("b", 0), ("a", 4)],
        [],
        [("c", None)],
    ]
    for batch_no, batch in enumerate(batches):
        UpsertTable(spark, tmp_path, ["key"]).upsert(
            rows(*batch), batch_no, F.col("value") == 0
        )
    table = UpsertTable(spark, tmp_path, ["key"])
    assert_same_rows(table.read(), [("a", 4), ("c", None), (None, 2)])
    assert_same_rows(table.read(as_of=2), [("b", 1), ("c", 3), (None, 2)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_ordered_upsert_ignores_stale_rows(spark, tmp_path, rows):
    table = UpsertTable(spark, tmp_path, ["key"], order_by=["value"])
    table.upsert(rows(("a", 5), ("a", 3), ("b", 1)), 0)
    table.upsert(rows(("a", 4), ("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 5), ("b", 2)])


def test_replace_overwrites_all_rows_for_matching_keys_only(
    spark, any_size, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AT", 3)
    table = ReplaceTable(spark, tmp_path, ["key"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)))
    table.replace(rows(("a", 3), ("c", 1), (None, 2)))
    table.replace(rows(("c", 9)))
    table.replace(rows(("c", 2), ("c", 2)))
    assert all("_merged" in path for path in table.replacements().inputFiles())
    assert_same_rows(
        table.read(),
        [("a", 3), ("b", 1), ("b", 1), ("c", 2), ("c", 2), (None, 1), (None, 2)],
    )
