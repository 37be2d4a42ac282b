"""Test JDBC reads and writes against the embedded database."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from medalake.plans.sizing import compute_balanced_ranges
from medalake.sources.database import (
    SCRATCH_URL_SETTING,
    KeyRanges,
    embedded_database,
    scratch_database,
)
from tests.compare import assert_same_rows

IDS = [None, -5, 0, 1, 2, 2, 3, 4, 5, 999_999, 1_000_000, 5_000_000_000]
NOTES = [None, "", " É\n\\", "long " * 9000]
ROWS = [(key, note) for key in IDS for note in NOTES]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "id bigint, note string")


@pytest.fixture(scope="module")
def database(spark, table):
    with embedded_database(spark) as database:
        database.append(table, "notes")
        yield database


@pytest.mark.parametrize("bounds", [(1, 1_000_000), (2, 4), (7, 7), None])
def test_partition_bounds_do_not_filter_rows(database, bounds):
    assert_same_rows(database.read("notes", KeyRanges("id", bounds)), ROWS)


def test_reads_one_partition_per_key_range(database):
    assert (
        database.read("notes", KeyRanges("id", (1, 1_000_000))).rdd.getNumPartitions()
        == 10
    )


def test_balanced_ranges_distribute_skewed_keys_evenly(database, table):
    upper_bounds = [
        row.upper_id for row in compute_balanced_ranges(table, "id", count=4).collect()
    ]
    balanced_df = database.read_between("notes", "id", upper_bounds)
    for df in balanced_df, database.read("notes", KeyRanges("id", count=4)):
        assert_same_rows(df, ROWS)
        partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] <= len(ROWS) / 3


def test_configured_scratch_database_isolates_tables_per_run(
    spark, database, configure
):
    configure({SCRATCH_URL_SETTING: database.url})
    for _ in range(2):
        with scratch_database(spark) as scratch_db:
            scratch_db.append(spark.range(3), "notes")
            assert scratch_db.read("notes", KeyRanges("id")).count() == 3
