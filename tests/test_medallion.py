"""Tests for the batch pipeline from the landing zone to the gold layer."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medalake.domain import BIO, BIO_FIELDS, RESULT_FIELDS, RESULTS
from medalake.plans.landing_checks import QUARANTINE
from medalake.plans.medallion import ATHLETES_SPEC, build_lake, layer_preview
from medalake.sources.lake import BRONZE, GOLD, SILVER, Lake
from tests.by_hand import BATCH_AVERAGES, BIO_ROWS, RESULT_ROWS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.datasets import write_csv


@pytest.fixture
def landing(tmp_path):
    """Create a landing zone with one athlete bio file and a directory of two result files."""
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / f"{BIO}.csv", BIO_FIELDS, BIO_ROWS)
    write_csv(landing_dir / RESULTS / "first.csv", RESULT_FIELDS, RESULT_ROWS[:4])
    write_csv(landing_dir / RESULTS / "second.csv", RESULT_FIELDS, RESULT_ROWS[4:])
    return landing_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_build_lake_is_idempotent_across_all_layers(landing, lake):
    for _ in range(2):
        gold_df = build_lake(str(landing), lake)
        assert_same_rows(gold_df.drop("timestamp"), BATCH_AVERAGES)
    assert_same_rows(lake.read(GOLD, "avg_stats"), gold_df)
    assert [lake.read(BRONZE, name).count() for name in (BIO, RESULTS)] == [7, 9]
    assert [lake.read(SILVER, name).count() for name in (BIO, RESULTS)] == [6, 8]


def test_inferred_schema_produces_same_gold_table(landing, lake):
    gold_df = build_lake(str(landing), lake, replace(ATHLETES_SPEC, csv_fields={}))
    assert_same_rows(gold_df.drop("timestamp"), BATCH_AVERAGES)
    dtypes = dict(lake.read(BRONZE, BIO).dtypes)
    assert (dtypes["height"], dtypes["weight"]) == ("bigint", "string")


def test_quarantined_lines_are_excluded_from_gold(landing, lake):
    invalid_year_row = RESULT_ROWS[3] | {
        "edition_year": "1996?",
        "sport": "Never loaded",
    }
    write_csv(landing / RESULTS / "third.csv", RESULT_FIELDS, [invalid_year_row])
    gold_df = build_lake(str(landing), lake, replace(ATHLETES_SPEC, quarantine=True))
    assert_same_rows(gold_df.drop("timestamp"), BATCH_AVERAGES)
    assert_same_rows(
        lake.read(QUARANTINE, RESULTS).select(
            F.substring_index("file_name", "/", -1), "reason"
        ),
        [("second.csv", "missing_id"), ("third.csv", "bad_type")],
    )


def test_missing_input_blocks_downstream_layers_until_it_arrives(tmp_path, lake):
    write_csv(tmp_path / f"{RESULTS}.csv", RESULT_FIELDS, RESULT_ROWS)
    with pytest.raises(AnalysisException, match=BIO):
        build_lake(str(tmp_path), lake)
    assert [layer.name for layer in (tmp_path / "lake").iterdir()] == [BRONZE]

    write_csv(tmp_path / f"{BIO}.csv", BIO_FIELDS, BIO_ROWS)
    assert_same_rows(build_lake(str(tmp_path), lake).drop("timestamp"), BATCH_AVERAGES)


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "*"])
def test_table_name_validation_prevents_path_traversal(spark, lake, name):
    with pytest.raises(ValueError, match="cannot name"):
        lake.replace(GOLD, name, spark.range(1))


def test_preview_returns_twenty_rows_from_source_table(spark, awkward, awkward_dir):
    preview_counts = Counter(collect_sorted_rows(layer_preview(spark, awkward_dir)))
    assert preview_counts.total() == 20
    assert preview_counts <= Counter(
        tuple(map(row.get, RESULT_FIELDS)) for row in awkward[RESULTS]
    )
