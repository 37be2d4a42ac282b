import pytest

from medalake.domain import BIO, MEASURE_COLUMNS
from medalake.operators.cleaning import normalize_and_deduplicate, filter_numeric
from tests.compare import assert_same_rows
from tests.datasets import make_dataframe


def test_deduplicates_normalized_rows_and_keeps_null_and_empty_distinct(spark):
    rows = [(1, " A"), (1, "a "), (1, None), (1, None), (1, " "), (2, "a")]
    deduplicated_df = normalize_and_deduplicate(
        spark.createDataFrame(rows, "id int, `a label.x` string")
    )
    assert deduplicated_df.columns == ["id", "a label.x"]
    assert_same_rows(deduplicated_df, [(1, "a"), (1, None), (1, ""), (2, "a")])


def test_normalize_and_deduplicate_is_idempotent(spark, awkward):
    silver_df = normalize_and_deduplicate(make_dataframe(spark, BIO, awkward[BIO]))
    assert_same_rows(normalize_and_deduplicate(silver_df), silver_df)


def test_filter_numeric_requires_all_columns_numeric_and_preserves_strings(spark):
    valid_rows = [(" 180 ", "NaN"), ("-1", "0")]
    invalid_rows = [("180", "70-75"), ("180 cm", "70"), (None, "70"), ("180", "")]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "height string, weight string"
    )
    assert_same_rows(filter_numeric(df, MEASURE_COLUMNS), valid_rows)
