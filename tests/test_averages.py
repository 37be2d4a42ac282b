from dataclasses import replace
from math import inf, nan

import pytest

from medalake.operators.averages import AveragesSpec, with_timestamp
from tests.compare import assert_same_rows
from tests.datasets import at

pytestmark = pytest.mark.usefixtures("any_size")

AVERAGES = AveragesSpec("buyer", "id", ("region", "kind"), ("price", "age"))


@pytest.fixture
def tables(spark):
    def make_tables(fact_rows, dim_rows):
        return (
            spark.createDataFrame(
                fact_rows, "buyer int, region string, price double, times int"
            ),
            spark.createDataFrame(
                dim_rows, "id bigint, region string, kind string, age string"
            ),
        )

    return make_tables


def test_duplicate_join_keys_fan_out_and_fact_columns_take_precedence(tables):
    fact_rows = [(1, "north", 10.0, 1), (1, "north", None, 1), (2, "north", 40.0, 1)]
    dim_rows = [
        (1, "south", None, "20"),
        (1, "south", None, "n/a"),
        (2, "east", None, "50"),
    ]
    unmatched_fact_rows = [(None, "north", 9.0, 1)]
    unmatched_dim_rows = [(None, "west", None, "9")]
    totals_df = AVERAGES.totals(
        *tables(fact_rows + unmatched_fact_rows, dim_rows + unmatched_dim_rows)
    )
    assert_same_rows(AVERAGES.report(totals_df), [("north", None, 5, 20.0, 30.0)])


def test_nan_and_infinity_propagate_unless_finite_only(tables):
    fact_rows = [(1, "north", nan, 1), (2, "north", 4.0, 1)]
    input_dfs = tables(fact_rows, [(1, None, "a", "30"), (2, None, "a", "inf")])
    assert_same_rows(AVERAGES.summarize(*input_dfs), [("north", "a", nan, inf)])
    finite_spec = replace(AVERAGES, finite_only=True)
    assert_same_rows(finite_spec.summarize(*input_dfs), [("north", "a", 4.0, 30.0)])


def test_negative_weights_retract_rows(tables):
    weighted_spec = replace(AVERAGES, times="times")
    fact_rows = [(1, "north", 10.0, 3), (1, "north", 10.0, -2), (1, "north", 20.0, 1)]
    totals_df = weighted_spec.totals(*tables(fact_rows, [(1, None, "a", "n/a")]))
    assert_same_rows(weighted_spec.report(totals_df), [("north", "a", 2, 15.0, None)])


def test_timestamp_is_truncated_to_milliseconds(spark):
    assert_same_rows(
        with_timestamp(spark.range(1), at(microseconds=1999)), [(0, at(milliseconds=1))]
    )


def test_supports_column_names_with_dots(spark):
    fact_df = spark.createDataFrame(
        [(1, "a", 2.0), (1, "a", 4.0)], ["f.id", "the.kind", "net.eur"]
    )
    dim_df = spark.createDataFrame([(1, "180")], ["d.id", "h.cm"])
    averages_df = AveragesSpec(
        "f.id", "d.id", ("the.kind",), ("net.eur", "h.cm")
    ).summarize(fact_df, dim_df)
    assert averages_df.first().asDict() == {
        "the.kind": "a",
        "avg_net.eur": 3,
        "avg_h.cm": 180,
    }
