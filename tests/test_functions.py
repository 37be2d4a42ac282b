"""Test column expressions against input/output pairs. The malformed strings are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from medalake.functions import aggregates, measures, parsing, payloads, text
from tests.compare import assert_same_rows


@pytest.fixture
def assert_maps(spark):
    """Return a function that checks a column expression against ``{input: expected}`` cases."""

    def check(expression, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"input {input_type}"
        )
        assert_same_rows(
            input_df.select("input", expression(F.col("input"))), list(cases.items())
        )

    return check


def test_normalized_lowercases_and_trims_only_spaces(assert_maps):
    cases = {
        " A b ": "a b",
        "  ": "",
        "\tA\n": "\ta\n",
        "\xa0A": "\xa0a",
        "ÉÜß-Ю": "éüß-ю",
    }
    assert_maps(text.normalized, cases | {None: None})


def test_utf8_text_replaces_invalid_bytes(assert_maps):
    assert_maps(text.utf8_text, {"é".encode(): "é", b"a\xff": "a�", b"": ""}, "binary")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_double_parsing_is_independent_of_ansi_mode(assert_maps, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    finite = {"70": 70.0, " \t70.\n": 70.0, "+.5": 0.5, "-1": -1.0, "1.8E2": 180.0}
    non_finite = {"nan": nan, "NaN": nan, "-INF": -inf, " Infinity": inf, "1e999": inf}
    rejected = dict.fromkeys(
        ["70-75", "70,5", "70d", "0x1p3", "1_0", "\xa070", ".", "", None]
    )
    assert_maps(parsing.to_double, finite | non_finite | rejected)
    assert_maps(parsing.to_finite_double, finite | dict.fromkeys(non_finite) | rejected)


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        ("int", {"+7": 7, "-07": -7}, ["1996?", "5.0", " 5", "3000000000"]),
        ("bigint", {"3000000000": 3_000_000_000}, ["9" * 19]),
        ("boolean", {"TRUE": True, "False": False}, ["yes", "t", "1"]),
        (
            "date",
            {"1972-03-14": date(1972, 3, 14)},
            ["1972", "1972-3-14", "1972-02-30"],
        ),
    ],
)
def test_parse_as_type_returns_null_for_invalid_input(
    assert_maps, data_type, accepted, rejected
):
    assert_maps(
        lambda col: parsing.parse_as_type(col, data_type),
        accepted | dict.fromkeys(rejected),
    )


def test_heights_are_normalized_to_cm(assert_maps):
    accepted = dict.fromkeys(
        ["180", " 180 CM", "180cm", "1,80 m", "1.80", "1.8 cm"], 180.0
    )
    rejected = dict.fromkeys(["180  cm", "5'11", "0", "-1", "NaN", "n/a", "", None])
    assert_maps(measures.height_cm, accepted | rejected | {"5'11\"": 180.34, "3": 3.0})


def test_weights_are_normalized_to_kg(assert_maps):
    accepted = {
        "70 kg": 70.0,
        "70,5": 70.5,
        "70-75": 72.5,
        "70, 74": 72.0,
        "70,5-71,5": 71.0,
    }
    rejected = dict.fromkeys(["70-75 kg", "70 - 75", "0 kg", "Infinity", "", None])
    assert_maps(measures.weight_kg, accepted | rejected)


def test_plausible_range_bounds_are_inclusive(assert_maps):
    cases = {119.9: None, 120.0: 120.0, 230.0: 230.0, 230.1: None, nan: None}
    assert_maps(lambda col: measures.plausible("height", col), cases, "double")


def test_strip_removes_backslashes_and_one_quote_at_each_end(assert_maps):
    cases = {
        r'"{\"a\":1}"': '{"a":1}',
        r'{"a":"x\ty"}': '{"a":"xty"}',
        '""a""': '"a"',
        'a"': "a",
    }
    assert_maps(payloads.strip, cases | {'"a"\n': 'a"\n', '"': "", None: None})


def test_unwrap_decodes_double_encoded_json_and_preserves_plain_json(assert_maps):
    plain_json = r'{"a":"x\ty"}'
    assert_maps(
        payloads.unwrap,
        {r'"{\"a\":\"x\\ty\"}"': plain_json, plain_json: plain_json, '"cut off': None},
    )


def test_parse_json_requires_single_well_formed_object(assert_maps):
    invalid_payloads = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '[{"a":1}]',
        '{"a":1',
    ]
    invalid_payloads += ['{"a":1},null] junk', '{"a":1},{}]', '{"a":1}]']
    assert_maps(
        lambda col: payloads.parse_json(col, "struct<a int>")["a"],
        dict.fromkeys(invalid_payloads)
        | {' {"a" : 1, "b": [2]} ': 1, '{"a":"1"}': None, '{"A":1}': None},
    )


def test_json_type_is_unaffected_by_nested_sibling_fields(assert_maps):
    expected_types = {
        "1e3": "number",
        '"1"': "string",
        r'"\"{"': "string",
        '""': "string",
        "null": "null",
    }
    expected_types |= {"false": "boolean", '[{"k":1,"k":2}]': "array", "{}": "object"}
    assert_maps(
        lambda col: payloads.json_type(payloads.parse_type_tagged_fields(col)["sa"]),
        {
            f'{{"o":{{"k":1,"k":2}},"a": {value}}}': type_name
            for value, type_name in expected_types.items()
        },
    )


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("b", 2), ("a", 2), ("A", 1)], "value string, n int"
    )
    assert counts_df.agg(aggregates.weighted_mode("value", "n")).first()[0] == "a"
