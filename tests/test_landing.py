"""Tests for reading landing zone CSV data. All lines are synthetic, some deliberately malformed."""

import csv
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from medalake.domain import RESULT_FIELDS, RESULT_LINES
from medalake.plans.landing_checks import load_with_quarantine
from medalake.plans.medallion import csv_infer_scan
from medalake.sources import landing
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, Lake
from tests.compare import assert_same_rows
from tests.datasets import make_dataframe

FIELDS = {"athlete_id": "bigint", "name": "string", "year": "int"}
DIALECT = {"escapechar": "\\", "doublequote": False}


def _write_landing_files(landing_dir, **files):
    for name, lines in files.items():
        (landing_dir / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(landing_dir)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    header = "athlete_id,name,year"
    extra_fields = ",x" * 30_000
    lines = [
        header,
        r'1,"Ek, \"Bo\" ",1996?',
        "",
        "2",
        f'3,"",2000{extra_fields}',
        header,
        ",,",
    ]
    assert_same_rows(
        landing.read_csv(spark, _write_landing_files(tmp_path, a=lines), FIELDS),
        [(1, 'Ek, "Bo" ', None), (2, None, None), (3, None, 2000), (None, None, None)],
    )


def test_schema_inference_picks_first_type_compatible_with_all_files(spark, tmp_path):
    header = "whole,mixed,huge,flag,day,spoilt,clash,no.values"
    path = _write_landing_files(
        tmp_path,
        a=[header, "1,180,1,TRUE,1972-03-14,1996,true,"],
        b=[header, f"-2,170.5,{10**20},false,,1996?,1,"],
    )
    df = landing.read_csv(spark, path)
    expected_types = [
        "bigint",
        "double",
        "double",
        "boolean",
        "date",
        "string",
        "string",
        "string",
    ]
    assert df.dtypes == list(zip(header.split(","), expected_types))
    assert_same_rows(
        df,
        [
            (1, 180.0, 1.0, True, date(1972, 3, 14), "1996", "true", None),
            (-2, 170.5, 1e20, False, None, "1996?", "1", None),
        ],
    )


def test_load_with_inferred_schema_preserves_all_fields(spark, awkward, awkward_dir):
    header = ",".join(RESULT_FIELDS)
    lines = [row["line_text"] for row in awkward[RESULT_LINES]]
    records = csv.reader(
        (line for line in lines if line.strip() not in ("", header)), **DIALECT
    )
    padded = (
        [*record, *[""] * len(RESULT_FIELDS)][: len(RESULT_FIELDS)]
        for record in records
    )
    bronze_df = csv_infer_scan(spark, awkward_dir)
    parsers = [
        {"bigint": int, "double": float, "string": str}[dtype]
        for _, dtype in bronze_df.dtypes
    ]
    assert_same_rows(
        bronze_df,
        [
            [parse(text) if text else None for parse, text in zip(parsers, row)]
            for row in padded
        ],
    )


def test_reader_options_allow_other_dialects(spark, tmp_path):
    path = _write_landing_files(
        tmp_path, a=["athlete_id;name;year", '1;"two', '""lines""";2000']
    )
    df = landing.read_csv(spark, path, FIELDS, sep=";", escape='"', multiLine=True)
    assert_same_rows(df, [(1, 'two\n"lines"', 2000)])


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.read_csv(spark, str(tmp_path), FIELDS)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing.read_csv(spark, str(tmp_path / "absent"), FIELDS)


def test_column_order_mismatch_raises(spark, tmp_path):
    path = _write_landing_files(tmp_path, a=["year,name,athlete_id", "2000,Bo,1"])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        landing.read_csv(spark, path, FIELDS).collect()


def test_parsed_lines_match_rows_read_from_files(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    csv_df = landing.read_csv(spark, data.landed_files(RESULT_LINES), RESULT_FIELDS)
    assert_same_rows(csv_df, data.exported_rows(RESULT_LINES))


@pytest.mark.parametrize("by_date", [False, True])
def test_skips_only_exact_headers_and_splits_only_on_line_feeds(
    spark, tmp_path, by_date
):
    lines = ["athlete_id,name,year", "athlete_id,name,year,x", '"athlete_id",name,year']
    lines += ["1,a\rb,2000", '2,"c\r",2000', "#3,\x00d"]
    partition = {"landed_on": date(2026, 5, 4)}
    lines_df = make_dataframe(
        spark, RESULT_LINES, [partition | {"line_text": line} for line in lines]
    )
    landing.restore_files(lines_df, FIELDS, str(tmp_path), by_date)
    expected = [(None, "name", None)] * 2 + [(1, "a\rb", 2000), (2, "c\r", 2000)]
    expected.append((None, "\x00d", None))
    assert_same_rows(landing.parse_lines(lines_df, FIELDS), expected)
    assert_same_rows(landing.read_csv(spark, str(tmp_path), FIELDS), expected)


def test_read_csv_accepts_crlf_and_quoted_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbf"athlete_id","Name",year\r\n1,Bo,2000\r\n'
    )
    assert_same_rows(landing.read_csv(spark, str(tmp_path), FIELDS), [(1, "Bo", 2000)])


def test_every_record_is_loaded_or_quarantined_idempotently(spark, tmp_path):
    reason_by_line = {
        '4,"open,2000': "bad_quoting",
        '4,a"b,x,y': "bad_quoting",
        "x,Bo": "too_few_fields",
        "4,Bo,2000,": "too_many_fields",
        "4," * 30_000: "too_many_fields",
        ",Bo,1996?": "bad_type",
        '"",Bo,2000': "missing_id",
    }
    lines = ["athlete_id,name,year", " ", r'1,"a,\"b\"",2000', "2,,", *reason_by_line]
    lines_df = make_dataframe(
        spark, RESULT_LINES, [{"line_text": line} for line in lines]
    )
    lake = Lake(spark, str(tmp_path))
    for _ in range(2):
        quarantine_df = load_with_quarantine(lake, "people", lines_df, FIELDS)
    assert_same_rows(
        quarantine_df.select("line_text", "reason"), list(reason_by_line.items())
    )
    assert_same_rows(lake.read(BRONZE, "people"), [(1, 'a,"b"', 2000), (2, None, None)])
