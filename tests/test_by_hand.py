"""Test reports on small synthetic datasets against manually calculated results."""

import json
from datetime import date

import pytest

from medalake import catalog
from medalake.domain import (
    BIO,
    RESULT_FIELDS,
    RESULT_LINES,
    RESULT_TOPIC,
    RESULTS,
    SUMMARY_TOPIC,
)
from tests.by_hand import BIO_ROWS, RESULT_ROWS
from tests.compare import assert_same_rows
from tests.datasets import at, make_message, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables: catalog.discover_queries()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def test_athlete_strength_rating(run):
    results = [{"result_id": 1, "athlete_id": 7, "medal": " GOLD"}]
    results += [{"result_id": 1, "athlete_id": 8, "medal": "Silver"}] * 2
    # Each iteration, the loser receives only half the winner's rating: r = 0.15 + 0.85 * (2 - r) / 2.
    fixed_point = 1 / 1.425
    loser_rating = fixed_point + (1 - fixed_point) * 0.425**10
    ratings_df = run("athlete_strength_rating", {RESULTS: results})
    assert_same_rows(ratings_df, [(7, 1, 2 - loser_rating), (8, 0, loser_rating)])


def test_dead_letter_redrive(run):
    payloads = [
        {"athlete_id": 5, "sport": "never lost"},
        {"athlete_id": "5", "sport": "quoted id"},
        {"Athlete_ID": 3, "sport": "other spelling"},
        {"athlete_id": 5, "sport": 'with a "'},
        {"athlete_id": "2", "sport": "no usable weight"},
        '{"athlete_id": 5, "sport": "cut of',
    ]
    messages = [make_message(*entry) for entry in enumerate(payloads)]
    recovered_df = run("dead_letter_redrive", {BIO: BIO_ROWS, RESULT_TOPIC: messages})
    assert_same_rows(
        recovered_df.select("msg_offset", "athlete_id", "sport", "height"),
        [
            (1, 5, "quoted id", 170.0),
            (2, 3, "other spelling", 165.0),
            (3, 5, 'with a "', 170.0),
        ],
    )


def test_athlete_master_records(run):
    versions = [
        ("Male", "1,80 m", "900"),
        (" MALE", "180", None),
        ("Female", "170", "61"),
    ]
    bio_rows = [
        {"athlete_id": 4, "sex": s, "height": h, "weight": w} for s, h, w in versions
    ]
    bio_rows += [{"athlete_id": 5, "sex": sex} for sex in ("Male", "Female", "")] + [
        {"sex": "Male"}
    ]
    master_df = run("athlete_master_records", {BIO: bio_rows})
    assert_same_rows(
        master_df.select("athlete_id", "sex", "height_cm", "weight_kg", "versions"),
        [(4, "male", 180.0, 61.0, 2), (5, "female", None, None, 3)],
    )


def test_country_mismatches(run):
    repeated_mismatches = [
        RESULT_ROWS[5],
        RESULT_ROWS[5] | {"result_id": 20, "country_noc": "pol "},
    ]
    blank_country_row = RESULT_ROWS[0] | {"country_noc": " "}
    tables = {
        BIO: BIO_ROWS,
        RESULTS: [*RESULT_ROWS, *repeated_mismatches, blank_country_row],
    }
    assert_same_rows(run("country_mismatches", tables), [("pol", "ukr", 1, 2)])


def test_unpublished_results(run):
    published_rows = [
        *RESULT_ROWS[1:4],
        RESULT_ROWS[1],
        RESULT_ROWS[0] | {"sport": "JUDO"},
    ]
    messages = [make_message(*entry) for entry in enumerate(published_rows)]
    unpublished_df = run(
        "unpublished_results", {RESULTS: RESULT_ROWS[:5], RESULT_TOPIC: messages}
    )
    counts_df = unpublished_df.select("result_id", "table_rows", "messages")
    assert_same_rows(counts_df, [(10, 1, 0), (13, 2, 1)])


def test_snapshot_completeness(run):
    messages = [
        make_message(0, {"sport": sport, "timestamp": f"2026-05-04T0{hour}:00:00.000Z"})
        for hour, sports in {1: "ab", 2: "aac", 3: "abc"}.items()
        for sport in sports
    ]
    assert_same_rows(
        run("snapshot_completeness", {SUMMARY_TOPIC: messages}),
        [
            (at(hours=1), 2, 2, 2, 0),
            (at(hours=2), 3, 2, 1, 1),
            (at(hours=3), 3, 3, 0, 0),
        ],
    )


def test_gold_repaired(run):
    measures = {1: ("1800", "80"), 2: ("170 cm", "70-74"), 3: ("160", "61")}
    bio_rows = [
        {"athlete_id": athlete_id, "height": h, "weight": w}
        for athlete_id, (h, w) in measures.items()
    ]
    gold_df = run(
        "gold_repaired",
        {
            BIO: bio_rows,
            RESULTS: [{"athlete_id": athlete_id} for athlete_id in measures],
        },
    )
    avg_columns = [
        "avg_height",
        "avg_repaired_height",
        "avg_weight",
        "avg_repaired_weight",
    ]
    assert_same_rows(
        gold_df.select("pairs", *avg_columns), [(3, 980.0, 165.0, 70.5, 71.0)]
    )


def test_delivery_manifest(run):
    header = ",".join(RESULT_FIELDS)
    landed_on = date(2026, 5, 4)
    file_lines = [("a", header), ("a", "1,1"), ("a", "1,1"), ("a", "")]
    file_lines += [
        ("b", header),
        ("b", "1,1"),
        ("b", "1,2"),
        ("b", "1,3"),
        ("c", header),
    ]
    rows = [
        {
            "line_id": line_id,
            "file_name": file_name,
            "landed_on": landed_on,
            "line_text": text,
        }
        for line_id, (file_name, text) in enumerate(file_lines)
    ]
    assert_same_rows(
        run("delivery_manifest", {RESULT_LINES: rows}).drop("table_name", "landed_on"),
        [("a", 4, 2, 1), ("b", 4, 3, 2), ("c", 1, 0, 0)],
    )


def test_topic_archive_to_silver(run):
    base_payload = {"result_id": 1, "sport": "Judo"}
    payloads = [
        base_payload,
        json.dumps(json.dumps(base_payload | {"sport": " JUDO"})),
        "{",
        None,
    ]
    messages = [
        make_message(*entry)
        for entry in enumerate([*payloads, base_payload | {"result_id": "2"}])
    ]
    silver_df = run("topic_archive_to_silver", {RESULT_TOPIC: messages})
    assert_same_rows(
        silver_df.select("result_id", "sport"), [(1, "judo"), (None, "judo")]
    )


def test_payload_field_census(run):
    messages = [
        make_message(0, '{"a":1,"o":{"k":1,"k":2},"z":"s"}'),
        make_message(1, '{"a":"1","a":"2"}'),
    ]
    field_counts_df = run("payload_field_census", {RESULT_TOPIC: messages})
    assert_same_rows(
        field_counts_df.select("field_name", "json_type", "messages"),
        [
            ("a", "number", 1),
            ("a", "string", 1),
            ("o", "object", 1),
            ("z", "string", 1),
        ],
    )
