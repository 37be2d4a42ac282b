"""Test erasure of athlete data from a lake. The malformed payloads are synthetic."""

from medalake.domain import BIO, BIO_CHANGES, RESULT_TOPIC, RESULTS
from medalake.plans.erasure import erase_deleted_athletes
from medalake.plans.incremental import open_silver_results, merge_export
from medalake.plans.medallion import ATHLETES_SPEC, build_silver
from medalake.sources.lake import BRONZE, GOLD, SILVER, Lake
from tests.by_hand import BATCH_AVERAGES, BIO_ROWS, RESULT_ROWS
from tests.compare import assert_same_rows
from tests.datasets import make_dataframe, make_message


def test_target_lake_files_contain_no_erased_rows(spark, huge):
    source_lake = Lake.scratch(spark)
    target_lake = Lake.scratch(spark)
    changes = [
        (5, "delete"),
        (5, "insert"),
        (1, "delete"),
        (None, "delete"),
        (2, "Delete"),
    ]
    payloads = [
        '{"athlete_id":5',
        r'"{\"Athlete_ID\": \"5\"}"',
        '{"athlete_id":55}',
        None,
    ]
    tables = {
        BIO: BIO_ROWS,
        RESULTS: RESULT_ROWS,
        BIO_CHANGES: [
            {"athlete_id": athlete_id, "change_type": change_type}
            for athlete_id, change_type in changes
        ],
        RESULT_TOPIC: [make_message(*entry) for entry in enumerate(payloads)],
    }
    for name, rows in tables.items():
        source_lake.replace(BRONZE, name, make_dataframe(spark, name, rows))
    build_silver(source_lake)
    merge_export(
        open_silver_results(source_lake),
        make_dataframe(spark, RESULTS, [RESULT_ROWS[3] | {"pos": "1"}]),
    )

    assert_same_rows(
        erase_deleted_athletes(source_lake, target_lake),
        [("bronze_bio", 5, 1, 6), ("silver_bio", 5, 1, 5), ("changes", 5, 2, 3)]
        + [
            ("bronze_results", 5, 2, 7),
            ("silver_results", 5, 1, 7),
            ("archive", 5, 2, 2),
        ],
    )
    assert (
        spark.read.parquet(target_lake.path(SILVER, RESULTS))
        .filter("athlete_id = 5")
        .isEmpty()
    )
    gold_df = target_lake.read(GOLD, ATHLETES_SPEC.gold)
    expected_judo_row = ("judo", "gold", "male", "usa", 550 / 3, 80.0)
    assert_same_rows(
        gold_df.drop("timestamp"), [expected_judo_row, *BATCH_AVERAGES[1:]]
    )
    assert erase_deleted_athletes(target_lake, Lake.scratch(spark)).isEmpty()
