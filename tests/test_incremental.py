"""Incremental jobs must match a full rebuild, even after reruns or interruptions."""

import re
from datetime import date
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from medalake import sql
from medalake.domain import (
    BIO,
    BIO_CHANGES,
    BIO_FIELDS,
    RESULT_FIELDS,
    RESULT_LINES,
    RESULTS,
)
from medalake.operators.cleaning import normalize_and_deduplicate
from medalake.plans import incremental
from medalake.plans.common import build_silver_bio
from medalake.plans.incremental import (
    IncrementalLake,
    open_silver_results,
    open_gold_totals,
    merge_export,
    sync_gold,
)
from medalake.plans.medallion import build_gold, build_lake
from medalake.plans.register import AthleteDimension, bio_upsert
from medalake.sources.dataset import Dataset
from medalake.sources.lake import Lake
from medalake.sources.landing import read_csv
from medalake.sources.tables import read_table
from tests.by_hand import BATCH_AVERAGES, BIO_ROWS, RESULT_ROWS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tests.datasets import at, make_dataframe, write_csv, write_table

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 5, day) for day in (4, 5, 6))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def _write_delivery(landing_dir, day, table, rows, file_name="export.csv"):
    fields = BIO_FIELDS if table == BIO else RESULT_FIELDS
    write_csv(landing_dir / table / f"landed_on={day}" / file_name, fields, rows)


def test_refresh_ingests_deliveries_once_and_resumes_after_failure(tmp_path, lake):
    _write_delivery(tmp_path, MONDAY, RESULTS, RESULT_ROWS[:4])
    assert IncrementalLake(lake).refresh(str(tmp_path)) == [MONDAY]

    _write_delivery(tmp_path, TUESDAY, BIO, BIO_ROWS)
    _write_delivery(tmp_path, TUESDAY, RESULTS, RESULT_ROWS[2:])
    with mock.patch.object(incremental, "add_to_totals", side_effect=OSError):
        with pytest.raises(OSError):
            IncrementalLake(lake).refresh(str(tmp_path))

    # Monday's file is never reprocessed, so overwriting it must not affect gold.
    _write_delivery(tmp_path, MONDAY, RESULTS, [RESULT_ROWS[0] | {"sport": "Unread"}])
    _write_delivery(tmp_path, WEDNESDAY, RESULTS, RESULT_ROWS)
    assert IncrementalLake(lake).refresh(str(tmp_path)) == [TUESDAY, WEDNESDAY]
    assert IncrementalLake(lake).refresh(str(tmp_path)) == []

    assert_same_rows(IncrementalLake(lake).averages().drop("pairs"), BATCH_AVERAGES)
    changes_df = IncrementalLake(lake).changed_groups().drop("pairs")
    assert_same_rows(changes_df, [(TUESDAY, *group) for group in BATCH_AVERAGES])


def test_invalid_delivery_does_not_block_earlier_deliveries(huge, tmp_path, lake):
    _write_delivery(tmp_path, MONDAY, BIO, BIO_ROWS[:3])
    _write_delivery(tmp_path, MONDAY, RESULTS, RESULT_ROWS[1:])
    _write_delivery(tmp_path, TUESDAY, BIO, BIO_ROWS[3:])
    write_csv(
        tmp_path / RESULTS / f"landed_on={TUESDAY}" / "export.csv",
        ["other", "header"],
        [],
    )
    with pytest.raises(Py4JJavaError, match="CSV header"):
        IncrementalLake(lake).refresh(str(tmp_path))
    assert_same_rows(
        IncrementalLake(lake).averages(),
        [("judo", "gold", "male", "usa", 2, 185.0, 80.0)],
    )

    _write_delivery(tmp_path, TUESDAY, RESULTS, RESULT_ROWS[:1])
    assert IncrementalLake(lake).refresh(str(tmp_path)) == [TUESDAY]
    assert_same_rows(IncrementalLake(lake).averages().drop("pairs"), BATCH_AVERAGES)


def test_partial_deliveries_for_one_day_match_single_delivery(tmp_path, lake):
    deliveries = [
        (RESULTS, RESULT_ROWS[:2]),
        (BIO, BIO_ROWS),
        (RESULTS, RESULT_ROWS[1:], "b [2].csv"),
    ]
    for delivery in deliveries:
        _write_delivery(tmp_path, MONDAY, *delivery)
        assert IncrementalLake(lake).refresh(str(tmp_path)) == [MONDAY]
    assert_same_rows(IncrementalLake(lake).averages().drop("pairs"), BATCH_AVERAGES)
    changes_df = IncrementalLake(lake).changed_groups().drop("pairs")
    assert_same_rows(changes_df, [(MONDAY, *group) for group in BATCH_AVERAGES])


def test_late_arriving_file_is_attributed_to_latest_day(tmp_path, lake):
    _write_delivery(tmp_path, MONDAY, RESULTS, RESULT_ROWS[:2])
    _write_delivery(tmp_path, TUESDAY, RESULTS, RESULT_ROWS[2:])
    IncrementalLake(lake).refresh(str(tmp_path))
    _write_delivery(tmp_path, MONDAY, BIO, BIO_ROWS)
    assert IncrementalLake(lake).refresh(str(tmp_path)) == [TUESDAY]
    assert_same_rows(IncrementalLake(lake).averages().drop("pairs"), BATCH_AVERAGES)


def test_delivery_is_parsed_once_and_delta_join_skips_old_row_pairs(
    spark, huge, tmp_path, lake
):
    for day in MONDAY, TUESDAY:
        _write_delivery(tmp_path, day, RESULTS, RESULT_ROWS)
        _write_delivery(tmp_path, day, BIO, BIO_ROWS)
    incremental_lake = IncrementalLake(lake)
    incremental_lake.refresh(str(tmp_path))
    delivery_df = read_csv(spark, str(tmp_path / RESULTS), RESULT_FIELDS)
    with incremental_lake.silver[RESULTS].unseen(delivery_df) as new_df:
        assert (
            get_physical_plan(new_df).count(") Scan csv")
            == get_physical_plan(new_df).count("from_csv")
            == 1
        )

    scans = re.findall(
        r"\) Scan parquet.*?ReadSchema",
        get_physical_plan(incremental_lake.gains_since(1)),
        re.DOTALL,
    )
    batch_ranges = [
        "new" if ">= 1)" in scan else "old" if "< 1)" in scan else "all"
        for scan in scans
    ]
    assert batch_ranges == ["new", "all", "old", "new"]


def test_out_of_order_delivery_is_rejected(tmp_path, lake):
    _write_delivery(tmp_path, TUESDAY, BIO, BIO_ROWS)
    IncrementalLake(lake).refresh(str(tmp_path))
    _write_delivery(tmp_path, MONDAY, RESULTS, RESULT_ROWS)
    with pytest.raises(ValueError, match="older"):
        IncrementalLake(lake).refresh(str(tmp_path))


def test_cdc_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    for predicate in ("change_id % 2 = 1", "change_id % 2 = 0", "true"):
        dimension = AthleteDimension.create(data.bio, str(tmp_path))
        dimension.merge(data.changes.filter(predicate))
    assert_matches_sql(dimension.read(), bio_upsert, awkward_dir)
    assert_same_rows(
        read_table(spark, str(tmp_path)).drop("changed_at"), dimension.read()
    )
    assert dimension.differences(dimension.version()).isEmpty()


def test_sync_gold_applies_multiple_merges_and_replay_writes_no_groups(
    spark, awkward_dir, lake
):
    data = Dataset(spark, awkward_dir)
    gold = open_gold_totals(lake)
    dimension = AthleteDimension.create(
        build_silver_bio(data.bio), lake.path("silver", BIO)
    )
    for predicate in ("change_id % 2 = 1", "change_id % 2 = 0", "true"):
        dimension.merge(data.changes.filter(predicate))
    sync_gold(gold, normalize_and_deduplicate(data.results), dimension)
    assert_matches_sql(gold.report(), incremental.gold_after_bio_changes, awkward_dir)
    assert gold.table.written_by(3).isEmpty()


@pytest.mark.parametrize("wrong", ["181", "1800000", "1e300", "1.7e308", "-0", "NaN"])
def test_correction_fully_retracts_old_value_and_writes_only_affected_group(
    spark, lake, wrong
):
    bio = [{"athlete_id": i, "height": wrong if i == 1 else "170"} for i in range(50)]
    results = [{"athlete_id": i, "sport": str(i // 2)} for i in [1, *range(50)]]
    correction = {
        "change_id": 1,
        "athlete_id": 1,
        "change_type": "update",
        "changed_at": at(),
    }
    dimension = AthleteDimension.create(
        make_dataframe(spark, BIO, bio), lake.path("silver", BIO)
    )
    dimension.merge(
        make_dataframe(spark, BIO_CHANGES, [correction | {"height": "185"}])
    )
    gold = open_gold_totals(lake)
    sync_gold(gold, make_dataframe(spark, RESULTS, results), dimension)
    assert_same_rows(
        gold.report().filter("avg_height <> 170").select("avg_height"), [(180.0,)]
    )
    written_df = spark.read.parquet(f"{gold.table.path}/batch_no=1")
    assert {row.sport for row in written_df.collect()} == {"0"}


def test_gold_reads_only_current_committed_rows_after_backfill(spark, tmp_path, lake):
    write_csv(tmp_path / f"{BIO}.csv", BIO_FIELDS, BIO_ROWS)
    write_csv(tmp_path / f"{RESULTS}.csv", RESULT_FIELDS, RESULT_ROWS)
    build_lake(str(tmp_path), lake)
    export_df = make_dataframe(spark, RESULTS, [RESULT_ROWS[3] | {"athlete_id": 2}])
    merge_export(open_silver_results(lake), export_df)
    uncommitted_path = (
        tmp_path / "lake" / "silver" / RESULTS / "_changes" / "2" / "part-0.parquet"
    )
    write_table(uncommitted_path, RESULTS, RESULT_ROWS)

    # The backfill replaced athlete 5 (170 cm) with athlete 2 (190 cm, no valid weight).
    expected_judo = ("judo", "gold", "male", "usa", 185.0, 80.0)
    assert_same_rows(
        build_gold(lake).drop("timestamp"), [expected_judo, *BATCH_AVERAGES[1:]]
    )
    assert_same_rows(build_lake(str(tmp_path), lake).drop("timestamp"), BATCH_AVERAGES)


def test_merge_export_is_idempotent(spark, awkward_dir, lake):
    data = Dataset(spark, awkward_dir)
    lake.replace("silver", RESULTS, normalize_and_deduplicate(data.results))
    for _ in range(2):
        merge_export(open_silver_results(lake), data.exported_rows(RESULT_LINES))
    expected = run_sql(sql.build_statement(incremental.results_backfill), awkward_dir)
    assert_same_rows(lake.read("silver", RESULTS), expected.drop_columns("origin"))
