"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from medalake import catalog
from medalake.domain import RESULT_TOPIC
from medalake.operators.cleaning import normalize_and_deduplicate
from medalake.plans.common import BODY_MEASURE_AVERAGES, published_averages
from medalake.plans.gold_views import compute_subtotals
from medalake.sources.dataset import Dataset
from tests.compare import get_physical_plan

QUERIES = catalog.discover_queries()

# These queries materialize no intermediate results, so the final plan covers all their work.
SINGLE_PLAN_QUERIES = [
    "approx_distinct_athletes",
    "approx_measure_quantiles",
    "athlete_careers",
    "batch_stream_reconciliation",
    "column_profile",
    "conflicting_athlete_ids",
    "enrich_results",
    "gold_per_athlete",
    "heavy_join_keys",
    "join_loss_report",
    "landing_database_diff",
    "medal_table",
    "payload_field_census",
    "physique_trend",
    "topic_delay_report",
    "topic_offset_gaps",
    "unpublished_results",
]


def _extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def _extract_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_memory_bottlenecks(
    spark, huge, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|Cartesian|Broadcast|SinglePartition|collect_(list|set)", plan
    )


@pytest.mark.parametrize("name", ["valid_athlete_bio", "repair_measures"])
def test_row_level_transformations_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in _extract_operators(
        get_physical_plan(QUERIES[name](spark, awkward_dir))
    )


def test_numeric_filter_pushes_null_checks_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["valid_athlete_bio"](spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(height), IsNotNull(weight)]" in plan


def test_deduplication_partially_aggregates_before_single_shuffle(spark, awkward_dir):
    operators = _extract_operators(
        get_physical_plan(
            normalize_and_deduplicate(Dataset(spark, awkward_dir).results)
        )
    )
    assert operators[:-1] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_small_bio_table_is_broadcast_and_only_aggregates_are_shuffled(
    spark, sample_dir
):
    data = Dataset(spark, sample_dir)
    plan = get_physical_plan(BODY_MEASURE_AVERAGES.summarize(data.results, data.bio))
    assert "BroadcastHashJoin" in plan
    assert _extract_operators(plan).count("Exchange") == 2
    assert _extract_scanned_columns(plan) == [
        ["athlete_id", "sport", "medal", "country_noc"],
        ["athlete_id", "sex", "height", "weight"],
    ]


def test_join_with_large_bio_table_preaggregates_both_sides(spark, huge, sample_dir):
    data = Dataset(spark, sample_dir)
    operators = _extract_operators(
        get_physical_plan(BODY_MEASURE_AVERAGES.summarize(data.results, data.bio))
    )
    assert operators[: operators.index("SortMergeJoin")].count("HashAggregate") == 4


def test_cube_partially_aggregates_athlete_rows_before_shuffle(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    operators = _extract_operators(
        get_physical_plan(compute_subtotals(data.results, data.bio))
    )
    after_join = operators[operators.index("BroadcastHashJoin") :]
    assert after_join.index("HashAggregate") < after_join.index("Exchange")


def _count_cube_expand_tasks(spark, num_athletes):
    """Return the number of tasks expanding rows into grouping sets, or 0 if AQE may coalesce them."""
    ids_df = spark.range(num_athletes).toDF("athlete_id")
    results_df = ids_df.selectExpr(
        "*", "'judo' AS sport", "'gold' AS medal", "'ukr' AS country_noc"
    )
    bio_df = ids_df.selectExpr(
        "*", "'female' AS sex", "'165' AS height", "'55' AS weight"
    )
    plan_before_expand = get_physical_plan(
        compute_subtotals(results_df, bio_df)
    ).partition(") Generate")[0]
    num_partitions, shuffle_origin = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)", plan_before_expand
    )[-1]
    return int(num_partitions) if shuffle_origin == "REPARTITION_BY_NUM" else 0


def test_cube_task_count_scales_with_athlete_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    assert (
        _count_cube_expand_tasks(spark, 10**8)
        >= 10 * _count_cube_expand_tasks(spark, 10**7)
        > 0
    )


def test_cube_keeps_repartition_when_join_has_same_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    num_tasks = _count_cube_expand_tasks(spark, 10**7)
    assert num_tasks > 0
    configure({"spark.sql.shuffle.partitions": str(num_tasks)})
    assert _count_cube_expand_tasks(spark, 10**7) >= num_tasks


def test_cube_task_count_is_capped_at_grouping_sets_times_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "5"})
    assert _count_cube_expand_tasks(spark, 10**15) == 16 * 5


def test_payload_is_parsed_once_despite_filters_on_its_fields(spark, awkward_dir):
    averages_df = published_averages(Dataset(spark, awkward_dir).messages(RESULT_TOPIC))
    assert (
        get_physical_plan(averages_df.filter("sport = 'Judo'")).count(
            "from_json(ArrayType(StructType"
        )
        == 1
    )


def test_offset_gap_query_prunes_payload_columns(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["topic_offset_gaps"](spark, awkward_dir))
    assert (
        _extract_scanned_columns(plan)
        == [["partition_no", "msg_offset", "broker_ts"]] * 2
    )
