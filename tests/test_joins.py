"""Join operators must match Spark's built-in joins while spreading hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from medalake.operators import joins
from medalake.operators.joins import enrich, prefilter_by_keys, skew_join
from tests.compare import assert_same_rows, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third are exact duplicates with key 7, and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 500 END")
    return spark.range(NUM_ROWS, numPartitions=24).select(
        key.alias("key"), (key * 2).alias("load")
    )


@pytest.fixture
def lookup(spark):
    keys = [None, *range(400)]
    return spark.createDataFrame(
        [(key, f"for {key}") for key in keys], "key int, note string"
    )


@pytest.fixture
def busiest_share(configure):
    """Return a function computing the fraction of rows in the largest of 16 shuffle partitions."""
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )

    def get_max_partition_fraction(df):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    return get_max_partition_fraction


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(huge, skewed, lookup, how):
    assert_same_rows(
        skew_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_null_safe_join_matches_null_keys(any_size, skewed, lookup):
    joined_df = skew_join(skewed, lookup, ["key"], null_safe=True)
    assert joined_df.filter("note = 'for None'").count() == NUM_ROWS // 6


def test_salting_spreads_hot_key_across_partitions(huge, skewed, lookup, busiest_share):
    assert busiest_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert busiest_share(skew_join(skewed, lookup, ["key"], "left")) < 1 / 6


def test_uniform_keys_are_not_salted(spark, huge, lookup):
    assert "_lane" not in get_physical_plan(
        skew_join(spark.range(NUM_ROWS).toDF("key"), lookup, ["key"])
    )


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(skew_join(skewed, spark.range(9).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "_lane" not in plan


def test_enrich_mitigates_dimension_side_skew(huge, skewed, lookup, busiest_share):
    enriched_df = enrich(lookup, skewed, "key", prefix="other_")
    assert_same_rows(enriched_df, lookup.join(skewed, "key"))
    assert busiest_share(enriched_df) < 1 / 5


def test_enrich_prefixes_only_conflicting_columns(any_size, spark):
    facts_df = spark.createDataFrame([("a", 1), ("a", 1)], "country string, id int")
    dimension_df = spark.createDataFrame(
        [(1, "b", "f")] * 2, "id int, country string, sex string"
    )
    enriched_df = enrich(facts_df, dimension_df, "id", prefix="bio_")
    assert enriched_df.columns == ["country", "id", "bio_country", "sex"]
    assert_same_rows(enriched_df, [("a", 1, "b", "f")] * 4)


def test_prefilter_keeps_matching_rows_across_integer_types(spark, huge, skewed):
    batch_df = spark.createDataFrame([(None,), (8,), (8,), (999,)], "key int")
    assert_same_rows(
        prefilter_by_keys(skewed, batch_df, ["key"]),
        skewed.filter("key IS NULL OR key = 8"),
    )


def test_prefilter_is_skipped_above_broadcast_threshold(
    huge, skewed, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", lookup.count())
    assert prefilter_by_keys(skewed, lookup, ["key"]) is not skewed
    monkeypatch.setattr(joins, "BROADCAST_KEYS", lookup.count() - 1)
    assert prefilter_by_keys(skewed, lookup, ["key"]) is skewed
