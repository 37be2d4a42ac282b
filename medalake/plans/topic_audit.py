"""Topic audits for offset gaps, schema drift, latency and redundant snapshots."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import (
    GROUP_COLUMNS,
    RESULT_TOPIC,
    SUMMARY_TOPIC,
    select_result_payload_fields,
)
from medalake.functions.aggregates import sum_if
from medalake.functions.parsing import evaluate_once
from medalake.functions.payloads import json_type, parse_type_tagged_fields, unwrap
from medalake.functions.times import millis_between, parse_instant, utc_date
from medalake.operators.latest import latest_by
from medalake.operators.messages import decode
from medalake.operators.ordered import collapse_runs, running_sum, find_sequence_gaps
from medalake.operators.ranks import quantile, rank_values
from medalake.plans.common import published_averages, union_with_label
from medalake.sources.dataset import Dataset
from medalake.sources.lake import GOLD, Lake
from medalake.sources.topics import POSITION
from medalake.workspace import materialize

COMPACT_HISTORY = "summary_periods"


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    gaps_df = find_sequence_gaps(
        messages.select(*POSITION, "broker_ts"), ["partition_no"], "msg_offset"
    )
    first_missing = F.col("before.msg_offset") + 1
    last_missing = F.col("after.msg_offset") - 1
    return gaps_df.select(
        "partition_no",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing"),
        F.col("before.broker_ts").alias("before_ts"),
        F.col("after.broker_ts").alias("after_ts"),
    )


def field_census(messages: DataFrame) -> DataFrame:
    """Count messages per top-level payload field and JSON type, with first and last seen times."""
    payload = parse_type_tagged_fields(unwrap(F.col("msg_value").cast("string")))
    return (
        messages.select("broker_ts", evaluate_once(payload).alias("payload"))
        .withColumn("tagged_name", F.explode(F.array_distinct(F.map_keys("payload"))))
        .groupBy(
            F.substr("tagged_name", F.lit(2)).alias("field_name"),
            json_type(F.col("payload")[F.col("tagged_name")]).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def compute_daily_latency(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the latency from event time to broker time per arrival date."""
    latencies_df = decode(
        messages, select_result_payload_fields("timestamp"), keep_broken=True
    ).select(
        utc_date("broker_ts").alias("arrival_date"),
        millis_between(parse_instant("timestamp"), "broker_ts").alias("delay"),
    )
    return (
        rank_values(latencies_df, ["arrival_date"], "delay")
        .groupBy("arrival_date")
        .agg(
            F.sum("copies").alias("messages"),
            F.max("group_size").alias("timed"),
            sum_if(F.col("delay") < 0, "copies").alias("ahead"),
            quantile("delay", Fraction(1, 2)).alias("p50_ms"),
            quantile("delay", Fraction(99, 100)).alias("p99_ms"),
            F.max("delay").alias("max_ms"),
        )
    )


def compact_snapshots(messages: DataFrame) -> DataFrame:
    """Collapse each group's consecutive snapshots with equal averages into one row per period."""
    snapshots_df = latest_by(
        published_averages(messages), [*GROUP_COLUMNS, "computed_at"], POSITION
    )
    average_columns = ["avg_height", "avg_weight"]
    periods_df = collapse_runs(
        materialize(snapshots_df), GROUP_COLUMNS, "computed_at", average_columns
    )
    return periods_df.withColumnRenamed("run_length", "snapshots")


def count_snapshot_groups(messages: DataFrame) -> DataFrame:
    """Count each published snapshot's groups, new groups and previously seen groups it omits."""
    message_counts_df = materialize(
        published_averages(messages).groupBy("computed_at", *GROUP_COLUMNS).count()
    )
    sizes_df = message_counts_df.groupBy("computed_at").agg(
        F.sum("count").alias("messages"), F.count("*").alias("groups")
    )
    new_groups_df = (
        message_counts_df.groupBy(*GROUP_COLUMNS)
        .agg(F.min("computed_at").alias("computed_at"))
        .groupBy("computed_at")
        .agg(F.count("*").alias("new_groups"))
    )
    snapshots_df = materialize(
        sizes_df.join(new_groups_df, "computed_at", "left").fillna({"new_groups": 0})
    )
    cumulative_df = running_sum(
        snapshots_df, [], "computed_at", "new_groups", "known_groups"
    )
    missing_groups = (F.col("known_groups") - F.col("groups")).alias("missing_groups")
    return cumulative_df.select(*snapshots_df.columns, missing_groups)


def _report_on_both_topics(
    dataset: Dataset, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    topics = (RESULT_TOPIC, SUMMARY_TOPIC)
    return union_with_label(
        "topic", {name: report_fn(dataset.messages(name)) for name in topics}
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's missing offsets, which consumers silently skip."""
    return _report_on_both_topics(Dataset(spark, data_dir), offset_gaps)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's payload fields, types and when they appeared, to detect schema drift."""
    return _report_on_both_topics(Dataset(spark, data_dir), field_census)


def topic_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency of result messages to help choose a watermark delay."""
    return compute_daily_latency(Dataset(spark, data_dir).messages(RESULT_TOPIC))


def summary_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of published averages, compacting unchanged snapshots."""
    periods_df = compact_snapshots(Dataset(spark, data_dir).messages(SUMMARY_TOPIC))
    return Lake.scratch(spark).replace(GOLD, COMPACT_HISTORY, periods_df)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots omit previously published groups and cannot be read in isolation."""
    return count_snapshot_groups(Dataset(spark, data_dir).messages(SUMMARY_TOPIC))
