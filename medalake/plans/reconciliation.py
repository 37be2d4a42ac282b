"""Reconciliation between sources, and between the batch and streaming jobs.

Comparisons use a union and group-by instead of an outer join. This needs only one shuffle,
matches null keys, and partially aggregates hot keys before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import (
    BIO_LINES,
    EDITABLE_COLUMNS,
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    RESULT_FIELDS,
    RESULT_TOPIC,
)
from medalake.functions.aggregates import sum_if
from medalake.functions.parsing import to_finite_double
from medalake.functions.text import blank_to_null, normalized, utf8_text
from medalake.operators.cleaning import (
    normalize_text,
    normalize_and_deduplicate,
    filter_non_empty,
    require_present,
)
from medalake.operators.messages import decode
from medalake.plans.common import (
    BODY_MEASURE_AVERAGES,
    count_valid_rows,
    build_silver_bio,
    union_with_label,
    filter_valid_athletes,
)
from medalake.sources.dataset import Dataset


def _is_side(side: str) -> Column:
    return F.col("side") == side


def count_join_losses(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Count matched, dropped and fanned-out results per sport when joining to valid bio rows."""
    result_counts_df = results.groupBy(
        normalized("sport").alias("sport"), "athlete_id"
    ).count()
    has_id = F.col("athlete_id").isNotNull()
    valid_rows = F.col("valid_rows")
    return (
        result_counts_df.join(count_valid_rows(bio), "athlete_id", "left")
        .groupBy("sport")
        .agg(
            F.sum("count").alias("results"),
            sum_if(~has_id, "count").alias("null_id"),
            sum_if(has_id & valid_rows.isNull(), "count").alias("unknown_id"),
            sum_if(valid_rows == 0, "count").alias("unusable"),
            sum_if(valid_rows > 0, "count").alias("matched"),
            sum_if(valid_rows > 1, F.col("count") * (valid_rows - 1)).alias(
                "extra_pairs"
            ),
        )
    )


def compare_job_rules(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compare each group's joined row count and averages under the batch and streaming rules.

    The batch job deduplicates, takes the country from the result and uses any valid measure.
    The streaming job keeps duplicates, takes the country from bio and requires both measures.
    """
    batch_df = BODY_MEASURE_AVERAGES.totals(
        normalize_and_deduplicate(results), build_silver_bio(bio)
    )
    stream_df = BODY_MEASURE_AVERAGES.totals(
        normalize_text(results.select("athlete_id", "sport", "medal")),
        normalize_text(filter_valid_athletes(bio), ["sex", "country_noc"]),
    )
    sides = {
        "batch": BODY_MEASURE_AVERAGES.report(batch_df),
        "stream": BODY_MEASURE_AVERAGES.report(stream_df),
    }
    pair_counts = (
        sum_if(_is_side(side), "pairs").alias(f"{side}_pairs") for side in sides
    )
    averages = (
        F.max(F.when(_is_side(side), F.col(f"avg_{name}"))).alias(f"{side}_avg_{name}")
        for name in MEASURE_COLUMNS
        for side in sides
    )
    return (
        union_with_label("side", sides)
        .groupBy(*GROUP_COLUMNS)
        .agg(*pair_counts, *averages)
    )


def compare_countries(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Count athletes and silver results for each mismatched pair of result and bio countries."""
    result_countries_df = (
        filter_non_empty(normalize_and_deduplicate(results), ["country_noc"])
        .groupBy("athlete_id", F.col("country_noc").alias("entered_for"))
        .count()
    )
    bio_countries_df = filter_non_empty(
        normalize_and_deduplicate(bio.select("athlete_id", "country_noc")),
        ["country_noc"],
    )
    return (
        result_countries_df.join(
            bio_countries_df.withColumnRenamed("country_noc", "registered_in"),
            "athlete_id",
        )
        .filter(F.col("entered_for") != F.col("registered_in"))
        .groupBy("entered_for", "registered_in")
        .agg(F.count("*").alias("athletes"), F.sum("count").alias("results"))
    )


def _normalize_for_comparison(bio: DataFrame) -> DataFrame:
    """Normalize bio rows to remove differences introduced by a CSV round trip."""
    expressions = {name: blank_to_null(normalized(name)) for name in EDITABLE_COLUMNS}
    expressions["height"] = to_finite_double(F.col("height").cast("string"))
    return (
        require_present(bio, ["athlete_id"])
        .select("athlete_id", *EDITABLE_COLUMNS)
        .withColumns(expressions)
    )


def compare_registers(landing_bio: DataFrame, database_bio: DataFrame) -> DataFrame:
    """Compare each athlete's sex, measures and country between the export and the database."""
    sides = {
        "landing": _normalize_for_comparison(landing_bio),
        "database": _normalize_for_comparison(database_bio),
    }
    status = (
        F.when(~F.some("database"), "only_landing")
        .when(~F.some("landing"), "only_database")
        .when(F.every(F.col("landing") & F.col("database")), "same")
        .otherwise("different")
    )
    version_counts = (F.count_if(side).alias(f"{side}_versions") for side in sides)
    return (
        union_with_label("side", sides)
        .groupBy("athlete_id", *EDITABLE_COLUMNS)
        .agg(*(F.some(_is_side(side)).alias(side) for side in sides))
        .groupBy("athlete_id")
        .agg(status.alias("status"), *version_counts)
    )


def compare_topic_with_table(results: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each contest's row count in the results table with the message count for its key."""
    sides = {
        "table": results.select(F.col("result_id").cast("string").alias("key")),
        "topic": messages.select(utf8_text("msg_key").alias("key")),
    }
    row_count = F.count_if(_is_side("table"))
    message_count = F.count_if(_is_side("topic"))
    status = (
        F.when(message_count == 0, "unpublished")
        .when(row_count == 0, "unexpected")
        .when(message_count < row_count, "short")
        .when(message_count > row_count, "surplus")
        .otherwise("equal")
    )
    return (
        union_with_label("side", sides)
        .groupBy("key")
        .agg(
            row_count.alias("table_rows"),
            message_count.alias("messages"),
            status.alias("status"),
        )
    )


def find_unpublished(results: DataFrame, messages: DataFrame) -> DataFrame:
    """Return distinct results that have more table rows than decodable topic messages."""
    sides = {
        "table": results,
        "topic": decode(messages, RESULT_FIELDS).select(*RESULT_FIELDS),
    }
    row_count = F.count_if(_is_side("table"))
    message_count = F.count_if(_is_side("topic"))
    return (
        union_with_label("side", sides)
        .groupBy(*RESULT_FIELDS)
        .agg(row_count.alias("table_rows"), message_count.alias("messages"))
        .filter(F.col("table_rows") > F.col("messages"))
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped results and fan-out per sport for the join to valid athletes.

    Each result has a null ID, an unknown ID, an athlete without usable measures, or a match.
    """
    dataset = Dataset(spark, data_dir)
    return count_join_losses(dataset.results, dataset.bio)


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare averages computed from the same input under the batch and streaming rules."""
    dataset = Dataset(spark, data_dir)
    return compare_job_rules(dataset.results, dataset.bio)


def country_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results that the batch and streaming jobs attribute to different countries."""
    dataset = Dataset(spark, data_dir)
    return compare_countries(dataset.results, dataset.bio)


def landing_database_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the CSV export matches the database table for each athlete."""
    dataset = Dataset(spark, data_dir)
    return compare_registers(dataset.exported_rows(BIO_LINES), dataset.bio)


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile table and topic counts per contest to detect missing or duplicate messages."""
    dataset = Dataset(spark, data_dir)
    return compare_topic_with_table(dataset.results, dataset.messages(RESULT_TOPIC))


def unpublished_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results missing from the topic so they can be backfilled without a full replay."""
    dataset = Dataset(spark, data_dir)
    return find_unpublished(dataset.results, dataset.messages(RESULT_TOPIC))
