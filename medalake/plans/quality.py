"""Data quality reports for the source tables and the effects of cleaning them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import (
    BIO,
    PLACEHOLDER_ATHLETE_ID,
    MEASURE_COLUMNS,
    MEDALS,
    RESULTS,
)
from medalake.functions.aggregates import weighted_mode, sum_if
from medalake.functions.measures import plausible
from medalake.functions.names import column
from medalake.functions.parsing import matches, to_double
from medalake.functions.text import blank_to_null, normalized
from medalake.operators.cleaning import (
    normalize_text,
    normalize_and_deduplicate,
    text_columns,
)
from medalake.operators.expectations import Expectation, evaluate
from medalake.plans.common import (
    unpivot_measures,
    build_silver_bio,
    union_with_label,
    with_parsed_measures,
)
from medalake.sources.dataset import Dataset

_MEASURE_CLASSES = ("missing", "unreadable", "implausible", "plausible")


def get_silver_expectations() -> dict[str, list[Expectation]]:
    """Return the expectations each silver table must meet for the gold layer to be reliable.

    The thresholds allow for the usual level of bad records in the sources.
    """
    country_code = Expectation("country_code", matches("country_noc", "[a-z]{3}"), 0.05)
    medal = F.coalesce("medal", F.lit(""))
    return {
        BIO: [
            Expectation("has_id", F.col("athlete_id").isNotNull(), 0.01),
            Expectation("known_sex", F.col("sex").isin("male", "female"), 0.05),
            country_code,
            Expectation("plausible_height", plausible("height").isNotNull(), 0.25),
            Expectation("plausible_weight", plausible("weight").isNotNull(), 0.25),
        ],
        RESULTS: [
            Expectation("has_contest", F.col("result_id").isNotNull(), 0.01),
            Expectation(
                "identified", F.col("athlete_id") != PLACEHOLDER_ATHLETE_ID, 0.25
            ),
            Expectation("has_sport", F.col("sport") != "", 0.02),
            Expectation("known_medal", medal.isin(*MEDALS, "none", ""), 0.02),
            country_code,
        ],
    }


def _sums_or_zero(*column_names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names]


def audit_refinement(bronze: DataFrame) -> DataFrame:
    """Return a single row reconciling a table's row counts between bronze and silver.

    The table is scanned once and aggregated in stages: by raw row, normalized row and athlete.
    """
    text_cols = text_columns(bronze)
    is_changed = ~F.array(*map(column, text_cols)).eqNullSafe(
        F.array(*map(normalized, text_cols))
    )
    distinct_rows_df = (
        bronze.groupBy(bronze.columns)
        .agg(F.count("*").alias("bronze_rows"))
        .withColumn("changed_rows", F.when(is_changed, F.col("bronze_rows")))
    )
    totals_df = (
        normalize_text(distinct_rows_df)
        .groupBy(bronze.columns)
        .agg(
            *_sums_or_zero("bronze_rows", "changed_rows"),
            F.count("*").alias("variants"),
        )
        .groupBy("athlete_id")
        .agg(
            *_sums_or_zero("bronze_rows", "changed_rows", "variants"),
            F.count("*").alias("silver_rows"),
        )
        .agg(
            sum_if(F.col("athlete_id").isNull(), "silver_rows").alias("null_id_rows"),
            F.count("athlete_id").alias("athletes"),
            *_sums_or_zero("bronze_rows", "changed_rows", "variants", "silver_rows"),
        )
    )
    return totals_df.select(
        "bronze_rows",
        "changed_rows",
        (F.col("bronze_rows") - F.col("variants")).alias("exact_repeats"),
        (F.col("variants") - F.col("silver_rows")).alias("variant_repeats"),
        "silver_rows",
        "null_id_rows",
        "athletes",
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact statistics for every column, cast to string, from its value counts."""
    string_cols = (column(name).cast("string") for name in table.columns)
    # Add a zero-weight row of nulls so an empty table still yields one profile row per column.
    zero_weight_df = table.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_rows")
    )
    value_counts_df = (
        table.select(F.lit(1).alias("_rows"), *string_cols)
        .unionByName(zero_weight_df, allowMissingColumns=True)
        .unpivot("_rows", None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("_rows"))
    )
    value = F.col("value")
    return value_counts_df.groupBy("column_name").agg(
        F.sum("_rows").alias("row_count"),
        sum_if(value.isNull(), "_rows").alias("null_count"),
        sum_if(F.trim(value) == "", "_rows").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        weighted_mode("value", "_rows").alias("top_value"),
        F.max(F.nvl2(value, "_rows", F.lit(0))).alias("top_count"),
    )


def _measure_class(name: str) -> Column:
    return (
        F.when(blank_to_null(name).isNull(), "missing")
        .when(plausible(name).isNotNull(), "plausible")
        .when(to_double(name).isNull(), "unreadable")
        .otherwise("implausible")
    )


def classify_measures(bio: DataFrame) -> DataFrame:
    """Count the silver rows in each quality class per country and measure."""
    class_counts = (
        F.count_if(F.col("value") == name).alias(name) for name in _MEASURE_CLASSES
    )
    return (
        build_silver_bio(bio)
        .select("country_noc", unpivot_measures(_measure_class))
        .groupBy("country_noc", "measure")
        .agg(F.count("*").alias("row_count"), *class_counts)
    )


def _report_on_both_tables(
    dataset: Dataset, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        "table_name", {name: report_fn(dataset.table(name)) for name in (BIO, RESULTS)}
    )


def layer_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning modifies, drops as duplicates and retains per source table.

    Bronze rows = exact duplicates + duplicates differing only in case or padding + silver rows.
    """
    return _report_on_both_tables(Dataset(spark, data_dir), audit_refinement)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null, blank and distinct counts, maximum length and mode."""
    return _report_on_both_tables(Dataset(spark, data_dir), profile_columns)


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the silver expectations that the batch job can use as a quality gate for gold."""
    dataset = Dataset(spark, data_dir)
    silver = {
        BIO: build_silver_bio(dataset.bio),
        RESULTS: normalize_and_deduplicate(dataset.results),
    }
    rules = get_silver_expectations()
    return union_with_label(
        "table_name", {name: evaluate(silver[name], rules[name]) for name in silver}
    )


def measure_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid measures per country to show how reliable its averages are."""
    return classify_measures(Dataset(spark, data_dir).bio)


def repair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse heights and weights as numbers, including values with units, commas or ranges."""
    return with_parsed_measures(
        Dataset(spark, data_dir).bio.select("athlete_id", *MEASURE_COLUMNS)
    )
