"""Data quality checks for landed CSV files: type inference, quarantine and per-file counts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import EXPORT_FIELDS, EXPORT_TABLE_NAMES, Fields
from medalake.functions.names import column
from medalake.functions.parsing import matches, parse_as_type
from medalake.operators.latest import earliest_by
from medalake.plans.common import union_with_label
from medalake.session import run_concurrently
from medalake.sources import landing
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, Lake
from medalake.workspace import cached

QUARANTINE = "quarantine"

_ID_COLUMNS = ("athlete_id", "result_id")
_FILE_KEY = ["file_name", "landed_on"]

# Matches a quoted field, or one in which every quote is escaped. Possessive quantifiers keep
# matching linear in the line length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?:[^",\\]++|\\"?+)*+)'


def rejection_reason(fields: Fields) -> Column:
    """Return the rejection reason for a line from `landing.split_lines`, or null if it is valid."""

    def has_delimiter_count(quantifier: str) -> Column:
        return matches(
            "line_text",
            f"(?s){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}",
        )

    typed_fields = {
        name: data_type for name, data_type in fields.items() if data_type != "string"
    }
    type_mismatches = (
        column(name).isNotNull() & parse_as_type(name, typed_fields[name]).isNull()
        for name in typed_fields
    )
    missing_ids = (column(name).isNull() for name in fields if name in _ID_COLUMNS)
    invalid_value_reason = F.coalesce(
        F.when(reduce(or_, type_mismatches, F.lit(False)), "bad_type"),
        F.when(reduce(or_, missing_ids, F.lit(False)), "missing_id"),
    )
    num_delimiters = len(fields) - 1
    return (
        F.when(has_delimiter_count(f"{{{num_delimiters}}}+"), invalid_value_reason)
        .when(has_delimiter_count(f"{{0,{num_delimiters}}}+"), "too_few_fields")
        .when(has_delimiter_count("*+"), "too_many_fields")
        .otherwise("bad_quoting")
    )


def load_with_quarantine(
    lake: Lake, table_name: str, lines: DataFrame, fields: Fields
) -> DataFrame:
    """Overwrite a bronze table with the valid lines, and its quarantine table with the rest.

    Returns the quarantine table, which holds each rejected line verbatim with its reason.
    """
    validated = landing.split_lines(lines, fields).withColumn(
        "reason", rejection_reason(fields)
    )
    with cached(validated):
        is_valid = F.col("reason").isNull()
        lake.replace(
            BRONZE, table_name, landing.cast_columns(validated.filter(is_valid), fields)
        )
        rejected = validated.filter(~is_valid).select(
            "line_id", "file_name", "line_text", "reason"
        )
        return lake.replace(QUARANTINE, table_name, rejected)


def count_file_lines(lines: DataFrame, fields: Fields) -> DataFrame:
    """Count the ``lines``, ``records`` and ``new_records`` in each landed file.

    A record is new if no earlier line of any file has the same text.
    """
    is_record = landing.is_record(fields)
    hashed_records = lines.filter(is_record).withColumn(
        "line_text", F.unhex(F.sha2("line_text", 256))
    )
    first_occurrences = earliest_by(hashed_records, ["line_text"], ["line_id"])
    new_counts = first_occurrences.groupBy(_FILE_KEY).agg(
        F.count("*").alias("new_records")
    )
    total_counts = lines.groupBy(_FILE_KEY).agg(
        F.count("*").alias("lines"), F.count_if(is_record).alias("records")
    )
    return total_counts.join(new_counts, _FILE_KEY, "left").fillna({"new_records": 0})


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of the landed files.

    Picks the first of integer, double, boolean and date that fits all values, or else string.
    """
    dataset = Dataset(spark, data_dir)

    def infer_table_types(lines_table: str) -> DataFrame:
        types = landing.infer_types(
            landing.read_csv_text(spark, dataset.landed_files(lines_table))
        )
        types = types.withColumnRenamed("data_type", "inferred_type")
        return types.replace("bigint", "integer", "inferred_type")

    return union_with_label(
        "table_name", run_concurrently(spark, infer_table_types, EXPORT_FIELDS)
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the landed lines, returning the quarantined ones with their reasons."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)

    def load_table(lines_table: str) -> DataFrame:
        table_name = EXPORT_TABLE_NAMES[lines_table]
        fields = EXPORT_FIELDS[lines_table]
        return load_with_quarantine(
            lake, table_name, dataset.table(lines_table), fields
        )

    return union_with_label(
        "table_name", run_concurrently(spark, load_table, EXPORT_FIELDS)
    )


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per landed file, to detect incomplete or duplicate deliveries."""
    dataset = Dataset(spark, data_dir)
    manifests = {
        lines_table: count_file_lines(dataset.table(lines_table), fields)
        for lines_table, fields in EXPORT_FIELDS.items()
    }
    return union_with_label("table_name", manifests)
