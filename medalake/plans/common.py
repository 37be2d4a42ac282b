"""Shared definitions for the athlete jobs."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.domain import (
    EDITABLE_COLUMNS,
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    MEDALS,
    select_result_payload_fields,
)
from medalake.functions.measures import height_cm, weight_kg
from medalake.functions.parsing import to_double, to_finite_double
from medalake.functions.payloads import strip
from medalake.functions.text import normalized
from medalake.functions.times import parse_instant
from medalake.operators.averages import AveragesSpec
from medalake.operators.cleaning import normalize_text, filter_numeric
from medalake.operators.messages import Repair, decode

# Average height and weight per sport, medal, sex and country.
BODY_MEASURE_AVERAGES = AveragesSpec(
    "athlete_id", "athlete_id", GROUP_COLUMNS, MEASURE_COLUMNS
)
FINITE_BODY_MEASURE_AVERAGES = replace(BODY_MEASURE_AVERAGES, finite_only=True)

_SUMMARY_FIELDS = {
    "sport": "string",
    "medal": "string",
    "sex": "string",
    "noc_country": "string",
    "country_noc": "string",
    "avg_height": "double",
    "avg_weight": "double",
    "timestamp": "string",
}


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending ``label_col`` with each row's source table name."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def filter_valid_athletes(bio: DataFrame) -> DataFrame:
    """Keep bio rows whose height and weight both parse as doubles."""
    return filter_numeric(bio, MEASURE_COLUMNS)


def build_stream_dimension(bio: DataFrame) -> DataFrame:
    """Build the streaming join's dimension: the sex, measures and country of valid athletes."""
    return filter_valid_athletes(bio).select("athlete_id", *EDITABLE_COLUMNS)


def count_valid_rows(bio: DataFrame) -> DataFrame:
    """Count the ``valid_rows`` that pass `filter_valid_athletes` for every ``athlete_id``."""
    is_valid = to_double("height").isNotNull() & to_double("weight").isNotNull()
    return bio.groupBy("athlete_id").agg(F.count_if(is_valid).alias("valid_rows"))


def filter_finite_measures(bio: DataFrame) -> DataFrame:
    """Keep bio rows whose height and weight are both finite numbers."""
    height, weight = map(to_finite_double, MEASURE_COLUMNS)
    return bio.filter(height.isNotNull() & weight.isNotNull())


def with_parsed_measures(bio: DataFrame) -> DataFrame:
    """Add ``height_cm`` and ``weight_kg``, parsed from the free-form measure columns."""
    return bio.withColumns(
        {"height_cm": height_cm("height"), "weight_kg": weight_kg("weight")}
    )


def build_silver_bio(bio: DataFrame) -> DataFrame:
    """Build the silver bio table for jobs that do not read descriptions.

    Descriptions are only needed for deduplication, so a SHA-256 digest is shuffled instead.
    """
    return (
        normalize_text(bio)
        .withColumn("description", F.sha2("description", 256))
        .distinct()
    )


def unpivot_measures(value_fn: Callable[[str], Column]) -> Column:
    """Return a generator column that unpivots height and weight to ``measure``, ``value`` rows."""
    structs = (
        F.struct(F.lit(name).alias("measure"), value_fn(name).alias("value"))
        for name in MEASURE_COLUMNS
    )
    return F.inline(F.array(*structs))


def has_medal() -> Column:
    """Return whether ``medal`` is gold, silver or bronze, ignoring case and padding."""
    return F.coalesce(normalized("medal").isin(*MEDALS), F.lit(False))


def medal_counts() -> list[Column]:
    """Return ``gold``, ``silver`` and ``bronze`` counts over a normalized ``medal`` column."""
    return [F.count_if(F.col("medal") == medal).alias(medal) for medal in MEDALS]


def streamed_results(messages: DataFrame, repair: Repair = strip) -> DataFrame:
    """Decode the three fields that the streaming job reads, with nulls for malformed messages."""
    fields = select_result_payload_fields("athlete_id", "sport", "medal")
    return decode(messages, fields, repair, keep_broken=True)


def event_time() -> Column:
    """Return a decoded result's timestamp, or the broker timestamp if it is missing or invalid."""
    return F.coalesce(parse_instant("timestamp"), F.col("broker_ts"))


def published_averages(messages: DataFrame) -> DataFrame:
    """Decode summary topic averages with a valid ``computed_at``, accepting either country field."""
    return (
        decode(messages, _SUMMARY_FIELDS)
        .withColumn("country_noc", F.coalesce("noc_country", "country_noc"))
        .withColumn("computed_at", parse_instant("timestamp"))
        .filter(F.col("computed_at").isNotNull())
        .drop("noc_country", "timestamp", "broker_ts")
    )
