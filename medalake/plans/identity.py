"""Entity resolution: ids with conflicting rows, athletes with multiple ids, unmatched results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import PLACEHOLDER_ATHLETE_ID
from medalake.functions.aggregates import weighted_mode
from medalake.functions.measures import plausible
from medalake.functions.text import blank_to_null, normalized
from medalake.operators.cleaning import (
    normalize_text,
    normalize_and_deduplicate,
    filter_non_empty,
    require_present,
)
from medalake.operators.components import connected_components
from medalake.operators.joins import skew_join
from medalake.operators.similarity import build_one_edit_edges
from medalake.plans.common import build_silver_bio, with_parsed_measures
from medalake.sources.dataset import Dataset

_ENTRANT_KEY = ["entry_name", "country_noc"]
_BLOCKING_KEY = ["born", "country_noc"]


def _column_name_if_conflicting(name: str) -> Column:
    partly_null = F.count(name).between(1, F.count("*") - 1)
    return F.when(partly_null | (F.min(name) != F.max(name)), name)


def find_conflicts(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Return ids with multiple silver rows, their differing columns and affected result counts."""
    differing_cols = (
        _column_name_if_conflicting(name)
        for name in bio.columns
        if name != "athlete_id"
    )
    conflicts = (
        build_silver_bio(require_present(bio, ["athlete_id"]))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )
    result_counts = (
        normalize_and_deduplicate(results)
        .groupBy("athlete_id")
        .agg(F.count("*").alias("results"))
    )
    return conflicts.join(result_counts, "athlete_id", "left").fillna({"results": 0})


def resolve_conflicts(bio: DataFrame) -> DataFrame:
    """Return one row per id, taking each value from the most frequent version that has one.

    Text is normalized and ignored if empty. Measures are repaired and ignored if outside the
    plausible range. Ties go to the smallest value.
    """
    cleaned_cols = {
        name: blank_to_null(normalized(name))
        for name in ("full_name", "sex", *_BLOCKING_KEY)
    }
    cleaned_cols["height_cm"] = plausible("height", F.col("height_cm"))
    cleaned_cols["weight_kg"] = plausible("weight", F.col("weight_kg"))
    mode_exprs = (weighted_mode(name, "count").alias(name) for name in cleaned_cols)
    return (
        with_parsed_measures(require_present(bio, ["athlete_id"]))
        .withColumns(cleaned_cols)
        .groupBy("athlete_id", *cleaned_cols)
        .count()
        .groupBy("athlete_id")
        .agg(*mode_exprs, F.count("*").alias("versions"))
    )


def match_athletes_by_name(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Count the candidate athletes for each name and country among unmatched results.

    A result is unmatched if its id is null, the placeholder or missing from ``bio``.
    ``athlete_id`` is populated only when there is exactly one candidate.
    """
    athletes = bio.filter(F.col("athlete_id") != PLACEHOLDER_ATHLETE_ID)
    known_ids = athletes.select("athlete_id").distinct()
    unmatched = skew_join(results, known_ids, ["athlete_id"], "left_anti")
    entrants = (
        normalize_and_deduplicate(unmatched)
        .groupBy(_ENTRANT_KEY)
        .agg(F.count("*").alias("results"))
    )
    name_lookup = athletes.withColumnRenamed("full_name", "entry_name").select(
        *_ENTRANT_KEY, "athlete_id"
    )
    candidates = (
        filter_non_empty(normalize_and_deduplicate(name_lookup), _ENTRANT_KEY)
        .groupBy(_ENTRANT_KEY)
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.min("athlete_id")).alias("athlete_id"),
        )
    )
    return entrants.join(candidates, _ENTRANT_KEY, "left").fillna({"candidates": 0})


def cluster_duplicates(bio: DataFrame) -> DataFrame:
    """Cluster ids transitively linked by equal birth date and country and names within one edit."""
    bio = require_present(bio, ["athlete_id"])
    athletes = normalize_text(bio.select("athlete_id", "full_name", *_BLOCKING_KEY))
    complete_records = filter_non_empty(athletes, ["full_name", *_BLOCKING_KEY])
    edges = build_one_edit_edges(
        complete_records, _BLOCKING_KEY, "full_name", "athlete_id"
    )
    components = connected_components(
        bio.select("athlete_id").distinct(), "athlete_id", edges
    )
    return components.withColumnsRenamed(
        {"group_id": "cluster_id", "group_size": "cluster_size"}
    )


def conflicting_athlete_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that are not unique in silver and are therefore overcounted in gold."""
    dataset = Dataset(spark, data_dir)
    return find_conflicts(dataset.bio, dataset.results)


def athlete_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per athlete id, so joins from results do not fan out."""
    return resolve_conflicts(Dataset(spark, data_dir).bio)


def recover_unmatched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results with no usable id to athletes where name and country are unambiguous."""
    dataset = Dataset(spark, data_dir)
    return match_athletes_by_name(dataset.results, dataset.bio)


def duplicate_athlete_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every id to a cluster of ids that likely refer to the same person.

    Two ids are linked if birth date and country match and the names are at most one edit apart.
    """
    return cluster_duplicates(Dataset(spark, data_dir).bio)
