"""Tests for the star schema: fact table grain and surrogate key stability across loads."""

from medalake.domain import BIO, RESULT_FIELDS, RESULTS
from medalake.operators.cleaning import normalize_text, normalize_and_deduplicate
from medalake.plans.mart import ResultsMart, results_star_schema
from medalake.sources.dataset import Dataset
from medalake.sources.lake import Lake
from tests.by_hand import BIO_ROWS, RESULT_ROWS
from tests.compare import assert_same_rows
from tests.datasets import make_dataframe

DIMENSION_NATURAL_KEYS = {
    "athlete_key": ["athlete_id"],
    "event_key": ["sport", "event_name", "is_team"],
    "country_key": ["country_noc"],
}


def test_one_fact_per_cleaned_result_and_one_surrogate_key_per_natural_key(
    spark, any_size, awkward_dir
):
    facts = results_star_schema(spark, awkward_dir).toArrow()
    assert_same_rows(
        facts.select(RESULT_FIELDS),
        normalize_and_deduplicate(Dataset(spark, awkward_dir).results),
    )
    for key_col, natural_key_cols in DIMENSION_NATURAL_KEYS.items():
        key_pairs = {
            (row[key_col], tuple(map(row.get, natural_key_cols)))
            for row in facts.to_pylist()
        }
        surrogate_keys, natural_keys = map(set, zip(*key_pairs))
        assert (
            len(surrogate_keys) == len(natural_keys) == len(key_pairs)
            and None not in surrogate_keys
        )


def test_incremental_loads_preserve_surrogate_keys_and_insert_only_new_rows(
    spark, tmp_path
):
    def load_mart(results, bio):
        mart = ResultsMart(Lake(spark, str(tmp_path)))
        mart.load(
            *map(
                normalize_text,
                (
                    make_dataframe(spark, RESULTS, results),
                    make_dataframe(spark, BIO, bio),
                ),
            )
        )
        return mart

    initial_keys = (
        load_mart(RESULT_ROWS[:3], BIO_ROWS[:2])
        .read()
        .select("result_id", *DIMENSION_NATURAL_KEYS)
        .collect()
    )
    load_mart(RESULT_ROWS, BIO_ROWS)
    mart = load_mart(RESULT_ROWS, BIO_ROWS)
    assert_same_rows(
        mart.read()
        .filter("result_id < 13")
        .select("result_id", *DIMENSION_NATURAL_KEYS),
        initial_keys,
    )
    assert_same_rows(
        mart.read().select("athlete_id", "registered", "height"),
        [
            (1, True, "180"),
            (1, True, "180"),
            (2, True, "190"),
            (5, True, "170"),
            (3, True, "165"),
        ]
        + [(4, True, None), (99, False, None), (None, False, None)],
    )
    tables = [mart.facts, *(dimension.table for dimension in mart.dimensions.values())]
    assert all(table.written_by(2).isEmpty() for table in tables)
    assert (
        mart.dimensions["athletes"]
        .table.read()
        .select("athlete_key")
        .distinct()
        .count()
        == 8
    )
