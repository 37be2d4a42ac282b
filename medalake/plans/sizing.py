"""Bounded-memory sketches of the results table, used to size reads, joins and topics."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.functions.text import normalized
from medalake.operators.cleaning import require_present
from medalake.operators.frequent import find_frequent_values
from medalake.sources.dataset import Dataset

KEY_COLUMNS = ("athlete_id", "result_id", "sport", "country_noc")
HEAVY_KEY_SHARE = 0.01

# 2 ** 14 registers: 16 KB per sketch, for a standard error below 1%.
_HLL_PRECISION = 14
_RANK_ERROR = 0.001


def estimate_athletes(results: DataFrame) -> DataFrame:
    """Estimate distinct athletes per sport and edition, per sport and overall with HyperLogLog.

    Sketches are built once per sport and edition, then merged to produce the totals.
    """
    return (
        require_present(results, ["athlete_id", "sport", "edition_year"])
        .groupBy(normalized("sport").alias("sport"), "edition_year")
        .agg(F.hll_sketch_agg("athlete_id", _HLL_PRECISION).alias("sketch"))
        .rollup("sport", "edition_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("athletes"))
    )


def compute_balanced_ranges(df: DataFrame, key: str, count: int = 10) -> DataFrame:
    """Split an integer key into ranges with similar row counts; null keys go in the first range.

    A quantile sketch gives approximate boundaries. It stores doubles, and up to 2,048 large IDs can
    round to one double, so a second pass counts boundary IDs individually and the rest per bucket.
    The ``upper_id`` values can be passed to `Database.read_between`.
    """
    probabilities = [range_no / count for range_no in range(1, count + 1)]
    boundaries = df.approxQuantile(key, probabilities, _RANK_ERROR)
    key_as_double = F.col(key).cast("double")
    bucket_index = sum(
        ((key_as_double > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    grouped = df.groupBy(
        bucket_index.alias("cuts"), F.when(key_as_double.isin(boundaries), F.col(key))
    )
    bucket_sizes = {
        max_id: size
        for *_, max_id, size in grouped.agg(F.max(key), F.count("*")).collect()
    }
    null_count = bucket_sizes.pop(None, 0)
    ids = sorted(bucket_sizes)
    cumulative_rows = dict(zip(ids, accumulate(map(bucket_sizes.get, ids))))
    ranges = []
    after_id = None
    prev_cumulative_rows = -null_count
    for range_no, (probability, boundary) in enumerate(
        zip(probabilities, boundaries), start=1
    ):
        boundary_ids = [value for value in ids if float(value) == boundary]
        candidate_ids = (
            value
            for value in boundary_ids
            if cumulative_rows[value] >= probability * cumulative_rows[ids[-1]]
        )
        upper_id = next(candidate_ids, boundary_ids[-1])
        ranges.append(
            (
                range_no,
                after_id,
                upper_id,
                cumulative_rows[upper_id] - prev_cumulative_rows,
            )
        )
        after_id = upper_id
        prev_cumulative_rows = cumulative_rows[upper_id]
    schema = "range_no int, after_id bigint, upper_id bigint, row_count bigint"
    return df.sparkSession.createDataFrame(ranges, schema)


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct athlete counts per sport and edition, with rollup totals."""
    return estimate_athletes(Dataset(spark, data_dir).results)


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the results and cause shuffle skew."""
    string_columns = (F.col(name).cast("string") for name in KEY_COLUMNS)
    hot_keys_df = find_frequent_values(
        Dataset(spark, data_dir).results.select(*string_columns), HEAVY_KEY_SHARE
    )
    return hot_keys_df.select(
        "column_name", "value", F.col("rows").alias("estimated_rows")
    )


def balanced_scan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten contest ID ranges with similar row counts for parallel reads."""
    return compute_balanced_ranges(Dataset(spark, data_dir).results, "result_id")
