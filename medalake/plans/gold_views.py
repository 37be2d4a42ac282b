"""Alternative aggregations of the gold averages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import GROUP_COLUMNS, MEASURE_COLUMNS
from medalake.functions.measures import plausible
from medalake.operators.averages import JOIN_KEY
from medalake.operators.cleaning import normalize_text, normalize_and_deduplicate
from medalake.operators.skew import estimate_size_bytes
from medalake.plans.common import (
    FINITE_BODY_MEASURE_AVERAGES,
    build_silver_bio,
    with_parsed_measures,
)
from medalake.plans.physique import get_distinct_measures
from medalake.sources.dataset import Dataset
from medalake.sources.lake import GOLD, Lake

CUBE = "avg_stats_cube"

_NUM_GROUPING_SETS = 2 ** len(GROUP_COLUMNS)

# On-disk input bytes per cube task. A task holds them decompressed, once per grouping set.
_CUBE_TASK_BYTES = 4 * 2**20

_RAW_AND_REPAIRED_AVERAGES = replace(
    FINITE_BODY_MEASURE_AVERAGES,
    measures=("height", "repaired_height", "weight", "repaired_weight"),
)


def _get_cube_task_count(results: DataFrame, bio: DataFrame) -> int:
    """Return a task count that scales with input size to bound the data per task.

    The count is capped at one task per grouping set and shuffle partition, since a source of unknown
    size is estimated as huge. At the cap, the exploded rows load a task no more than any shuffle.
    """
    spark = results.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_by_size = (
        estimate_size_bytes(results) + estimate_size_bytes(bio)
    ) // _CUBE_TASK_BYTES
    num_tasks = min(
        max(tasks_by_size, spark.sparkContext.defaultParallelism),
        _NUM_GROUPING_SETS * shuffle_partitions,
    )
    # If the count matched the join's, Spark would reuse the join's partitions and coalesce them.
    return num_tasks + 1 if num_tasks == shuffle_partitions else num_tasks


def compute_subtotals(silver_results: DataFrame, silver_bio: DataFrame) -> DataFrame:
    """Compute averages and exact distinct athlete counts for every grouping set.

    ``rolled_up`` is a bitmask of the omitted group columns, with the first as the highest bit.
    Spark's ``cube`` would shuffle each athlete sixteen times for the distinct count. Here each is
    pre-aggregated to one row per group, shuffled once, and exploded sixteenfold within the task.
    The partition count is explicit because Spark would size partitions before the explode.
    """
    totals = FINITE_BODY_MEASURE_AVERAGES.totals_by_key(silver_results, silver_bio)
    num_tasks = _get_cube_task_count(silver_results, silver_bio)
    athlete_totals = (
        FINITE_BODY_MEASURE_AVERAGES.per(JOIN_KEY)
        .add_up(totals)
        .repartition(num_tasks, JOIN_KEY)
    )
    exploded = athlete_totals.withColumn(
        "rolled_up", F.explode(F.lit(list(range(_NUM_GROUPING_SETS))))
    )
    masked_group_cols = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(GROUP_COLUMNS))
    }
    return (
        exploded.withColumns(masked_group_cols)
        .groupBy(JOIN_KEY, "rolled_up", *GROUP_COLUMNS)
        .agg(*FINITE_BODY_MEASURE_AVERAGES.sums())
        .groupBy("rolled_up", *GROUP_COLUMNS)
        .agg(*FINITE_BODY_MEASURE_AVERAGES.sums(), F.count("*").alias("athletes"))
        .select(
            "rolled_up",
            *GROUP_COLUMNS,
            "pairs",
            "athletes",
            *FINITE_BODY_MEASURE_AVERAGES.means(),
        )
    )


def compute_distinct_athlete_averages(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compute gold averages counting each athlete once, at the mean of their distinct values."""
    entries = normalize_text(
        results.select("athlete_id", "sport", "medal", "country_noc")
    )
    mean_exprs = (
        F.avg(F.when(F.col("measure") == name, F.col("value"))).alias(name)
        for name in MEASURE_COLUMNS
    )
    athlete_means = (
        get_distinct_measures(bio).groupBy("athlete_id", "sex").agg(*mean_exprs)
    )
    return (
        entries.distinct()
        .join(athlete_means, "athlete_id")
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("athletes"),
            *(F.count(name).alias(f"with_{name}") for name in MEASURE_COLUMNS),
            *(F.avg(name).alias(f"avg_{name}") for name in MEASURE_COLUMNS),
        )
    )


def compute_repaired_averages(
    silver_results: DataFrame, silver_bio: DataFrame
) -> DataFrame:
    """Compute averages of the raw measures and of repaired measures within a plausible range."""
    repaired_cols = {
        "repaired_height": plausible("height", F.col("height_cm")),
        "repaired_weight": plausible("weight", F.col("weight_kg")),
    }
    athletes = with_parsed_measures(silver_bio).withColumns(repaired_cols)
    totals = _RAW_AND_REPAIRED_AVERAGES.totals(silver_results, athletes)
    count_cols = (f"count_{name}" for name in _RAW_AND_REPAIRED_AVERAGES.measures)
    return totals.select(
        *GROUP_COLUMNS, "pairs", *count_cols, *_RAW_AND_REPAIRED_AVERAGES.means()
    )


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold averages with all subtotals, ready for a reporting tool."""
    dataset = Dataset(spark, data_dir)
    cube = compute_subtotals(
        normalize_and_deduplicate(dataset.results), build_silver_bio(dataset.bio)
    )
    return Lake.scratch(spark).replace(GOLD, CUBE, cube)


def gold_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold averages that weight athletes equally, regardless of their number of results."""
    dataset = Dataset(spark, data_dir)
    return compute_distinct_athlete_averages(dataset.results, dataset.bio)


def gold_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and repaired averages to show how much mixed units and typos distort gold."""
    dataset = Dataset(spark, data_dir)
    return compute_repaired_averages(
        normalize_and_deduplicate(dataset.results), build_silver_bio(dataset.bio)
    )
