"""Height and weight statistics by sport and sex.

Most are computed over *observations*: an athlete's distinct finite heights and weights, counted
once per sport regardless of the number of entries. Results and bio rows are deduplicated before
the join, which reduces a hot athlete ID to one result row per sport.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalake.domain import MEASURE_COLUMNS
from medalake.functions.measures import body_mass_index, plausible
from medalake.functions.parsing import to_finite_double
from medalake.functions.text import normalized
from medalake.operators.cleaning import normalize_and_deduplicate, require_present
from medalake.operators.joins import skew_join
from medalake.operators.ranks import quantile, rank_values
from medalake.plans.common import unpivot_measures, has_medal, build_silver_bio
from medalake.sources.dataset import Dataset
from medalake.workspace import materialize

# Observations are compared within the groups defined by these columns.
PEER_GROUP_COLUMNS = ("sport", "sex", "measure")

PERCENTILES = (5, 50, 95)
OUTLIER_IQR_MULTIPLIER = 3
MOVING_AVERAGE_YEARS = 8
MIN_FIT_POINTS = 10

_OBSERVATION_COLUMNS = ("sport", "sex", "athlete_id", "measure", "value")


def _unpivot_measures(bio: DataFrame) -> DataFrame:
    return bio.select(
        "athlete_id", normalized("sex").alias("sex"), unpivot_measures(to_finite_double)
    )


def get_distinct_measures(bio: DataFrame) -> DataFrame:
    """Return each athlete's distinct ``sex``, ``measure`` and ``value`` combinations.

    ``value`` is null when the input is not a finite number.
    """
    return _unpivot_measures(bio).distinct()


def _get_athlete_sports(results: DataFrame, *extra_cols: str) -> DataFrame:
    return results.select(
        "athlete_id", normalized("sport").alias("sport"), *extra_cols
    ).distinct()


def _join_measures(athlete_sports: DataFrame, bio: DataFrame) -> DataFrame:
    return athlete_sports.join(
        require_present(get_distinct_measures(bio), ["value"]), "athlete_id"
    )


def find_outliers(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Return values more than three interquartile ranges outside their peer group's quartiles."""
    observations = materialize(_join_measures(_get_athlete_sports(results), bio))
    quartiles = materialize(
        rank_values(observations, PEER_GROUP_COLUMNS, "value")
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            *(
                quantile("value", Fraction(number, 4)).alias(f"q{number}")
                for number in (1, 3)
            )
        )
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    return (
        skew_join(observations, quartiles, PEER_GROUP_COLUMNS, null_safe=True)
        .filter(~F.col("value").between(q1 - margin, q3 + margin))
        .select(*_OBSERVATION_COLUMNS, "q1", "q3")
    )


def compute_percentile_ranks(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Return each value with the exact fraction of its peer group at or below it."""
    observations = materialize(_join_measures(_get_athlete_sports(results), bio))
    ranks = materialize(rank_values(observations, PEER_GROUP_COLUMNS, "value"))
    return skew_join(
        observations, ranks, [*PEER_GROUP_COLUMNS, "value"], null_safe=True
    ).select(
        *_OBSERVATION_COLUMNS,
        F.col("group_size").alias("peers"),
        (F.col("at_most") / F.col("group_size")).alias("percentile"),
    )


def compute_measure_quantiles(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compute percentiles per sport, medal, sex and measure over the joined silver tables.

    Measures have low cardinality, so a weighted histogram is exact and as compact as a sketch.
    """
    entry_counts = (
        normalize_and_deduplicate(results)
        .groupBy("athlete_id", "sport", "medal")
        .count()
    )
    values = require_present(_unpivot_measures(build_silver_bio(bio)), ["value"])
    values = values.groupBy(values.columns).count()
    pair_count = entry_counts["count"] * values["count"]
    weighted = entry_counts.join(values, "athlete_id").withColumn("pairs", pair_count)
    group_cols = ["sport", "medal", "sex", "measure"]
    quantiles = (
        quantile("value", Fraction(p, 100)).alias(f"p{p:02d}") for p in PERCENTILES
    )
    ranks = rank_values(weighted, group_cols, "value", weight="pairs")
    return ranks.groupBy(group_cols).agg(
        F.sum("copies").alias("value_count"), *quantiles
    )


def compare_medalists(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compare medalist and non-medalist means per peer group.

    ``std_error`` is the standard error of the difference between the two means.
    """
    athlete_sports = results.groupBy(
        "athlete_id", normalized("sport").alias("sport")
    ).agg(F.max(has_medal()).alias("is_medalist"))
    medalist_value = F.when(F.col("is_medalist"), F.col("value"))
    other_value = F.when(~F.col("is_medalist"), F.col("value"))

    def variance_of_mean(value: Column) -> Column:
        return F.when(F.count(value) > 1, F.var_samp(value) / F.count(value))

    return (
        _join_measures(athlete_sports, bio)
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            F.count(medalist_value).alias("medalists"),
            F.count(other_value).alias("others"),
            F.avg(medalist_value).alias("medalist_mean"),
            F.avg(other_value).alias("other_mean"),
            F.sqrt(
                variance_of_mean(medalist_value) + variance_of_mean(other_value)
            ).alias("std_error"),
        )
    )


def compute_trend_by_edition(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compute each edition's mean, the previous edition's mean and an eight-year moving average."""
    athlete_sports = _get_athlete_sports(
        require_present(results, ["edition_year"]), "edition_year"
    )
    edition_stats = (
        _join_measures(athlete_sports, bio)
        .groupBy(*PEER_GROUP_COLUMNS, "edition_year")
        .agg(F.count("*").alias("observations"), F.sum("value").alias("total"))
        .withColumn("mean_value", F.col("total") / F.col("observations"))
    )
    # After aggregation, each window partition has one row per edition.
    window = Window.partitionBy(*PEER_GROUP_COLUMNS).orderBy(
        F.col("edition_year").cast("bigint")
    )
    moving_window = window.rangeBetween(-MOVING_AVERAGE_YEARS, Window.currentRow)
    return edition_stats.withColumns(
        {
            "previous_year": F.lag("edition_year").over(window),
            "previous_mean": F.lag("mean_value").over(window),
            "moving_mean": F.sum("total").over(moving_window)
            / F.sum("observations").over(moving_window),
        }
    ).drop("total")


def fit_weight_on_height(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compute mean BMI and a least-squares fit per sport and sex, using only plausible measures."""
    measures = (plausible(name).alias(name) for name in MEASURE_COLUMNS)
    athlete_measures = bio.select(
        "athlete_id", normalized("sex").alias("sex"), *measures
    )
    athlete_measures = require_present(athlete_measures, MEASURE_COLUMNS).distinct()
    points = _get_athlete_sports(results).join(athlete_measures, "athlete_id")
    height, weight = F.col("height"), F.col("weight")
    has_variance = (F.min(height) < F.max(height)) & (F.min(weight) < F.max(weight))
    can_fit = has_variance & (F.count("*") >= MIN_FIT_POINTS)
    return points.groupBy("sport", "sex").agg(
        F.count("*").alias("points"),
        F.avg(body_mass_index(height, weight)).alias("avg_bmi"),
        F.when(can_fit, F.regr_slope(weight, height)).alias("slope"),
        F.when(can_fit, F.regr_intercept(weight, height)).alias("intercept"),
        F.when(
            can_fit,
            F.covar_pop(height, weight) / (F.stddev_pop(height) * F.stddev_pop(weight)),
        ).alias("correlation"),
    )


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric heights and weights that are outliers for their sport and sex."""
    data = Dataset(spark, data_dir)
    return find_outliers(data.results, data.bio)


def physique_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's height and weight percentile ranks within their sport and sex."""
    data = Dataset(spark, data_dir)
    return compute_percentile_ranks(data.results, data.bio)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's 5th, 50th and 95th percentiles, which are robust to outliers."""
    data = Dataset(spark, data_dir)
    return compute_measure_quantiles(data.results, data.bio)


def medalist_physique_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the height and weight of medalists and non-medalists in each sport."""
    data = Dataset(spark, data_dir)
    return compare_medalists(data.results, data.bio)


def physique_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return height and weight trends across editions for each sport."""
    data = Dataset(spark, data_dir)
    return compute_trend_by_edition(data.results, data.bio)


def height_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean BMI and the linear regression of weight on height for each sport and sex."""
    data = Dataset(spark, data_dir)
    return fit_weight_on_height(data.results, data.bio)
