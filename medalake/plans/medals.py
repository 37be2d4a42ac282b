"""Medal rankings and career summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalake.domain import MEDALS
from medalake.functions.aggregates import weighted_mode, sum_if
from medalake.functions.text import normalized
from medalake.operators.cleaning import (
    normalize_text,
    normalize_and_deduplicate,
    require_present,
)
from medalake.operators.joins import prefilter_by_keys
from medalake.plans.common import has_medal, medal_counts
from medalake.sources.dataset import Dataset
from medalake.workspace import materialize

TOP_PLACES = 10
YEARS_BETWEEN_EDITIONS = 4

_TEAM_MEDAL_KEY = ("edition_year", "country_noc", "result_id", "medal", "is_team")
_CAREER_FACETS = ("sport", "edition_year", "country_noc")


def _medal_sort_order() -> list[Column]:
    return [F.desc(medal) for medal in MEDALS]


def rank_countries(results: DataFrame) -> DataFrame:
    """Rank countries by medals within each edition, counting each team medal once."""
    medals = require_present(results, ["edition_year", "country_noc"]).filter(
        has_medal()
    )
    # Null out the non-key columns of team rows so that each team deduplicates to one row.
    is_individual = ~F.col("is_team").eqNullSafe(True)
    non_key_cols = [name for name in medals.columns if name not in _TEAM_MEDAL_KEY]
    rank_window = Window.partitionBy("edition_year").orderBy(_medal_sort_order())
    return (
        normalize_text(medals)
        .withColumns(
            {name: F.when(is_individual, F.col(name)) for name in non_key_cols}
        )
        .distinct()
        .groupBy("edition_year", "country_noc")
        .agg(*medal_counts())
        .withColumn("medal_rank", F.rank().over(rank_window))
    )


def rank_athletes(
    results: DataFrame, bio: DataFrame, top_n: int = TOP_PLACES
) -> DataFrame:
    """Return the ``top_n`` athletes in each sport, ranked by gold, silver and bronze medals.

    Spark applies the limit within each task first, so a sport's window receives only each task's
    top rows. Names are then looked up for the top athletes only.
    """
    medals = normalize_and_deduplicate(
        require_present(results, ["sport", "athlete_id"]).filter(has_medal())
    )
    rank_window = Window.partitionBy("sport").orderBy(
        *_medal_sort_order(), "athlete_id"
    )
    top_athletes = materialize(
        medals.groupBy("sport", "athlete_id")
        .agg(*medal_counts())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    names = (
        prefilter_by_keys(bio, top_athletes, ["athlete_id"])
        .groupBy("athlete_id")
        .agg(F.min(normalized("full_name")).alias("full_name"))
    )
    enriched = top_athletes.join(names, "athlete_id", "left")
    return enriched.select("sport", "place", "athlete_id", "full_name", *MEDALS)


def _edition_streak_length() -> Column:
    """Count the consecutive editions ending at each of an athlete's distinct years."""
    year = F.col("edition_year").cast("bigint")
    cycle_offset = F.pmod(year, F.lit(YEARS_BETWEEN_EDITIONS))
    window = Window.partitionBy("athlete_id").orderBy(cycle_offset, year)
    is_consecutive = F.lag(year).over(window).eqNullSafe(year - YEARS_BETWEEN_EDITIONS)
    streak_start = F.last(F.when(~is_consecutive, year), ignorenulls=True).over(window)
    return ((year - streak_start) / YEARS_BETWEEN_EDITIONS + 1).cast("int")


def summarize_careers(results: DataFrame) -> DataFrame:
    """Aggregate the normalized, deduplicated results into one career summary per athlete.

    Results are pre-aggregated per athlete by sport, year or country. This bounds each window
    partition by the number of those groups, regardless of how many results the athlete has.
    """
    facet_counts = (
        normalize_and_deduplicate(require_present(results, ["athlete_id"]))
        .groupingSets(
            [("athlete_id", facet) for facet in _CAREER_FACETS],
            "athlete_id",
            *_CAREER_FACETS
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("medal").isin(*MEDALS)).alias("medals"),
            (F.grouping("sport") == 0).alias("per_sport"),
        )
    )
    return (
        facet_counts.withColumn("run", _edition_streak_length())
        .groupBy("athlete_id")
        .agg(
            sum_if(F.col("per_sport"), "entries").alias("results"),
            sum_if(F.col("per_sport"), "medals").alias("medals"),
            F.count("edition_year").alias("editions"),
            F.count("country_noc").alias("countries"),
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
            weighted_mode("sport", "entries").alias("main_sport"),
            F.coalesce(F.max("run"), F.lit(0)).alias("longest_run"),
        )
    )


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries in each edition by gold, silver and bronze medals."""
    return rank_countries(Dataset(spark, data_dir).results)


def top_medalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten athletes with the best medal record in each sport."""
    data = Dataset(spark, data_dir)
    return rank_athletes(data.results, data.bio)


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's year range, medals, countries, main sport and longest streak."""
    return summarize_careers(Dataset(spark, data_dir).results)
