"""A star schema for BI tools: a results fact table with athlete, event and country dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import MEASURE_COLUMNS, RESULT_FIELDS
from medalake.functions.text import blank_to_null
from medalake.operators.cleaning import normalize_text, require_present
from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.session import run_concurrently
from medalake.sources.dataset import Dataset
from medalake.sources.lake import Lake
from medalake.sources.tables import DistinctTable, UpsertTable

MART = "mart"

_REGISTER_COLUMNS = ("sex", *MEASURE_COLUMNS)


class Dimension:
    """An SCD Type 1 dimension with one row per natural key and a stable surrogate ``key``."""

    def __init__(self, lake: Lake, name: str, key: str, natural_key: Sequence[str]):
        self.table = UpsertTable(lake.spark, lake.path(MART, name), natural_key)
        self.key = key

    def load(self, members: DataFrame) -> None:
        """Upsert new and changed rows from distinct ``members``, assigning keys to new ones."""
        table = self.table
        empty = members.limit(0).withColumn(self.key, F.lit(0).cast("bigint"))
        target = table.read() if table.exists() else empty
        (max_key,) = (
            target.agg(F.zeroifnull(F.max(self.key))).first() if table.exists() else [0]
        )
        attributes = F.struct(*members.columns)
        existing = target.select(
            F.struct(*table.key).alias("_of"), attributes.alias("_was"), self.key
        )
        joined = members.join(existing, F.struct(*table.key) == F.col("_of"), "left")

        # Sort within partitions so that a retried task assigns the same surrogate keys.
        num_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        new_key = (
            max_key + 1 + row_in_partition * num_partitions + F.spark_partition_id()
        )
        table.upsert(
            joined.filter(~attributes.eqNullSafe(F.col("_was")))
            .repartition(num_partitions, *table.key)
            .sortWithinPartitions(*table.key)
            .select(F.coalesce(self.key, new_key).alias(self.key), *members.columns),
            table.last_batch() + 1,
        )


class ResultsMart:
    """The results star schema. Dimensions load before facts to preserve referential integrity."""

    def __init__(self, lake: Lake):
        self.facts = DistinctTable(lake.spark, lake.path(MART, "results"))
        self.dimensions = {
            "athletes": Dimension(lake, "athletes", "athlete_key", ["athlete_id"]),
            "events": Dimension(
                lake, "events", "event_key", ["sport", "event_name", "is_team"]
            ),
            "countries": Dimension(lake, "countries", "country_key", ["country_noc"]),
        }

    def load(self, results: DataFrame, bio: DataFrame) -> None:
        """Upsert the dimensions and append the distinct results not already in the mart.

        ``bio`` must be a full snapshot, and both inputs must have normalized text. Conflicting
        athlete attributes resolve to the maximum value.
        """
        registered = require_present(bio, ["athlete_id"]).withColumn(
            "registered", F.lit(True)
        )
        participants = results.select("athlete_id", F.lit(False).alias("registered"))
        athletes = (
            registered.unionByName(participants, allowMissingColumns=True)
            .groupBy("athlete_id")
            .agg(
                F.max("registered").alias("registered"),
                *(F.max(blank_to_null(name)).alias(name) for name in _REGISTER_COLUMNS),
            )
        )

        def load_dimension(name: str) -> None:
            dim = self.dimensions[name]
            dim.load(
                athletes
                if name == "athletes"
                else results.select(dim.table.key).distinct()
            )

        run_concurrently(results.sparkSession, load_dimension, self.dimensions)
        facts = results
        for dimension in self.dimensions.values():
            join_keys = dimension.table.key
            lookup = dimension.table.read().select(*join_keys, dimension.key)
            facts = skew_join(
                facts,
                lookup,
                join_keys,
                hot=HotKeys(results, join_keys),
                null_safe=True,
            ).drop(*join_keys)
        self.facts.append(facts, self.facts.last_batch() + 1)

    def read(self) -> DataFrame:
        """Return every fact row with its three surrogate keys and dimension attributes."""
        joined = facts = self.facts.read()
        keys = [dimension.key for dimension in self.dimensions.values()]
        for key, dimension in zip(keys, self.dimensions.values()):
            joined = skew_join(
                joined, dimension.table.read(), [key], hot=HotKeys(facts, [key])
            )
        return joined.select(*keys, *RESULT_FIELDS, "registered", *_REGISTER_COLUMNS)


def results_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned results into a star schema and return them with their surrogate keys."""
    data = Dataset(spark, data_dir)
    mart = ResultsMart(Lake.scratch(spark))
    mart.load(normalize_text(data.results), normalize_text(data.bio))
    return mart.read()
