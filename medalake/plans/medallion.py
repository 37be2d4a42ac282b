"""The batch pipeline from landing CSV files through bronze and silver to the gold averages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from medalake.domain import (
    BIO,
    BIO_EXPORT_FIELDS,
    BIO_LINES,
    RESULT_FIELDS,
    RESULT_LINES,
    RESULTS,
    Fields,
)
from medalake.operators.averages import AveragesSpec, with_timestamp
from medalake.operators.cleaning import normalize_and_deduplicate
from medalake.operators.expectations import Expectation, enforce
from medalake.operators.joins import enrich
from medalake.plans.common import BODY_MEASURE_AVERAGES, filter_valid_athletes
from medalake.plans.landing_checks import load_with_quarantine
from medalake.session import run_concurrently
from medalake.sources import files
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, GOLD, SILVER, Lake
from medalake.sources.landing import read_csv, read_lines


@dataclass(frozen=True)
class LakeSpec:
    """Configuration for a fact table, its dimension and the gold averages built from them.

    ``csv_fields`` declares the CSV schema per table; omitted tables use schema inference.
    ``quarantine`` diverts malformed lines instead of loading them and requires declared schemas.
    Gold is overwritten only if the silver tables pass their ``expectations``.
    """

    fact: str
    dimension: str
    gold: str
    averages: AveragesSpec
    csv_fields: Mapping[str, Fields] = field(default_factory=dict)
    quarantine: bool = False
    expectations: Mapping[str, Sequence[Expectation]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.quarantine and not all(
            name in self.csv_fields for name in self.sources
        ):
            raise ValueError(
                "Lines can only be quarantined if both tables' columns are declared."
            )

    @property
    def sources(self) -> tuple[str, str]:
        """The names of the fact and dimension source tables."""
        return self.fact, self.dimension


ATHLETES_SPEC = LakeSpec(
    fact=RESULTS,
    dimension=BIO,
    gold="avg_stats",
    averages=BODY_MEASURE_AVERAGES,
    csv_fields={RESULTS: RESULT_FIELDS, BIO: BIO_EXPORT_FIELDS},
)

ORDERS_SPEC = LakeSpec(
    fact="orders",
    dimension="customer",
    gold="order_stats",
    averages=AveragesSpec(
        fact_key="o_custkey",
        dimension_key="c_custkey",
        group_by=("o_orderpriority", "o_orderstatus", "c_mktsegment", "c_nationkey"),
        measures=("o_totalprice", "c_acctbal"),
    ),
)


def load_bronze_table(
    lake: Lake,
    name: str,
    path: str,
    fields: Fields | None = None,
    **csv_options: object,
) -> DataFrame:
    """Overwrite a bronze table with the raw rows from landing CSV files."""
    return lake.replace(BRONZE, name, read_csv(lake.spark, path, fields, **csv_options))


def build_silver_table(
    lake: Lake, name: str, bronze_path: str | None = None
) -> DataFrame:
    """Overwrite a silver table with normalized, deduplicated bronze rows.

    Reads this lake's bronze table unless ``bronze_path`` is given.
    """
    bronze = lake.spark.read.parquet(bronze_path or lake.path(BRONZE, name))
    return lake.replace(SILVER, name, normalize_and_deduplicate(bronze))


def build_bronze(landing_dir: str, lake: Lake, spec: LakeSpec = ATHLETES_SPEC) -> None:
    """Load each bronze table from ``<name>.csv``, falling back to the ``<name>`` directory."""

    def load_table(name: str) -> None:
        path = files.join(landing_dir, f"{name}.csv")
        if not files.exists(lake.spark, path):
            path = files.join(landing_dir, name)
        if spec.quarantine:
            load_with_quarantine(
                lake, name, read_lines(lake.spark, path), spec.csv_fields[name]
            )
        else:
            load_bronze_table(lake, name, path, spec.csv_fields.get(name))

    run_concurrently(lake.spark, load_table, spec.sources)


def build_silver(lake: Lake, spec: LakeSpec = ATHLETES_SPEC) -> None:
    """Build both silver tables from the stored bronze tables."""
    run_concurrently(
        lake.spark, lambda name: build_silver_table(lake, name), spec.sources
    )


def build_gold(
    lake: Lake, spec: LakeSpec = ATHLETES_SPEC, timestamp: datetime | None = None
) -> DataFrame:
    """Validate the silver tables and overwrite the gold table with their timestamped averages."""
    silver = {name: lake.read(SILVER, name) for name in spec.sources}
    for name, expectations in spec.expectations.items():
        enforce(silver[name], name, expectations)
    averages = spec.averages.summarize(silver[spec.fact], silver[spec.dimension])
    return lake.replace(GOLD, spec.gold, with_timestamp(averages, timestamp))


def build_lake(
    landing_dir: str, lake: Lake, spec: LakeSpec = ATHLETES_SPEC
) -> DataFrame:
    """Run the full batch pipeline and return the stored gold table.

    Each layer starts only after the previous one completes, and every table is fully overwritten,
    so rerunning the job is enough to recover from a failure.
    """
    build_bronze(landing_dir, lake, spec)
    build_silver(lake, spec)
    return build_gold(lake, spec)


def _summarize_dataset(data: Dataset, spec: LakeSpec) -> DataFrame:
    lake = Lake.scratch(data.spark)
    run_concurrently(
        data.spark,
        lambda name: build_silver_table(lake, name, data.path(name)),
        spec.sources,
    )
    return build_gold(lake, spec)


def landing_to_bronze_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze athlete bio table from the landing files without cleaning."""
    landing_path = Dataset(spark, data_dir).landed_files(BIO_LINES)
    return load_bronze_table(Lake.scratch(spark), BIO, landing_path, BIO_EXPORT_FIELDS)


def landing_to_bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze results table from the landing files without cleaning."""
    landing_path = Dataset(spark, data_dir).landed_files(RESULT_LINES)
    return load_bronze_table(Lake.scratch(spark), RESULTS, landing_path, RESULT_FIELDS)


def csv_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze results table with schema inference, so no value is lost to a failed cast.

    Types are inferred from all files, so a single year like ``1996?`` makes that column a string.
    """
    landing_path = Dataset(spark, data_dir).landed_files(RESULT_LINES)
    return load_bronze_table(Lake.scratch(spark), RESULTS, landing_path)


def bronze_to_silver_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver athlete bio table by normalizing text and removing duplicates."""
    return build_silver_table(
        Lake.scratch(spark), BIO, Dataset(spark, data_dir).path(BIO)
    )


def bronze_to_silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver results table by normalizing text and removing duplicates."""
    return build_silver_table(
        Lake.scratch(spark), RESULTS, Dataset(spark, data_dir).path(RESULTS)
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average height and weight per sport, medal, sex and country, from the database tables.

    Averages are computed over results joined to bio rows, so an athlete counts once per result.
    The country comes from the result, and unparseable values are ignored separately per measure.
    """
    return _summarize_dataset(Dataset(spark, data_dir), ATHLETES_SPEC)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the landing CSV files and return the gold averages."""
    return build_lake(Dataset(spark, data_dir).landing_folder(), Lake.scratch(spark))


def summarize_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order price and customer balance using the same silver and gold steps."""
    return _summarize_dataset(Dataset(spark, data_dir), ORDERS_SPEC)


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results to a bronze table and read back a 20-row preview."""
    lake = Lake.scratch(spark)
    lake.replace(BRONZE, RESULTS, Dataset(spark, data_dir).results)
    return lake.preview(BRONZE, RESULTS)


def valid_athlete_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bio rows with numeric height and weight, as required by the streaming job."""
    return filter_valid_athletes(Dataset(spark, data_dir).bio)


def enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its athlete's bio rows, keeping both country columns."""
    data = Dataset(spark, data_dir)
    return enrich(
        data.results, data.bio.drop("description"), "athlete_id", prefix="bio_"
    )
