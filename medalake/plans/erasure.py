"""Erase deleted athletes from every table in a lake, including the raw message archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import (
    BIO,
    BIO_CHANGES,
    PLACEHOLDER_ATHLETE_ID,
    RESULT_TOPIC,
    RESULTS,
)
from medalake.functions.text import utf8_text
from medalake.operators.joins import skew_join
from medalake.plans.common import union_with_label
from medalake.plans.medallion import build_gold, build_silver
from medalake.session import run_concurrently
from medalake.sources.dataset import Dataset
from medalake.sources.lake import BRONZE, SILVER, Lake
from medalake.workspace import materialize, passing_folder

RECEIPT = ("audit", "erasure_receipt")

# Tables with athlete data, as a mapping from the name in the audit receipt to (layer, table).
ERASURE_TABLES = {
    "bronze_bio": (BRONZE, BIO),
    "bronze_results": (BRONZE, RESULTS),
    "silver_bio": (SILVER, BIO),
    "silver_results": (SILVER, RESULTS),
    "changes": (BRONZE, BIO_CHANGES),
    "archive": (BRONZE, RESULT_TOPIC),
}


def _extract_athlete_id(df: DataFrame) -> Column:
    """Extract each row's athlete id. Payloads are matched by regex to cover malformed ones too."""
    if "athlete_id" in df.columns:
        return F.col("athlete_id")
    payload = utf8_text("msg_value" if "msg_value" in df.columns else "value")
    return F.regexp_extract(payload, r'(?i)athlete_id["\\: ]*+([0-9]+)', 1).try_cast(
        "bigint"
    )


def erase_deleted_athletes(source: Lake, target: Lake) -> DataFrame:
    """Copy the ``source`` lake to ``target``, excluding every athlete with a delete event.

    Writes the remaining rows of `ERASURE_TABLES` without superseded versions, rebuilds gold, and
    finally writes and returns the audit receipt: rows ``removed`` per table and athlete, and the
    table's ``rows_left``. The source is only read, so an interrupted run is safe to retry.
    The erasure is not complete until the owner deletes the source lake.
    """
    if target.root.rstrip("/") == source.root.rstrip("/"):
        raise ValueError("A lake cannot be its own successor.")
    deletes = source.read(*ERASURE_TABLES["changes"]).filter(
        F.col("change_type") == "delete"
    )
    valid_deletes = deletes.filter(F.col("athlete_id") != PLACEHOLDER_ATHLETE_ID)
    deleted_ids = materialize(
        valid_deletes.select(F.col("athlete_id").alias("_athlete")).distinct()
    )

    def purge_table(name: str) -> DataFrame:
        df = source.read(*ERASURE_TABLES[name])
        keyed = df.withColumn("_athlete", _extract_athlete_id(df))
        retained = skew_join(keyed, deleted_ids, ["_athlete"], "left_anti").select(
            df.columns
        )
        retained_count = target.replace(*ERASURE_TABLES[name], retained).count()
        return deleted_ids.join(
            keyed.groupBy("_athlete").count(), "_athlete", "left"
        ).select(
            F.col("_athlete").alias("athlete_id"),
            F.zeroifnull("count").alias("removed"),
            F.lit(retained_count).cast("bigint").alias("rows_left"),
        )

    receipt = union_with_label(
        "table_name", run_concurrently(source.spark, purge_table, ERASURE_TABLES)
    )
    build_gold(target)
    return target.replace(*RECEIPT, receipt)


def athlete_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the dataset, erase its deleted athletes and return the audit receipt."""
    dataset = Dataset(spark, data_dir)
    with passing_folder(spark) as temp_dir:
        lake = Lake(spark, temp_dir)
        bronze_tables = [BIO, RESULTS, BIO_CHANGES, RESULT_TOPIC]
        run_concurrently(
            spark,
            lambda name: lake.replace(BRONZE, name, dataset.table(name)),
            bronze_tables,
        )
        build_silver(lake)
        return erase_deleted_athletes(lake, Lake.scratch(spark))
