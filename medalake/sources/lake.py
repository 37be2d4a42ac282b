"""Data lake storage: one Parquet table per layer and name, at ``<root>/<layer>/<name>``."""

import logging
import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from medalake.functions.names import column
from medalake.sources import files
from medalake.sources.tables import read_table
from medalake.workspace import create_temp_folder

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Lake:
    """A medallion data lake with bronze (raw), silver (cleaned) and gold (aggregated) layers."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared workspace that lasts until the application exits."""
        return cls(spark, create_temp_folder(spark))

    def path(self, layer: str, name: str) -> str:
        """Return a table's storage path, rejecting names that would allow path traversal."""
        for part in (layer, name):
            if not re.fullmatch(r"\w[\w.-]*", part):
                raise ValueError(f"{part!r} cannot name a layer or a table.")
        return files.join(self.root, layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table's current rows, whether it is fully overwritten or written incrementally."""
        return read_table(self.spark, self.path(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        Only a plain Parquet table can be overwritten, along with any changes merged into it. A
        folder populated by another job or by hand is rejected.
        """
        path = self.path(layer, name)
        files.require_only_prefixed_entries(self.spark, path, "part-")
        df.write.parquet(path, mode="overwrite")
        log.info("Replaced %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append to a plain Parquet table. If it exists, column names and types must match."""
        path = self.path(layer, name)
        files.require_only_prefixed_entries(self.spark, path, "part-")
        if files.has_data(self.spark, path):
            existing_df = self.read(layer, name)
            if sorted(existing_df.dtypes) != sorted(df.dtypes):
                raise ValueError(
                    f"{path} has the columns {existing_df.dtypes}, not {df.dtypes}."
                )
            df = df.select(*map(column, existing_df.columns))
        df.write.parquet(path, mode="append")

    def preview(self, layer: str, name: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows of a table for inspection."""
        return self.read(layer, name).limit(num_rows)
