"""Access to a folder of source tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from medalake import domain
from medalake.functions.names import to_ddl
from medalake.session import run_concurrently
from medalake.sources import files, landing
from medalake.sources.topics import FolderTopic
from medalake.workspace import create_temp_folder

_DECLARED_SCHEMAS = {
    domain.BIO: domain.BIO_FIELDS,
    domain.RESULTS: domain.RESULT_FIELDS,
    domain.BIO_CHANGES: domain.CHANGE_FIELDS,
    domain.BIO_LINES: domain.LINE_FIELDS,
    domain.RESULT_LINES: domain.LINE_FIELDS,
}

FILES_PER_BATCH_SETTING = "spark.medalake.filesPerBatch"

# About 1 TB at the usual file size.
FILES_PER_BATCH = 8192


@dataclass(frozen=True)
class Dataset:
    """Extracts of the database tables, the change log, the raw CSV lines and the topics."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = self.spark.read
        if name in _DECLARED_SCHEMAS:
            reader = reader.schema(to_ddl(_DECLARED_SCHEMAS[name]))
        return reader.parquet(self.path(name))

    @property
    def bio(self) -> DataFrame:
        """The athlete bio table."""
        return self.table(domain.BIO)

    @property
    def results(self) -> DataFrame:
        """The results table, with one row per athlete and contest."""
        return self.table(domain.RESULTS)

    @property
    def changes(self) -> DataFrame:
        """The change log for the bio table."""
        return self.table(domain.BIO_CHANGES)

    @property
    def files_per_batch(self) -> int:
        """The maximum number of files per micro-batch; see `FILES_PER_BATCH_SETTING`."""
        return int(self.spark.conf.get(FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)))

    def messages(self, topic: str) -> DataFrame:
        """Read all messages in a topic as a batch."""
        return FolderTopic(self.spark, self.path(topic)).read()

    def message_stream(self, topic: str, skip_lost: bool = False) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""
        return FolderTopic(self.spark, self.path(topic)).stream(
            self.files_per_batch, skip_lost
        )

    def change_stream(self) -> DataFrame:
        """Read the change log as a stream."""
        path = self.path(domain.BIO_CHANGES)
        schema = to_ddl(domain.CHANGE_FIELDS)
        return files.stream_parquet(self.spark, path, schema, self.files_per_batch)

    def exported_rows(self, lines_table: str) -> DataFrame:
        """Parse a table of raw CSV lines into typed rows."""
        return landing.parse_lines(
            self.table(lines_table), domain.EXPORT_FIELDS[lines_table]
        )

    def landed_files(
        self, lines_table: str, folder: str | None = None, by_date: bool = False
    ) -> str:
        """Restore a table of raw CSV lines as landing files and return their folder."""
        folder = folder or create_temp_folder(self.spark)
        landing.restore_files(
            self.table(lines_table), domain.EXPORT_FIELDS[lines_table], folder, by_date
        )
        return folder

    def landing_folder(self, by_date: bool = False) -> str:
        """Restore both CSV exports into per-table subfolders and return the parent folder."""
        folder = create_temp_folder(self.spark)

        def restore_export(lines_table: str) -> None:
            self.landed_files(
                lines_table,
                files.join(folder, domain.EXPORT_TABLE_NAMES[lines_table]),
                by_date,
            )

        run_concurrently(self.spark, restore_export, domain.EXPORT_TABLE_NAMES)
        return folder
