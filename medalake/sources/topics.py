"""A common interface for Kafka and file-backed message topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.functions.names import to_ddl
from medalake.sources import files
from medalake.workspace import create_temp_folder

# The columns that identify a message within its topic.
POSITION_FIELDS = {"partition_no": "int", "msg_offset": "bigint"}
POSITION = tuple(POSITION_FIELDS)

ENVELOPE_SCHEMA = (
    f"{to_ddl(POSITION_FIELDS)}, broker_ts timestamp, msg_key binary, msg_value binary"
)

# Split Kafka partitions skewed by a hot key, which would otherwise be read by a single task.
MESSAGES_PER_TASK = 1_000_000


class Topic(Protocol):
    """A topic that accepts ``key`` and ``value`` rows and returns them as `ENVELOPE_SCHEMA`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages to the topic."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, max_per_batch: int | None = None, skip_lost: bool = False
    ) -> DataFrame:
        """Stream the topic from the earliest offset.

        The stream fails if messages expire before they are read, unless ``skip_lost`` is set.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. ``max_per_batch`` counts messages."""

    spark: SparkSession
    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        writer = messages_df.select("key", "value").write.format("kafka")
        writer.options(**self._connection(), topic=self.name).mode("append").save()

    def read(self) -> DataFrame:
        return self._envelope(
            self.spark.read.format("kafka").load(**self._subscription())
        )

    def stream(
        self, max_per_batch: int | None = None, skip_lost: bool = False
    ) -> DataFrame:
        options = {**self._subscription(), "failOnDataLoss": not skip_lost}
        if max_per_batch is not None:
            options["maxOffsetsPerTrigger"] = max_per_batch
        return self._envelope(self.spark.readStream.format("kafka").load(**options))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, object]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            **self._connection(),
        }

    @staticmethod
    def _envelope(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )


def sasl_plain_options(
    user: str, password: str, protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build `KafkaTopic` options for SASL/PLAIN authentication with a username and password."""
    user, password = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (user, password)
    )
    module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f'{module} required username="{user}" password="{password}";',
    }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet table, for archiving and for running without a broker.

    ``max_per_batch`` counts files. Concurrent publishers are not supported. Each publishing task
    writes its own partition, so there is no per-key ordering guarantee.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty topic in the shared workspace that lasts until the application exits."""
        return cls(spark, create_temp_folder(spark))

    def publish(self, messages_df: DataFrame) -> None:
        # The lower 33 bits of monotonically_increasing_id are the row index within a partition.
        offset = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        messages_df.select(
            (F.spark_partition_id() + self._next_partition()).alias("partition_no"),
            offset.alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("key").cast("binary").alias("msg_key"),
            F.col("value").cast("binary").alias("msg_value"),
        ).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)

    def stream(
        self, max_per_batch: int | None = None, skip_lost: bool = False
    ) -> DataFrame:
        return files.stream_parquet(
            self.spark,
            self.path,
            ENVELOPE_SCHEMA,
            max_per_batch,
            ignoreMissingFiles=skip_lost,
        )

    def _next_partition(self) -> int:
        if not files.has_data(self.spark, self.path):
            return 0
        return (
            self.read().agg(F.coalesce(F.max("partition_no") + 1, F.lit(0))).first()[0]
        )
