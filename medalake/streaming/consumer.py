"""The base class and source interface for topic consumers."""

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medalake.sources.dataset import Dataset
from medalake.workspace import create_temp_folder


class Sources(Protocol):
    """Consumer inputs, provided by a `Dataset` folder or by live systems through `Connections`."""

    @property
    def bio(self) -> DataFrame:
        """The athlete register."""

    def message_stream(self, topic: str, skip_lost: bool = False) -> DataFrame:
        """Stream a topic from the earliest offset, in size-limited micro-batches."""

    def change_stream(self) -> DataFrame:
        """Stream the athlete register's change log."""


class Consumer(ABC):
    """A streaming job that stores its tables and checkpoint under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @abstractmethod
    def consume(self, sources: Sources, follow: bool = False) -> StreamingQuery:
        """Resume from the checkpoint and process the backlog; keep running if ``follow`` is set."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output stored by all runs so far."""

    @classmethod
    def drain(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run a new consumer over a dataset folder's topics and return its output."""
        consumer = cls(spark, create_temp_folder(spark))
        consumer.consume(Dataset(spark, data_dir))
        return consumer.read()
