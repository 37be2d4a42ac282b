"""Job configuration from TOML files; see ``examples`` for the lake spec and connections formats.

``${NAME}`` in a string expands to that environment variable, keeping passwords out of the files.
"""

import os
import re
import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from medalake.domain import BIO, CHANGE_FIELDS, RESULT_TOPIC, RESULTS, SUMMARY_TOPIC
from medalake.functions.names import to_ddl
from medalake.operators.averages import AveragesSpec
from medalake.plans.medallion import LakeSpec
from medalake.plans.transfer import replay_table
from medalake.sources import files
from medalake.sources.database import Database, KeyRanges
from medalake.sources.dataset import FILES_PER_BATCH
from medalake.sources.topics import FolderTopic, KafkaTopic, Topic, sasl_plain_options
from medalake.streaming.summary import SUMMARY_TABLE, StreamingJob

DEFAULT_MAX_OFFSETS_PER_TRIGGER = 100_000_000


class ConfigError(ValueError):
    """Raised when a config file cannot be read or a required setting is missing."""


class ConfigSection(Mapping[str, Any]):
    """A section of a TOML config file. Values are resolved and validated lazily, on access."""

    def __init__(self, location: str, values: Mapping[str, Any]):
        self._place = location
        self._values = values

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a TOML file and return its root section."""
        try:
            return cls(
                f"{path}: ", tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from error

    def __getitem__(self, name: str) -> Any:
        location = self._place + name
        if name not in self._values:
            raise ConfigError(f"{location} is missing")
        value = self._values[name]
        if isinstance(value, dict):
            return ConfigSection(f"{location}.", value)
        return _expand_env_vars(value, location) if isinstance(value, str) else value

    def get(self, name: str, default: Any = None) -> Any:
        return self[name] if name in self else default

    def __contains__(self, name: object) -> bool:
        return name in self._values

    def __iter__(self) -> Iterator[str]:
        return iter(self._values)

    def __len__(self) -> int:
        return len(self._values)


def _expand_env_vars(text: str, location: str) -> str:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise ConfigError(f"{location} needs the environment variable {match[1]}")
        return os.environ[match[1]]

    return re.sub(r"\$\{(\w+)}", resolve_env_var, text)


def load_lake_spec(path: str) -> LakeSpec:
    """Load a batch job's table and aggregation definitions from a TOML file."""
    settings = ConfigSection.load(path)
    fact = settings["fact"]
    dimension = settings["dimension"]
    gold = settings["gold"]
    group_by = tuple(gold["group_by"])
    measures = tuple(gold["measures"])
    averages_spec = AveragesSpec(fact["key"], dimension["key"], group_by, measures)
    schemas = {
        source["table"]: source["fields"]
        for source in (fact, dimension)
        if "fields" in source
    }
    return LakeSpec(
        fact["table"], dimension["table"], gold["table"], averages_spec, schemas
    )


@dataclass(frozen=True)
class Connections:
    """Live database and topic connections. Consumers can use this in place of a `Dataset`."""

    spark: SparkSession
    settings: ConfigSection

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load connections from a config file. Only those the job uses need to be defined."""
        return cls(spark, ConfigSection.load(path))

    def database(self, name: str) -> Database:
        """Return the ``source`` or ``target`` database."""
        settings = self.settings["databases"][name]
        return Database(self.spark, settings["url"], _get_spark_options(settings))

    def topic(self, name: str) -> Topic:
        """Return the results topic or the summary topic."""
        settings = self.settings["topics"][name]
        if "folder" in settings:
            return FolderTopic(self.spark, settings["folder"])
        kafka = self.settings["kafka"]
        auth_options = (
            sasl_plain_options(kafka["user"], kafka["password"])
            if "user" in kafka
            else {}
        )
        options = auth_options | _get_spark_options(kafka)
        return KafkaTopic(self.spark, settings["name"], kafka["servers"], options)

    @property
    def bio(self) -> DataFrame:
        """The athlete bio table, re-read from the source database on each use."""
        return self.database("source").read(BIO, self._ranges("athlete_id"))

    def message_stream(self, topic: str, skip_lost: bool = False) -> DataFrame:
        """Read a topic as a stream, starting from the earliest offset."""
        settings = self.settings["topics"][topic]
        skip_lost = settings.get("skip_lost", skip_lost)
        return self.topic(topic).stream(
            _get_max_offsets_per_trigger(settings), skip_lost
        )

    def change_stream(self) -> DataFrame:
        """Stream the change log from the Parquet files added to its directory."""
        changes_dir = self.settings["changes"]["folder"]
        return files.stream_parquet(self.spark, changes_dir, to_ddl(CHANGE_FIELDS))

    def replay_results(self) -> None:
        """Publish the source database's results to the results topic."""
        key_ranges = self._ranges("result_id")
        replay_table(
            self.database("source"), RESULTS, key_ranges, self.topic(RESULT_TOPIC)
        )

    def streaming_job(self) -> StreamingJob:
        """Build the end-to-end streaming job from these connections."""
        topic_settings = self.settings["topics"][RESULT_TOPIC]
        return StreamingJob(
            source=self.database("source"),
            results_topic=self.topic(RESULT_TOPIC),
            summary_topic=self.topic(SUMMARY_TOPIC),
            target=self.database("target"),
            target_table=self.settings["databases"]["target"].get(
                "table", SUMMARY_TABLE
            ),
            result_ranges=self._ranges("result_id"),
            athlete_ranges=self._ranges("athlete_id"),
            max_per_batch=_get_max_offsets_per_trigger(topic_settings),
            skip_lost=topic_settings.get("skip_lost", False),
            columns=self.settings["databases"]["target"].get("columns"),
            register_max_age=self.settings["databases"]["source"].get(
                "register_max_age", 0
            ),
        )

    def _ranges(self, partition_col: str) -> KeyRanges:
        source = self.settings["databases"]["source"]
        return KeyRanges(
            partition_col, source.get("bounds"), source.get("ranges", KeyRanges.count)
        )


def _get_max_offsets_per_trigger(settings: ConfigSection) -> int:
    """Return a topic's micro-batch size limit, so a large backlog is split across batches."""
    return settings.get(
        "max_per_batch",
        FILES_PER_BATCH if "folder" in settings else DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    )


def _get_spark_options(settings: ConfigSection) -> dict[str, str]:
    return {name: str(value) for name, value in settings.get("options", {}).items()}
