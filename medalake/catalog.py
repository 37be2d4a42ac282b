"""Registry of the library's queries and consumers, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from medalake import plans, streaming
from medalake.streaming import current, history, ingest, routing, waiting, windows
from medalake.streaming.consumer import Consumer

Query = Callable[[SparkSession, str], DataFrame]

CONSUMERS: dict[str, type[Consumer]] = {
    "archive": ingest.TopicArchive,
    "enriched": routing.EnrichedResults,
    "dead-letters": routing.DeadLetters,
    "gold": current.ReplaySafeGold,
    "placings": current.Placings,
    "daily-snapshots": history.DailySnapshots,
    "hourly-medals": windows.HourlyMedals,
    "recent-physique": windows.RecentPhysique,
    "sessions": windows.PublishSessions,
    "waiting": waiting.WaitingResults,
    "register": current.CurrentRegister,
    "summary-rows": ingest.SummaryRows,
    "latest-averages": current.LatestAverages,
}


def discover_queries() -> dict[str, Query]:
    """Find all functions in the batch and streaming packages that take ``(spark, data_dir)``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and _get_parameter_names(member) == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return queries


def get_job_description(job: Callable) -> str:
    """Return the first line of a query's or consumer's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
