"""Context managers that temporarily override the shared Spark session's configuration."""

from contextlib import contextmanager
from unittest import mock

from medalake.operators import joins


@contextmanager
def changed_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def as_if_huge(spark):
    """Disable auto-broadcast and treat every table as large enough to prefilter before a join."""
    with (
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(joins, "LARGE_TABLE_BYTES", 0),
    ):
        yield
