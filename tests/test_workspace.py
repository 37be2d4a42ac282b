"""Tests for scratch storage and Spark session helpers."""

from unittest import mock

import pytest

from medalake import workspace
from medalake.session import default_settings, run_concurrently
from medalake.sources import files
from medalake.sources.database import scratch_database


def _make_cluster_session(conf):
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = _make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
    assert workspace.get_checkpoint_folder(spark) == "hdfs:///work"


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(_make_cluster_session({}))
    with pytest.raises(RuntimeError, match="scratchDatabase"):
        scratch_database(_make_cluster_session({}))


def test_materialized_dataframe_is_read_from_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert materialized_df.inputFiles()
    checkpoint_dir = workspace.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = workspace.materialize(spark.range(3))
    paths = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        workspace.release(spark.read.parquet(*paths))
    workspace.release(materialized_df)
    assert not any(files.exists(spark, path) for path in paths)


def test_materialized_cache_is_reused_until_ttl_expires(spark):
    fresh, expired = (
        workspace.MaterializedCache(spark.range(3), ttl) for ttl in (3600, 0)
    )
    assert fresh() is fresh()
    assert expired() is not expired() and expired().count() == 3


def test_default_settings_preserve_caller_config_and_revert_on_exit(spark, configure):
    configure({"spark.medalake.chosen": "caller"})
    defaults = {"spark.medalake.chosen": "job", "spark.medalake.open": "job"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["caller", "job"]
    assert [spark.conf.get(key, None) for key in defaults] == ["caller", None]


def test_run_concurrently_raises_failure_after_other_jobs_complete(spark):
    completed = []

    def job(name):
        completed.append(int(name))

    with pytest.raises(ValueError, match="bad"):
        run_concurrently(spark, job, ["bad", "1"])
    assert completed == [1]
