"""Test the CLI commands. Most run in the shared test Spark session."""

import subprocess
import sys
from pathlib import Path

import pytest

from medalake import catalog, cli
from medalake.domain import BIO, BIO_FIELDS, RESULT_FIELDS, RESULTS
from medalake.sources.database import embedded_database
from tests.by_hand import BATCH_AVERAGES, BIO_ROWS, RESULT_ROWS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.datasets import TABLES, make_dataframe, write_csv

ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``~`` with ``tmp_path``."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path))


@pytest.fixture
def landed(tmp_path):
    export_path = "landed_on=2026-05-04/export.csv"
    write_csv(tmp_path / "in" / BIO / export_path, BIO_FIELDS, BIO_ROWS)
    write_csv(tmp_path / "in" / RESULTS / export_path, RESULT_FIELDS, RESULT_ROWS)


@pytest.fixture
def database(spark, tmp_path):
    """Yield a seeded database, configured in ``job.toml`` along with two file-backed topics."""
    with embedded_database(spark) as database:
        database.append(make_dataframe(spark, BIO, BIO_ROWS), BIO)
        database.append(make_dataframe(spark, RESULTS, RESULT_ROWS), RESULTS)
        (tmp_path / "job.toml").write_text(f"""
            databases.source = {{ url = "{database.url}", ranges = 3, bounds = [1, 12] }}
            databases.target = {{ url = "{database.url}", table = "published" }}
            topics.result_messages.folder = "{tmp_path}/results"
            topics.summary_messages.folder = "{tmp_path}/averages"
            """)
        yield database


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    descriptions = dict(line for line in lines if len(line) == 2)
    assert (
        descriptions.keys()
        == catalog.discover_queries().keys() | catalog.CONSUMERS.keys()
    )
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_describes_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    for name, job in (catalog.discover_queries() | catalog.CONSUMERS).items():
        assert f"| `{name}` | {catalog.get_job_description(job)} |" in readme


def test_query_does_not_overwrite_existing_output(run, stored, awkward_dir, capsys):
    command = f"query medal_table --data {awkward_dir} --out ~/medals"
    assert run(command) == 0
    assert run(command) == 1
    assert "already exists" in capsys.readouterr().err
    assert_matches_sql(
        stored("medals"), catalog.discover_queries()["medal_table"], awkward_dir
    )


def test_batch_runs_full_pipeline_or_single_layer(run, stored, landed, capsys):
    assert run("batch --landing ~/in --lake ~/lake --only silver") == 1
    assert run("batch --landing ~/in --lake ~/lake --infer-types --quarantine") == 1
    assert run("batch --landing ~/in --lake ~/lake --infer-types --preview") == 0
    assert "avg_height" in capsys.readouterr().out
    assert stored(f"lake/bronze/{BIO}").columns == list(BIO_FIELDS)
    assert run("batch --landing ~/in --lake ~/lake --only gold") == 0
    assert_same_rows(stored("lake/gold/avg_stats").drop("timestamp"), BATCH_AVERAGES)


def test_batch_uses_tables_from_spec_file(run, stored, tmp_path):
    order = {"o_custkey": 1, "o_orderstatus": "O", "o_orderpriority": " HIGH"}
    orders = [
        order | {"o_orderkey": key, "o_totalprice": key * 1.5} for key in (1, 3, 3)
    ]
    write_csv(tmp_path / "orders.csv", TABLES["orders"], orders)
    write_csv(
        tmp_path / "customer.csv",
        TABLES["customer"],
        [{"c_custkey": 1, "c_acctbal": 7}],
    )
    assert (
        run(f"batch --landing ~ --lake ~/lake --spec {ROOT}/examples/orders.toml") == 0
    )
    gold_df = stored("lake/gold/order_stats").drop("timestamp")
    assert_same_rows(gold_df, [("high", "o", None, None, 3.0, 7.0)])


def test_subprocess_starts_session_and_reports_failed_quality_check(landed, tmp_path):
    path_args = ["--landing", tmp_path / "in", "--lake", tmp_path / "lake"]
    command = [sys.executable, "-m", "medalake", "batch", "--check", *path_args]
    process = subprocess.run(
        command, cwd=ROOT, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 1
    assert "medalake: athlete_bio fails plausible_weight" in process.stderr
    assert not (tmp_path / "lake" / "gold").exists()


def test_daily_and_watch_require_separate_lakes(run, stored, landed):
    assert run("daily --landing ~/in --lake ~/daily --out ~/gold") == 0
    assert_same_rows(stored("gold").drop("pairs"), BATCH_AVERAGES)
    assert run("daily --landing ~/mistyped --lake ~/daily") == 1
    assert run(f"watch {BIO} --landing ~/in/{BIO} --lake ~/watched") == 0
    assert stored(f"watched/silver/{BIO}").count() == 6

    assert run("daily --landing ~/in --lake ~/watched") == 1
    assert run(f"watch {BIO} --landing ~/in/{BIO} --lake ~/daily") == 1


def test_consumer_joins_replayed_messages_with_database(run, stored, database):
    assert run("replay --connections ~/job.toml") == 0
    assert run("consume dead-letters --connections ~/job.toml --state ~/letters") == 0
    reasons = ["unusable_measures", "unusable_measures", "unknown_athlete", "bad_id"]
    assert_same_rows(
        stored("letters").select("reason"), [(reason,) for reason in reasons]
    )
