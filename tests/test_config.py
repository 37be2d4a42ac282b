"""Test config loading using the example files. The password is a dummy value."""

from dataclasses import replace
from pathlib import Path

import pytest

from medalake.config import ConfigError, Connections, load_lake_spec
from medalake.plans.medallion import ORDERS_SPEC
from medalake.sources.database import KeyRanges

EXAMPLES = Path(__file__).parents[1] / "examples"
PASSWORD = "made-up-$word"


def test_example_spec_matches_orders_spec():
    spec = load_lake_spec(EXAMPLES / "orders.toml")
    assert replace(spec, csv_fields={}) == ORDERS_SPEC
    assert list(spec.csv_fields) == ["customer"]


def test_example_connections_configure_streaming_job(monkeypatch):
    for name in ("SOURCE_PASSWORD", "TARGET_PASSWORD", "KAFKA_PASSWORD"):
        monkeypatch.setenv(name, PASSWORD)
    connections = Connections.load(None, EXAMPLES / "connections.toml")
    job = connections.streaming_job()
    assert job.source.options == {"user": "reader", "password": PASSWORD}
    assert (job.results_topic.name, job.max_per_batch) == (
        "athlete-results",
        50_000_000,
    )
    assert PASSWORD in job.summary_topic.options["kafka.sasl.jaas.config"]
    assert job.result_ranges == KeyRanges("result_id", bounds=None, count=10)
    assert PASSWORD not in repr(job) + repr(connections)


def test_unused_passwords_are_not_required(monkeypatch):
    monkeypatch.setenv("KAFKA_PASSWORD", PASSWORD)
    monkeypatch.delenv("SOURCE_PASSWORD", raising=False)
    connections = Connections.load(None, EXAMPLES / "connections.toml")
    assert connections.topic("summary_messages").name == "athlete-averages"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[databases.source]", "databases.source.url is missing"),
        (
            'databases.source.url = "${MEDALAKE_UNSET}"',
            "environment variable MEDALAKE_UNSET",
        ),
        ("not toml", "Cannot read"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        Connections.load(None, tmp_path / "job.toml").database("source")
