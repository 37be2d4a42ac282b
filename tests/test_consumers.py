"""Test streaming consumers, whose output must not depend on micro-batch boundaries or crashes."""

from datetime import UTC, datetime

import pytest

from medalake import domain
from medalake.sources.dataset import Dataset
from medalake.sources.landing import stream_csv
from medalake.sources.tables import DistinctTable
from medalake.streaming.current import ReplaySafeGold
from medalake.streaming.history import DailySnapshots
from medalake.streaming.ingest import SummaryRows, stream_rows_to_silver
from medalake.streaming.routing import DeadLetters
from medalake.streaming.waiting import WaitingResults
from medalake.streaming.windows import PublishSessions
from tests.by_hand import BATCH_AVERAGES, BIO_ROWS, RESULT_ROWS
from tests.compare import assert_same_rows
from tests.datasets import add_file, at, make_message, write_csv

# Maps each consumer to the query whose reference SQL defines its expected output.
QUERY_BY_CONSUMER = {
    "archive": "topic_to_bronze",
    "enriched": "stream_enrich_results",
    "dead-letters": "stream_dead_letters",
    "gold": "stream_replay_safe_summary",
    "placings": "stream_results_upsert",
    "daily-snapshots": "stream_snapshot_history",
    "hourly-medals": "stream_hourly_medals",
    "recent-physique": "stream_sliding_physique",
    "sessions": "stream_publish_sessions",
    "waiting": "stream_unmatched_retry",
    "register": "stream_bio_upsert",
    "summary-rows": "summary_topic_to_rows",
    "latest-averages": "stream_summary_current",
}
STREAMS = (domain.RESULT_TOPIC, domain.SUMMARY_TOPIC, domain.BIO_CHANGES)


@pytest.fixture
def feed(tmp_path):
    """Return the dataset directory where the test writes input files."""
    return tmp_path / "feed"


@pytest.fixture
def run(spark, tmp_path, feed):
    """Return a function that resumes a new consumer instance from saved state and reads its output."""

    def resume(consumer_cls):
        consumer_cls(spark, tmp_path / "state").consume(Dataset(spark, str(feed)))
        return consumer_cls(spark, tmp_path / "state").read()

    return resume


def test_full_topic_replay_leaves_gold_unchanged(huge, feed, run):
    add_file(feed, domain.BIO, BIO_ROWS)
    for start_offset in (0, 100):
        messages = [
            make_message(*entry) for entry in enumerate(RESULT_ROWS, start_offset)
        ]
        add_file(feed, domain.RESULT_TOPIC, messages)
        gold_df = run(ReplaySafeGold)
        assert_same_rows(gold_df.drop("pairs"), BATCH_AVERAGES)
        assert_same_rows(gold_df.select("pairs"), [(4,), (1,), (1,)])


def test_late_message_merges_adjacent_sessions(feed, run):
    def publish(*minutes):
        messages = [
            make_message(minute, "xy", at(minutes=minute), key=7) for minute in minutes
        ]
        add_file(feed, domain.RESULT_TOPIC, messages)

    publish(0, 60, 91)
    assert run(PublishSessions).count() == 3
    publish(30)
    assert_same_rows(
        run(PublishSessions),
        [
            ("7", at(), at(minutes=60), 3, 6),
            ("7", at(minutes=91), at(minutes=91), 1, 2),
        ],
    )


def test_pending_message_matches_earliest_registration_across_restarts(huge, feed, run):
    def register_athlete(change_id, hours):
        change = {"change_id": change_id, "athlete_id": 70, "change_type": "insert"}
        add_file(feed, domain.BIO_CHANGES, [change | {"changed_at": at(hours=hours)}])
        return run(WaitingResults).select("change_id")

    add_file(feed, domain.BIO, BIO_ROWS)
    add_file(feed, domain.RESULT_TOPIC, [make_message(0, {"athlete_id": 70})])
    assert_same_rows(register_athlete(1, hours=72.001), [(None,)])
    assert_same_rows(register_athlete(2, hours=72), [(2,)])
    assert_same_rows(register_athlete(3, hours=-72), [(3,)])


def test_daily_snapshots_support_min_and_max_dates(feed, run):
    boundary_timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, tzinfo=UTC),
    ]
    add_file(feed, domain.BIO, BIO_ROWS)
    add_file(
        feed,
        domain.RESULT_TOPIC,
        [make_message(ts.year, RESULT_ROWS[3], ts) for ts in boundary_timestamps],
    )
    snapshots_df = run(DailySnapshots).select("snapshot_date", "pairs")
    assert_same_rows(
        snapshots_df,
        [(boundary_timestamps[0].date(), 1), (boundary_timestamps[1].date(), 2)],
    )


def test_dead_letter_stream_tolerates_malformed_payloads(feed, run):
    # Synthetic payloads that exercise parser edge cases.
    payloads = [
        b"\xf0\x9f",
        b'"\\\xff',
        b"[" * 5000,
        b'{"athlete_id":%s}' % (b"9" * 5000),
    ]
    messages = [
        make_message(offset, None) | {"msg_value": value}
        for offset, value in enumerate(payloads)
    ]
    add_file(feed, domain.BIO, BIO_ROWS)
    add_file(feed, domain.RESULT_TOPIC, messages)
    assert run(DeadLetters).count() == len(payloads)


def test_summary_rows_are_printed_without_truncation(feed, run, capsys):
    sport = "a sport with a name that is far longer than Spark would print"
    add_file(feed, domain.SUMMARY_TOPIC, [make_message(0, {"sport": sport})])
    run(SummaryRows)
    assert sport in capsys.readouterr().out


def test_file_stream_appends_new_rows_and_skips_processed_files(
    spark, any_size, tmp_path
):
    def write_landing_file(name, rows):
        write_csv(tmp_path / "landing" / name, domain.RESULT_FIELDS, rows)

    def run_ingestion():
        silver_table = DistinctTable(spark, tmp_path / "silver")
        landing_df = stream_csv(spark, str(tmp_path / "landing"), domain.RESULT_FIELDS)
        stream_rows_to_silver(landing_df, silver_table)
        return silver_table.read()

    write_landing_file("first.csv", RESULT_ROWS[3:])
    run_ingestion()
    write_landing_file("first.csv", [{"result_id": 99}])
    write_landing_file(
        "second.csv", [row | {"sport": row["sport"].upper()} for row in RESULT_ROWS]
    )
    assert_same_rows(
        run_ingestion().select("result_id"),
        [(result_id,) for result_id in range(10, 18)],
    )
