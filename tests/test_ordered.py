"""Compare chunked operators with pure Python reference implementations on data spanning many chunks."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from medalake.operators.latest import earliest_by, latest_by
from medalake.operators.ordered import (
    asof_join,
    collapse_runs,
    merge_sessions,
    running_sum,
    find_sequence_gaps,
)
from medalake.operators.ranks import quantile, rank_values
from medalake.operators.skew import with_time_chunks
from tests.compare import assert_same_rows
from tests.datasets import START

KEYS = [1, 1, 1, 1, 2, 3]
TIME_STEP = timedelta(minutes=1)


@pytest.fixture
def rng():
    return random.Random(7)


def _generate_key_minute_pairs(rng, num_samples, keys=KEYS):
    """Return distinct random (key, timestamp) pairs at minute granularity in a ten-hour window."""
    samples = [
        (rng.choice(keys), START + rng.randrange(600) * TIME_STEP)
        for _ in range(num_samples)
    ]
    return list(dict.fromkeys(samples))


def _group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows, key=lambda row: row[1]):
        groups[key].append(rest)
    return groups.items()


def test_time_chunks_stay_balanced_with_skewed_timestamps(spark):
    micros = F.expr("if(id % 2 = 0, id, id * 86400000000)")
    df = spark.range(4000).select(F.timestamp_micros(micros).alias("at"))
    chunks = (
        with_time_chunks(df, "at", "chunk").orderBy("at").toArrow()["chunk"].to_pylist()
    )
    assert chunks == sorted(chunks)
    assert max(map(chunks.count, set(chunks))) <= len(chunks) / 8


def test_running_sum(spark, rng):
    rows = [
        (*row, rng.randrange(9))
        for row in _generate_key_minute_pairs(rng, 200, [*KEYS, None])
    ]
    expected = [
        (key, *row, total)
        for key, history in _group_by_key(rows)
        for row, total in zip(history, accumulate(value for _, value in history))
    ]
    df = spark.createDataFrame(rows, "key int, at timestamp, value int")
    assert_same_rows(running_sum(df, ["key"], "at", "value", "total"), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, rng, forward):
    right_rows = _generate_key_minute_pairs(rng, 60)
    left_rows = _generate_key_minute_pairs(rng, 300, [*KEYS, 4]) + right_rows[:10] * 2

    def find_asof_match(left_key, left_ts):
        timestamps = [ts for right_key, ts in right_rows if right_key == left_key]
        if forward:
            return min((ts for ts in timestamps if ts >= left_ts), default=None)
        return max((ts for ts in timestamps if ts <= left_ts), default=None)

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key int, at timestamp"),
        spark.createDataFrame(right_rows, "key int, since timestamp"),
        *("key", "at", "since", forward),
    )
    assert_same_rows(joined_df, [(*row, find_asof_match(*row)) for row in left_rows])


def test_collapse_runs(spark, rng):
    values = ["a"] * 6 + ["b", None, None]
    rows = [
        (*row, rng.choice(values))
        for row in _generate_key_minute_pairs(rng, 500, [*KEYS, None])
    ]
    expected = []
    for key, history in _group_by_key(rows):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[1])]
        for run, next_run in pairwise([*runs, None]):
            start, value = run[0]
            expected.append((key, start, next_run and next_run[0][0], value, len(run)))
    df = spark.createDataFrame(rows, "key int, at timestamp, value string")
    assert_same_rows(collapse_runs(df, ["key"], "at", ["value"]), expected)


@pytest.mark.parametrize("chunk_size", [1, 4, 1000])
def test_sequence_gaps(spark, rng, chunk_size):
    rows = list({(rng.choice(KEYS), rng.randrange(-20, 100)) for _ in range(250)})
    expected = [
        (key, before, after)
        for key, numbers in _group_by_key(rows)
        for (before,), (after,) in pairwise(numbers)
        if after > before + 1
    ]
    gaps_df = find_sequence_gaps(
        spark.createDataFrame(rows, "key int, n bigint"), ["key"], "n", chunk_size
    )
    assert_same_rows(
        gaps_df.select("key", "before.n", gaps_df["after.n"].alias("next")), expected
    )


def test_merge_sessions(spark, rng):
    gap = 5 * TIME_STEP
    durations = [steps * TIME_STEP for steps in (0, 0, 0, 0, 1, 2, 40)]
    intervals = [
        (key, ts, ts + rng.choice(durations), 1)
        for key, ts in _generate_key_minute_pairs(rng, 100)
    ]
    sessions = []
    for key, key_intervals in _group_by_key(intervals):
        sessions.append([key, *key_intervals[0]])
        for first_ts, last_ts, _ in key_intervals[1:]:
            if first_ts - sessions[-1][2] > gap:
                sessions.append([key, first_ts, last_ts, 1])
            else:
                sessions[-1][2:] = max(last_ts, sessions[-1][2]), sessions[-1][3] + 1
    df = spark.createDataFrame(
        intervals, "key int, first_ts timestamp, last_ts timestamp, n int"
    )
    assert_same_rows(merge_sessions(df, "key", gap, ["n"]), sessions)


def test_ranks_and_quantiles_are_exact_at_every_magnitude(spark, rng):
    sample_values = [
        -1e300,
        -2.5,
        -1e-300,
        0.0,
        5e-324,
        1.0,
        1.0000001,
        180.0,
        180.01,
        1e18,
        1.7e308,
    ]
    rows = [(rng.choice([*KEYS, None]), rng.choice(sample_values)) for _ in range(200)]
    groups = {
        key: [value for (value,) in values] for key, values in _group_by_key(rows)
    }
    df = spark.createDataFrame([*rows, (1, None)], "key int, value double")
    ranks_df = rank_values(df, ["key"], "value")
    assert_same_rows(
        ranks_df.filter("value IS NOT NULL"),
        [
            (
                key,
                value,
                values.count(value),
                sum(other <= value for other in values),
                len(values),
            )
            for key, values in groups.items()
            for value in set(values)
        ],
    )
    probability = Fraction(3, 4)
    assert_same_rows(
        ranks_df.groupBy("key").agg(quantile("value", probability)),
        [
            (key, values[math.ceil(probability * len(values)) - 1])
            for key, values in groups.items()
        ],
    )


def test_latest_and_earliest_return_whole_rows_including_nulls(spark):
    rows = [
        (None, 1, 1, "old"),
        (None, 2, 1, "tied"),
        (None, 2, 2, None),
        (5, 0, 0, "alone"),
    ]
    df = spark.createDataFrame(rows, "key int, time int, serial int, note string")
    assert_same_rows(latest_by(df, ["key"], ["time", "serial"]), rows[2:])
    assert_same_rows(earliest_by(df, ["key"], ["time", "serial"]), [rows[0], rows[3]])
