"""Compare sketch estimates with exact counts on a table large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from medalake.domain import RESULTS
from medalake.plans import sizing
from tests.datasets import add_file


@pytest.fixture(
    scope="module", params=["skewed", "awkward", "one huge id", "huge ids in a row"]
)
def results(request, awkward):
    if request.param == "awkward":
        return awkward[RESULTS]
    if request.param == "huge ids in a row":
        return [{"result_id": 2**62 + i} for i in range(2000)]
    if request.param == "one huge id":
        return [
            {"result_id": 2**63 - 1, "athlete_id": -1, "sport": "", "edition_year": 0},
            {},
        ]
    rng = random.Random(11)
    return [
        {
            "result_id": rng.choice(
                [None, 5, 5, *(int(2 ** rng.uniform(0, 62)) for _ in "abcd")]
            ),
            "athlete_id": rng.choice(
                [1, None, rng.randrange(20), *rng.sample(range(10**6), 3)]
            ),
            "sport": rng.choice(
                ["Judo", " JUDO", "Épée", None, f"Rare {rng.randrange(30)}"]
            ),
            "country_noc": f"X{int(rng.paretovariate(0.4))}",
            "edition_year": rng.choice([1996, 2000, 2000, None]),
        }
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def data_dir(results, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("results")
    for file_index in range(4):
        add_file(dataset_dir, RESULTS, results[file_index::4])
    return str(dataset_dir)


def test_approx_distinct_athletes_is_within_five_percent(spark, results, data_dir):
    athletes_by_group = defaultdict(set)
    for athlete_id, sport, year in (
        map(row.get, ("athlete_id", "sport", "edition_year")) for row in results
    ):
        if None not in (athlete_id, sport, year):
            sport = sport.lower().strip(" ")
            for group in (sport, year), (sport, None), (None, None):
                athletes_by_group[group].add(athlete_id)
    estimates = sizing.approx_distinct_athletes(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(athletes_by_group.keys())
    for sport, year, estimate in estimates:
        assert estimate == pytest.approx(
            len(athletes_by_group[sport, year]), rel=0.05, abs=2
        )


def test_heavy_join_keys_finds_all_heavy_hitters_and_excludes_rare_keys(
    spark, results, data_dir
):
    exact_counts = Counter(
        (column, None if row.get(column) is None else str(row[column]))
        for row in results
        for column in sizing.KEY_COLUMNS
    )
    estimates = {
        row[:2]: row[2] for row in sizing.heavy_join_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= len(results) / 100
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= len(results) / 200
        assert estimate == pytest.approx(exact_counts[key], abs=len(results) / 200)


def test_scan_ranges_end_near_deciles_and_count_every_row(spark, results, data_dir):
    ids = sorted(
        row["result_id"] for row in results if row.get("result_id") is not None
    )
    ranges = sorted(sizing.balanced_scan_ranges(spark, data_dir).collect())
    assert [row.range_no for row in ranges] == list(range(1, 11))
    assert [row.after_id for row in ranges] == [
        None,
        *(row.upper_id for row in ranges[:-1]),
    ]
    assert ranges[-1].upper_id == ids[-1]
    cumulative_count = len(ids) - len(results)
    tolerance = len(ids) / 100 + 1
    for row in ranges:
        min_rank = bisect_left(ids, row.upper_id) + 1
        max_rank = bisect_right(ids, row.upper_id)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.range_no * len(ids) / 10 <= max_rank + tolerance
        )
        cumulative_count += row.row_count
        assert cumulative_count == max_rank
