"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from medalake.domain import BIO, RESULTS
from medalake.plans import models
from medalake.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.datasets import make_dataframe, write_dataset

WEIGHT_OFFSET_KG_BY_SPORT = {"Judo": 12, "Rowing": 0, "Running": -10}


@pytest.fixture(scope="module")
def league_dir(awkward, tmp_path_factory):
    """Write synthetic data where sport predicts weight and country predicts medals, plus edge cases."""
    rng = random.Random(2)
    bio = list(awkward[BIO])
    results = list(awkward[RESULTS])
    result_id = 100
    while len(bio) < 3000:
        result_id = result_id + 1
        sport = rng.choice(list(WEIGHT_OFFSET_KG_BY_SPORT))
        countries = rng.choices(["XAA", "XBB", "XCC"], k=rng.choice([5, 10, 30]))
        countries.sort(key=lambda country: rng.random() - (country == "XAA") / 2)
        for position, country in enumerate(countries):
            athlete_id = len(bio)
            height = rng.randint(155, 200)
            weight = round(
                height - 105 + WEIGHT_OFFSET_KG_BY_SPORT[sport] + rng.gauss(0, 3)
            )
            medal = ["Gold", "Silver", "Bronze", None][min(position, 3)]
            bio.append(
                {"athlete_id": athlete_id, "height": str(height), "weight": str(weight)}
            )
            results.append(
                {"result_id": result_id, "athlete_id": athlete_id, "sport": sport}
                | {"medal": medal, "country_noc": country}
            )
    return write_dataset(
        tmp_path_factory.mktemp("league"), **{BIO: bio, RESULTS: results}
    )


@pytest.fixture(params=["league_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def _log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def _roc_auc(scores, labels):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_weight_model_outperforms_height_only_linear_baseline(spark, data_dir):
    athletes = models.impute_missing_weight(spark, data_dir).toPandas()
    assert athletes.athlete_id.is_unique
    assert athletes.predicted_weight.between(25, 220).all()
    assert athletes.held_out.equals(athletes.athlete_id % 5 == 0)
    labeled = athletes.dropna()
    train = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    baseline = np.polyval(np.polyfit(train.height, train.weight, 1), holdout.height)
    assert _rmse(holdout.predicted_weight, holdout.weight) <= 0.95 * _rmse(
        baseline, holdout.weight
    )


def test_weight_model_learns_per_sport_effects_at_high_cardinality(spark):
    athletes_df = spark.range(7500).toDF("athlete_id")
    sport = F.floor(F.col("athlete_id") / 5)
    null_cols = dict.fromkeys(["sex", "born"], F.lit(None).cast("string"))
    bio_df = athletes_df.withColumns(
        null_cols | {"height": F.lit("180"), "weight": (50 + sport % 60).cast("string")}
    )
    results_df = athletes_df.withColumn("sport", sport.cast("string"))
    holdout = models.predict_weights(bio_df, results_df).where("held_out").toPandas()
    assert len(holdout) == 1500
    assert (holdout.predicted_weight - holdout.weight).abs().max() < 1


def test_holdout_weights_do_not_leak_into_predictions(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    modified_bio_df = data.bio.withColumn(
        "weight", F.expr("if(athlete_id % 5 = 0, '219', weight)")
    )
    assert_same_rows(
        models.predict_weights(modified_bio_df, data.results).drop("weight"),
        models.predict_weights(data.bio, data.results).drop("weight"),
    )


@pytest.mark.parametrize(
    "athlete_id", [5, 6], ids=["nobody to learn from", "one to learn from"]
)
def test_predict_weights_handles_single_athlete(spark, athlete_id):
    rows = [
        {"athlete_id": athlete_id, "height": height, "weight": "80"}
        for height in ("180", "1800")
    ]
    bio_df = make_dataframe(spark, BIO, rows)
    results_df = make_dataframe(spark, RESULTS, [])
    (athlete,) = models.predict_weights(bio_df, results_df).collect()
    assert athlete.height == 180
    assert 60 < athlete.predicted_weight < 90


def test_medal_model_outperforms_base_rate(spark, data_dir):
    entries = models.medal_probability(spark, data_dir).toPandas()
    expected_keys_df = (
        Dataset(spark, data_dir)
        .results.select("result_id", "athlete_id")
        .dropna()
        .distinct()
    )
    assert_same_rows(list(zip(entries.result_id, entries.athlete_id)), expected_keys_df)
    assert entries.probability.between(0, 1, inclusive="neither").all()
    assert entries.held_out.equals(entries.result_id % 5 == 0)
    holdout = entries[entries.held_out]
    base_rate = entries.won[~entries.held_out].mean()
    assert _roc_auc(holdout.probability, holdout.won) >= 0.65
    assert _log_loss(holdout.probability, holdout.won) < _log_loss(
        base_rate, holdout.won
    )


def test_positions_and_holdout_medals_do_not_leak_into_predictions(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    overrides = {
        "medal": F.expr("if(result_id % 5 = 0, 'Gold', medal)"),
        "pos": F.lit("1"),
    }
    assert_same_rows(
        models.predict_medals(data.results.withColumns(overrides), data.bio).drop(
            "won"
        ),
        models.predict_medals(data.results, data.bio).drop("won"),
    )


@pytest.mark.parametrize(
    "result_id", [5, 6], ids=["nothing to learn from", "only winners"]
)
def test_predict_medals_handles_single_entry(spark, result_id):
    results_df = make_dataframe(
        spark, RESULTS, [{"result_id": result_id, "athlete_id": 2, "medal": " GOLD"}]
    )
    (entry,) = models.predict_medals(
        results_df, make_dataframe(spark, BIO, [])
    ).collect()
    assert entry.won
    assert 0 < entry.probability < 1


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_physique_clusters_converge_and_are_tighter_than_height_bins(
    spark, request, dataset
):
    athletes = models.physique_clusters(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    athletes = athletes.sort_values(["height", "athlete_id"])
    stddevs = athletes[["height", "weight"]].to_numpy().std(axis=0)
    points = athletes[["height", "weight"]].to_numpy() / stddevs
    assigned_centroids = (
        athletes[["center_height", "center_weight"]].to_numpy() / stddevs
    )
    assert set(athletes.cluster_no) == set(range(6))

    distances = np.linalg.norm(
        points[:, None] - np.unique(assigned_centroids, axis=0), axis=2
    )
    assert np.allclose(
        np.linalg.norm(points - assigned_centroids, axis=1), distances.min(axis=1)
    )
    for cluster_no in range(6):
        in_cluster = (athletes.cluster_no == cluster_no).to_numpy()
        assert (
            np.linalg.norm(
                points[in_cluster].mean(axis=0) - assigned_centroids[in_cluster][0]
            )
            <= 0.05
        )
    baseline_sse = sum(
        ((height_bin - height_bin.mean(axis=0)) ** 2).sum()
        for height_bin in np.array_split(points, 6)
    )
    assert ((points - assigned_centroids) ** 2).sum() <= baseline_sse


@pytest.mark.parametrize(
    ("weights", "clusters"),
    [
        ([70, 70], 1),
        ([70, 70, 71, 90], 3),
        ([25, 220, *(70 + step / 1e4 for step in range(5))], 6),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, weights, clusters):
    rows = [
        {"athlete_id": athlete_id, "height": "180.1", "weight": str(weight)}
        for athlete_id, weight in enumerate(weights)
    ]
    assignments = models.cluster_physiques(make_dataframe(spark, BIO, rows)).collect()
    assert {row.cluster_no for row in assignments} == set(range(clusters))
