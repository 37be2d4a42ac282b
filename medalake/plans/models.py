"""Models for weight imputation, medal prediction and body type clustering.

IDs divisible by five are held out from training so that each model can be evaluated. Holdout rows
still receive predictions.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.domain import MEASURE_COLUMNS, MEDALS, PLAUSIBLE_RANGES
from medalake.functions.aggregates import weighted_mode
from medalake.functions.measures import body_mass_index, plausible
from medalake.functions.text import normalized
from medalake.operators.cleaning import require_present
from medalake.operators.joins import skew_join
from medalake.operators.kmeans import fit_centers, nearest_center
from medalake.operators.skew import HotKeys
from medalake.plans.common import has_medal
from medalake.sources.dataset import Dataset
from medalake.workspace import cached, materialize

HOLDOUT_MODULUS = 5
NUM_BODY_TYPES = 6

# Centers and scales for the features. The centers also serve as defaults for missing values.
_TYPICAL_HEIGHT, _HEIGHT_STEP = 175, 10
_TYPICAL_BMI, _BMI_STEP = 22.5, 3

# Spark's solvers require an iteration limit. Set it high enough that only tolerance stops them.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-6}

_WEIGHT_NUMBERS = ["linear", "squared"]
_WEIGHT_LABELS = ["sex", "decade", "sport"]
_MEDAL_NUMERIC_FEATURES = ["field_odds", "tallness", "heaviness"]
_MEDAL_CATEGORICAL_FEATURES = ["country", "sport", "sex", "is_team"]
_MIN_PROBABILITY = 1e-4
_MAX_BASELINE_PROBABILITY = 0.97

# Maximum distance, in standard deviations, between a cluster's center and the mean of its points.
_CENTER_TOLERANCE = 0.01


def _is_held_out(key: str) -> Column:
    return F.col(key) % HOLDOUT_MODULUS == 0


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def _scaled_height() -> Column:
    return (F.col("height") - _TYPICAL_HEIGHT) / _HEIGHT_STEP


def _as_categorical(names: list[str]) -> list[Column]:
    """Convert columns to non-null, non-empty strings so missing values form their own category."""
    return [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")).alias(name)
        for name in names
    ]


def _build_sparse_pipeline(
    estimator: Estimator, numeric_cols: list[str], categorical_cols: list[str]
) -> Pipeline:
    """Build a pipeline over numeric features and one-hot encoded categories of any cardinality."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("place", "flags")
    )
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=index_cols,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    return Pipeline(stages=[indexer, encoder, assembler, estimator])


def build_athlete_profiles(bio: DataFrame) -> DataFrame:
    """Return one row per athlete with their maximum plausible measures, sex and birth decade."""
    return (
        require_present(bio, ["athlete_id"])
        .groupBy("athlete_id")
        .agg(
            *(F.max(plausible(name)).alias(name) for name in MEASURE_COLUMNS),
            F.min(F.regexp_substr(F.lower("sex"), F.lit(r"\p{L}+"))).alias("sex"),
            F.min(F.regexp_substr("born", F.lit(r"\d{3}(?=\d)"))).alias("decade"),
        )
    )


def _build_weight_features(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Build one row of weight model features per athlete with a known height."""
    main_sports = (
        results.groupBy("athlete_id", normalized("sport").alias("sport"))
        .count()
        .groupBy("athlete_id")
        .agg(weighted_mode("sport", "count").alias("sport"))
    )
    return (
        require_present(build_athlete_profiles(bio), ["height"])
        .join(main_sports, "athlete_id", "left")
        .select(
            "athlete_id",
            *MEASURE_COLUMNS,
            _is_held_out("athlete_id").alias("held_out"),
            _scaled_height().alias("linear"),
            (_scaled_height() ** 2).alias("squared"),
            *_as_categorical(_WEIGHT_LABELS),
        )
    )


def predict_weights(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Predict the weight of every athlete with a known height using ridge regression.

    The features are height, height squared, sex, birth decade and main sport. Athletes with
    identical features are aggregated into one weighted row, which bounds the training set size.
    If the training set is empty, predictions fall back to the weight implied by a typical BMI.
    """
    athletes = materialize(_build_weight_features(bio, results))
    training = require_present(athletes, ["weight"]).filter(~F.col("held_out"))
    if training.isEmpty():
        scored = athletes.withColumn(
            "prediction", _TYPICAL_BMI * (F.col("height") / 100) ** 2
        )
    else:
        ridge = LinearRegression(
            weightCol="count", solver="l-bfgs", regParam=0.05, **_CONVERGENCE_PARAMS
        )
        pipeline = _build_sparse_pipeline(ridge, _WEIGHT_NUMBERS, _WEIGHT_LABELS)
        grouped = training.groupBy(*_WEIGHT_NUMBERS, *_WEIGHT_LABELS)
        samples = materialize(
            grouped.agg(F.avg("weight").alias("label"), F.count("*").alias("count"))
        )
        scored = pipeline.fit(samples).transform(athletes)
    predicted = _clamp(F.col("prediction"), *PLAUSIBLE_RANGES["weight"])
    return scored.select(
        "athlete_id", *MEASURE_COLUMNS, "held_out", predicted.alias("predicted_weight")
    )


def _count_competitors(entries: DataFrame) -> DataFrame:
    """Count competitors per contest as ``rivals``: countries in team contests, else athletes."""
    is_team_contest = F.count_if("is_team") * 2 > F.count("*")
    num_competitors = F.when(is_team_contest, F.count_distinct("country")).otherwise(
        F.count("*")
    )
    return entries.groupBy("result_id").agg(
        F.greatest(num_competitors, F.lit(1)).alias("rivals")
    )


def _build_medal_features(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Build one row per contest and athlete with the outcome and pre-contest features."""
    entries = materialize(
        require_present(results, ["result_id", "athlete_id"])
        .groupBy("result_id", "athlete_id")
        .agg(
            F.max(has_medal()).alias("won"),
            F.min(normalized("sport")).alias("sport"),
            F.min(normalized("country_noc")).alias("country"),
            F.max("is_team").alias("is_team"),
        )
    )
    enriched = entries
    for key, lookup in ("result_id", _count_competitors(entries)), (
        "athlete_id",
        build_athlete_profiles(bio),
    ):
        enriched = skew_join(
            enriched, lookup, [key], "left", hot=HotKeys(entries, [key])
        )
    baseline_prob = _clamp(
        len(MEDALS) / F.col("rivals"), _MIN_PROBABILITY, _MAX_BASELINE_PROBABILITY
    )
    scaled_bmi = (body_mass_index("height", "weight") - _TYPICAL_BMI) / _BMI_STEP
    return enriched.select(
        "result_id",
        "athlete_id",
        "won",
        *_as_categorical(_MEDAL_CATEGORICAL_FEATURES),
        _is_held_out("result_id").alias("held_out"),
        baseline_prob.alias("even_chance"),
        F.log(baseline_prob / (1 - baseline_prob)).alias("field_odds"),
        F.zeroifnull(F.rint(_scaled_height())).alias("tallness"),
        F.zeroifnull(F.rint(scaled_bmi)).alias("heaviness"),
    )


def predict_medals(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Predict each entry's medal probability using logistic regression.

    The main feature is the log-odds of a medal in a random draw among the competitors; country,
    sport, sex and physique adjust it. To avoid target leakage, no feature uses medals or placings.
    All features are discrete, so training uses one weighted row per feature and label combination.
    """
    entries = _build_medal_features(results, bio)
    label = F.col("won").cast("double").alias("label")
    grouped = entries.filter(~F.col("held_out")).groupBy(
        *_MEDAL_NUMERIC_FEATURES, *_MEDAL_CATEGORICAL_FEATURES, label
    )
    training = materialize(grouped.count())
    if training.isEmpty():
        scored = entries.withColumn("chance", F.col("even_chance"))
    else:
        logistic = LogisticRegression(
            weightCol="count", regParam=0.002, **_CONVERGENCE_PARAMS
        )
        model = _build_sparse_pipeline(
            logistic, _MEDAL_NUMERIC_FEATURES, _MEDAL_CATEGORICAL_FEATURES
        ).fit(training)
        medal_prob = vector_to_array(F.col("probability"))[1]
        scored = model.transform(entries).withColumn("chance", medal_prob)
    probability = _clamp(F.col("chance"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return scored.select(
        "result_id", "athlete_id", "won", "held_out", probability.alias("probability")
    )


def cluster_physiques(bio: DataFrame, k: int = NUM_BODY_TYPES) -> DataFrame:
    """Cluster athletes with both measures using k-means on standardized height and weight."""
    athletes = build_athlete_profiles(bio).select("athlete_id", *MEASURE_COLUMNS)
    athletes = materialize(require_present(athletes, MEASURE_COLUMNS))
    stddevs, spans = athletes.agg(
        F.array(*map(F.stddev_pop, MEASURE_COLUMNS)),
        F.array(*(F.zeroifnull(F.max(name) - F.min(name)) for name in MEASURE_COLUMNS)),
    ).first()
    scales = [stddev if span else 1.0 for stddev, span in zip(stddevs, spans)]
    extent = max(span / scale for span, scale in zip(spans, scales))
    coords = {
        axis: F.col(name) / scale
        for axis, name, scale in zip("xy", MEASURE_COLUMNS, scales)
    }
    scaled = athletes.withColumns(coords)
    with cached(scaled.groupBy("x", "y").agg(F.count("*").alias("weight"))) as points:
        centers = fit_centers(points, k, extent, _CENTER_TOLERANCE)
    center = F.lit((centers * scales).tolist())[F.col("cluster_no")]
    assigned = scaled.select(
        "athlete_id", *MEASURE_COLUMNS, nearest_center(centers).alias("cluster_no")
    )
    return assigned.withColumns(
        {"center_height": center[0], "center_weight": center[1]}
    )


def impute_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a weight for every athlete with a height, for imputing missing or invalid values."""
    data = Dataset(spark, data_dir)
    return predict_weights(data.bio, data.results)


def medal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entry's medal probability from competitor count, country, sport and physique."""
    data = Dataset(spark, data_dir)
    return predict_medals(data.results, data.bio)


def physique_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each athlete with a height and weight to the nearest of six body type clusters."""
    return cluster_physiques(Dataset(spark, data_dir).bio)
