"""Fare regression and dispute classification models."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, Interaction, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.taxi.features import COORDINATE_COLUMNS, PICKUP_FEATURES
from millrace.jobs.taxi.trips import load_clean_trips, data_split
from millrace.ml.metrics import regression_metrics, rmse
from millrace.ml.scoring import LinearScorer, pipeline_scorer
from millrace.ml.training import (
    SEED,
    derive_features,
    fit_logistic,
    fit_on_expressions,
    save_model,
    tune,
)
from millrace.operators.aggregates import exact_quantiles
from millrace.operators.cleaning import Bounds
from millrace.operators.features import class_balance
from millrace.operators.joins import with_totals
from millrace.plans.lineage import checkpoint
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import literal_table
from millrace.workspace import Workspace

BASELINE_FARE_MODEL = LinearScorer(2.5, {"trip_distance": 2.5})
TUNING_GRID = [
    {"nbuckets": buckets, "penalty": penalty}
    for buckets in range(5, 11)
    for penalty in (0.001, 0.1)
]

DISPUTE_INPUT_BOUNDS = {
    "fare_amount": Bounds(above=0),
    "trip_distance": Bounds(above=0),
    "payment_type": Bounds(),
}
DISPUTE_FEATURES = [
    "fare_amount",
    "trip_distance",
    "ln(fare_amount)",
    "ln(trip_distance)",
]
DISPUTE_SCHEMA = """trip_id bigint, disputed int, probability double, positive_percent double, weight_pos double,
    weight_neg double, output_bias double"""


def grid_fare_pipeline(
    area: Mapping[str, Sequence[float]], nbuckets: int, penalty: float
) -> Pipeline:
    """Build a ridge regression pipeline that predicts fares from Euclidean distance and pickup and dropoff grid cells.

    `area` maps each coordinate column to the range to bucketize. Out-of-range values fall into the outermost buckets.
    """
    splits = [
        [-math.inf, *np.linspace(*area[name], nbuckets + 1)[1:-1], math.inf]
        for name in COORDINATE_COLUMNS
    ]
    bucket_columns = [f"{name}_bucket" for name in COORDINATE_COLUMNS]
    return Pipeline(
        stages=[
            derive_features({"dist": PICKUP_FEATURES["dist"]}),
            Bucketizer(
                inputCols=COORDINATE_COLUMNS,
                outputCols=bucket_columns,
                splitsArray=[sorted(set(s)) for s in splits],
            ),
            Interaction(inputCols=bucket_columns[:2], outputCol="pickup_cell"),
            Interaction(inputCols=bucket_columns[2:], outputCol="dropoff_cell"),
            VectorAssembler(
                inputCols=["dist", "pickup_cell", "dropoff_cell"], outputCol="features"
            ),
            LinearRegression(
                labelCol="fare_amount", regParam=penalty, elasticNetParam=0.0
            ),
        ]
    )


def taxi_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression metrics for a flat per-mile rate, the baseline that fare models should outperform."""
    scored = BASELINE_FARE_MODEL(load_clean_trips(spark, data_dir), "flat_fare")
    return regression_metrics(scored, "fare_amount", "flat_fare").withColumnRenamed(
        "examples", "num_trips"
    )


def taxi_fare_boosted_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees that predict the total fare at pickup, and score the held-out trips."""
    out = out or Workspace.fresh(spark)
    trips = (
        load_clean_trips(spark, data_dir)
        .filter("tolls_amount IS NOT NULL")
        .withColumn("data_split", data_split())
    )
    input_columns = [
        "trip_id",
        "data_split",
        "pickup_datetime",
        "passenger_count",
        *COORDINATE_COLUMNS,
    ]
    trips = checkpoint(
        trips.selectExpr(*input_columns, "fare_amount + tolls_amount AS total_fare")
    )
    gbt = GBTRegressor(
        labelCol="total_fare",
        maxIter=10,
        maxDepth=4,
        stepSize=0.25,
        minInstancesPerNode=5,
        seed=SEED,
    )
    features = [*PICKUP_FEATURES.values(), *COORDINATE_COLUMNS, "passenger_count"]
    model = fit_on_expressions(trips.filter("data_split = 'train'"), features, gbt)
    save_model(model, out.folder("models/boosted_fare"))
    scored = pipeline_scorer(model)(
        trips.filter("data_split = 'eval'"), "predicted_fare"
    )
    replace_table(
        regression_metrics(scored, "total_fare", "predicted_fare"),
        out.table("boosted_fare_metrics"),
    )
    return scored.select("trip_id", "total_fare", "predicted_fare")


def taxi_fare_tuning(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Grid search the ridge fare model's bucket count and L2 penalty, save the best model, and return all trials."""
    out = out or Workspace.fresh(spark)
    trips = checkpoint(
        load_clean_trips(spark, data_dir).select(
            data_split().alias("split"), "fare_amount", *COORDINATE_COLUMNS
        )
    )
    train = trips.filter("split = 'train'")
    validation = trips.filter("split = 'eval'")
    # Use percentiles rather than the full range, or outliers would stretch the grid until the city fell into one cell.
    area = dict(
        zip(
            COORDINATE_COLUMNS,
            train.approxQuantile(COORDINATE_COLUMNS, [0.01, 0.99], 0.001),
        )
    )
    trials = tune(
        train, validation, "fare_amount", partial(grid_fare_pipeline, area), TUNING_GRID
    )
    save_model(trials[0].model, out.folder("models/tuned_fare"))
    baseline_predictions = with_totals(
        validation, train.agg(F.avg("fare_amount").alias("mean_fare"))
    )
    baseline_rmse = baseline_predictions.agg(rmse("fare_amount", "mean_fare")).first()[
        0
    ]
    return literal_table(
        spark,
        [
            (*trial.parameters.values(), trial.rmse, baseline_rmse, trial is trials[0])
            for trial in trials
        ],
        "nbuckets int, penalty double, rmse double, baseline_rmse double, is_best boolean",
    )


def disputed_fare_weighted_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train a disputed-fare classifier on the earliest 80% of trips, and score the remaining trips.

    Disputes are rare, so both classes are given the same total weight. Returns an empty DataFrame if either class is
    missing from the training set.
    """
    out = out or Workspace.fresh(spark)
    trips = checkpoint(
        load_clean_trips(spark, data_dir, DISPUTE_INPUT_BOUNDS).selectExpr(
            "trip_id",
            "pickup_datetime",
            "fare_amount",
            "trip_distance",
            "int(payment_type = 'DIS') AS disputed",
        )
    )
    quintiles = exact_quantiles(
        trips.select(F.unix_micros("pickup_datetime").alias("micros")), [], "micros", 5
    )
    is_train = F.unix_micros("pickup_datetime") <= F.lit(
        quintiles.filter("boundary = 4").agg(F.min("micros")).first()[0]
    )
    class_stats = {
        row.disputed: row
        for row in class_balance(trips.filter(is_train), "disputed").collect()
    }
    if len(class_stats) < 2:
        return literal_table(spark, [], DISPUTE_SCHEMA)
    negative = class_stats[0]
    positive = class_stats[1]
    weight = F.when(F.col("disputed") == 1, positive.weight).otherwise(negative.weight)
    model = fit_logistic(
        trips.filter(is_train).withColumn("weight", weight),
        "disputed",
        DISPUTE_FEATURES,
        "weight",
    )
    save_model(model, out.folder("models/disputed_fare"))
    return pipeline_scorer(model)(trips.filter(~is_train), "probability").select(
        "trip_id",
        "disputed",
        "probability",
        F.lit(positive.percent).alias("positive_percent"),
        F.lit(positive.weight).alias("weight_pos"),
        F.lit(negative.weight).alias("weight_neg"),
        F.lit(math.log(positive.examples / negative.examples)).alias("output_bias"),
    )
