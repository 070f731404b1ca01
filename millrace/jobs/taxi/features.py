"""Feature engineering for fare models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import feature_cross
from millrace.functions.numeric import range_bucket
from millrace.jobs.taxi.trips import QUALITY_BOUNDS, load_clean_trips, data_split
from millrace.operators.cleaning import Bounds
from millrace.operators.features import encode, fit_moments, fit_vocabulary, standardize
from millrace.operators.joins import with_totals
from millrace.plans.lineage import cached
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace

COORDINATE_COLUMNS = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]
FILL_VALUES = {"trip_distance": 0, "passenger_count": 0, "company": ""}
SCALED_COLUMNS = {"trip_distance": "distance_z", "passenger_count": "passengers_z"}

# SQL expressions for the features available at pickup time. Coordinate differences and the distance are in degrees.
PICKUP_FEATURES = {
    "day_of_week": "dayofweek(pickup_datetime)",
    "hour_of_day": "hour(pickup_datetime)",
    "londiff": "pickup_longitude - dropoff_longitude",
    "latdiff": "pickup_latitude - dropoff_latitude",
    "dist": "hypot(pickup_longitude - dropoff_longitude, pickup_latitude - dropoff_latitude)",
}


def fit_transform_state(
    train: DataFrame, moment_table: str, vocabulary_table: str
) -> None:
    """Compute and store the means, standard deviations and company vocabulary of the training trips."""
    with cached(train.select(*FILL_VALUES).fillna(FILL_VALUES)) as imputed:
        replace_table(fit_moments(imputed, list(SCALED_COLUMNS)), moment_table)
        replace_table(fit_vocabulary(imputed, "company"), vocabulary_table)


def apply_transform_state(
    trips: DataFrame, moment_table: str, vocabulary_table: str
) -> DataFrame:
    """Fill missing values, then scale and encode `trips` with the state stored by `fit_transform_state`."""
    spark = trips.sparkSession
    scaled = standardize(
        trips.fillna(FILL_VALUES), spark.table(moment_table), SCALED_COLUMNS
    )
    return encode(scaled, "company", spark.table(vocabulary_table), "company_code")


def taxi_fare_features(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    bounds: Mapping[str, Bounds] = QUALITY_BOUNDS,
) -> DataFrame:
    """Store the total fare and the time and distance features of each clean trip."""
    out = out or Workspace.fresh(spark)
    trips = load_clean_trips(spark, data_dir, bounds)
    features = trips.withColumns(
        {name: F.expr(expr) for name, expr in PICKUP_FEATURES.items()}
    ).selectExpr(
        "trip_id",
        "fare_amount + tolls_amount AS total_fare",
        "day_of_week",
        "hour_of_day",
        "string(day_of_week * 24 + hour_of_day) AS day_hour",
        "londiff",
        "latdiff",
        "dist",
        "passenger_count",
    )
    return replace_table(features, out.table("fare_features"))


def taxi_fitted_transform(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Fit scaling and a company vocabulary on the training trips, store them, and apply them to all trips."""
    out = out or Workspace.fresh(spark)
    state_tables = out.table("trip_moments"), out.table("company_vocabulary")
    trips = load_table(spark, data_dir, "taxi_trips")
    trips = trips.select(
        "trip_id", data_split().alias("data_split"), *FILL_VALUES
    ).distinct()
    fit_transform_state(trips.filter("data_split = 'train'"), *state_tables)
    return apply_transform_state(trips, *state_tables).select(
        "trip_id", "data_split", *SCALED_COLUMNS.values(), "company_code"
    )


def taxi_feature_crosses(
    spark: SparkSession, data_dir: str, buckets: int = 10
) -> DataFrame:
    """Bucketize the coordinates of clean trips and build location, route and time feature crosses."""
    trips = load_clean_trips(spark, data_dir).select(
        "trip_id", "pickup_datetime", *COORDINATE_COLUMNS
    )
    ranges = trips.selectExpr(
        *[
            f"{agg}({name}) AS {agg}_{name}"
            for name in COORDINATE_COLUMNS
            for agg in ("min", "max")
        ]
    )
    bucketed = with_totals(trips, ranges).withColumns(
        {
            name: range_bucket(name, f"min_{name}", f"max_{name}", buckets - 1)
            for name in COORDINATE_COLUMNS
        }
    )
    return bucketed.select(
        "trip_id",
        feature_cross("pickup_latitude", "pickup_longitude").alias("pickup_cell"),
        feature_cross("dropoff_latitude", "dropoff_longitude").alias("dropoff_cell"),
        feature_cross(*COORDINATE_COLUMNS, buckets=buckets**4).alias("route_bucket"),
        feature_cross(
            F.dayofweek("pickup_datetime"), F.hour("pickup_datetime"), buckets=7 * 24
        ).alias("time_bucket"),
    )
