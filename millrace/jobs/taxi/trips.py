"""Taxi trip cleaning, train/eval splitting, and basic reports and exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_sample, hash_split
from millrace.jobs.loading.files import export_query
from millrace.operators.aggregates import latency_stats
from millrace.operators.cleaning import Bounds, filter_by_bounds
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

LONGITUDES = Bounds(above=-78, below=-70)
LATITUDES = Bounds(above=37, below=45)

# Valid value ranges for a trip within the city.
QUALITY_BOUNDS = {
    "trip_distance": Bounds(above=0),
    "passenger_count": Bounds(above=0),
    "fare_amount": Bounds(at_least=2.5, below=200),
    "pickup_longitude": LONGITUDES,
    "dropoff_longitude": LONGITUDES,
    "pickup_latitude": LATITUDES,
    "dropoff_latitude": LATITUDES,
}

EXPORT_QUERY = """
    SELECT trip_id, pickup_datetime, date(pickup_datetime) AS pickup_date, passenger_count, trip_distance,
           CAST(fare_amount AS decimal(38, 9)) AS fare, payment_type = 'CRD' AS paid_by_card, company
    FROM {trips}
"""


def load_clean_trips(
    spark: SparkSession, data_dir: str, bounds: Mapping[str, Bounds] = QUALITY_BOUNDS
) -> DataFrame:
    """Load the trips within `bounds`, deduplicated by `trip_id`."""
    return filter_by_bounds(
        load_table(spark, data_dir, "taxi_trips"), bounds
    ).dropDuplicates(["trip_id"])


def pickup_time_key() -> Column:
    """Return the pickup time as a string, the hash key for all samples and splits. No model uses this precision."""
    return F.date_format("pickup_datetime", "yyyy-MM-dd HH:mm:ss")


def data_split() -> Column:
    """Assign each trip to "train" or "eval" with a deterministic 70/30 split."""
    return hash_split(pickup_time_key(), {"train": 70, "eval": 30})


def taxi_hash_sample_split(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, every_n: int = 10
) -> DataFrame:
    """Take a deterministic one-in-N sample of clean trips, split it 70/15/15 and export each split as CSV."""
    out = out or Workspace.fresh(spark)
    sampled = load_clean_trips(spark, data_dir).filter(
        hash_sample(pickup_time_key(), every_n)
    )
    phase = hash_split(
        pickup_time_key(), {"TRAIN": 70, "VALID": 15, "TEST": 15}, every_n
    )
    sample = checkpoint(
        sampled.select(
            "trip_id", phase.alias("phase"), "pickup_datetime", "fare_amount"
        )
    )
    export(sample, out.folder("taxi_sample"), "csv", by=["phase"])
    return sample


def typed_parquet_export(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Export the trips as Parquet with date, decimal and boolean columns, and read the files back."""
    output_dir = (out or Workspace.fresh(spark)).folder("trip_export")
    return export_query(
        spark, EXPORT_QUERY, output_dir, trips=load_table(spark, data_dir, "taxi_trips")
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency statistics for trip messages, from pickup time to publish time."""
    return latency_stats(
        load_table(spark, data_dir, "taxi_trips"), "pickup_datetime", "publish_time"
    )
