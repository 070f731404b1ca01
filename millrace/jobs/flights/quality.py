"""Data quality checks for the columns that the flight models depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.flights.records import TAKEOFF_FEATURES, is_train_day
from millrace.operators.profiling import (
    InferredSchema,
    infer_schema,
    profile_columns,
    validate_against,
)
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace

# The set of small carriers changes over time, so allow some unseen values. Every other domain must cover all values.
MIN_DOMAIN_FRACTION = {"carrier": 0.9}


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model input column: counts, range, mean, standard deviation and mode."""
    return profile_columns(
        load_table(spark, data_dir, "flights"),
        numbers=["dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance"],
        texts=["carrier", "origin", "dest", "cancellation_code"],
    )


def flight_schema_anomalies(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Store the schema inferred from the training days, and report schema violations on the held-out days."""
    out = out or Workspace.fresh(spark)
    flights = load_table(spark, data_dir, "flights")
    inferred_schema = infer_schema(
        flights.filter(is_train_day()),
        TAKEOFF_FEATURES,
        ["carrier", "origin", "dest", "cancelled"],
    )
    stored_schema = InferredSchema(
        replace_table(inferred_schema.columns, out.table("flight_schema")),
        replace_table(inferred_schema.domains, out.table("flight_domains")),
    )
    return validate_against(
        flights.filter(~is_train_day()), stored_schema, MIN_DOMAIN_FRACTION
    )


def airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and flight references per airport code and version. A zero marks an unlisted or unused airport."""
    listings = load_table(spark, data_dir, "airports").selectExpr(
        "airport", "airport_seq_id", "true AS is_listing"
    )
    references = load_table(spark, data_dir, "flights").selectExpr(
        "stack(2, origin, origin_airport_seq_id, false, dest, dest_airport_seq_id, false)"
    )
    by_version = listings.union(references).groupBy("airport", "airport_seq_id")
    return by_version.agg(
        F.expr("count_if(is_listing) AS num_listings"),
        F.expr("count_if(NOT is_listing) AS num_uses"),
    )
