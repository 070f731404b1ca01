"""Flight on-time records: schemas, definitions shared by all flight jobs, and simple extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_split
from millrace.operators.reshape import unpivot_groups
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

FLIGHT_SCHEMA = """flight_id bigint, fl_date date, carrier string, fl_num string, origin_airport_seq_id bigint,
    origin string, dest_airport_seq_id bigint, dest string, crs_dep_time string, dep_time string, dep_delay double,
    taxi_out double, wheels_off string, wheels_on string, taxi_in double, crs_arr_time string, arr_time string,
    arr_delay double, cancelled string, cancellation_code string, diverted string, distance double"""
AIRPORT_SCHEMA = """airport_seq_id bigint, airport string, display_name string, latitude double, longitude double,
    time_zone string"""

ON_TIME_CONDITION = "arr_delay < 15"
COMPLETED_CONDITION = "cancelled = '0.00' AND diverted = '0.00'"

# Decision threshold: cancel a meeting when the traveller's on-time arrival probability is below this value.
CANCEL_THRESHOLD = 0.7
DECISIONS = ("cancel", "noncancel")

# Features available at take-off.
TAKEOFF_FEATURES = ["dep_delay", "taxi_out", "distance"]

MOVEMENT_FIELDS = ["airport", "planned_clock", "actual_clock", "delay", "taxi_minutes"]
MOVEMENT_SOURCE_COLUMNS = {
    "departure": ["origin", "crs_dep_time", "dep_time", "dep_delay", "taxi_out"],
    "arrival": ["dest", "crs_arr_time", "arr_time", "arr_delay", "taxi_in"],
}


def day_split() -> Column:
    """Assign flights to a 70/30 "train"/"eval" split. Split by date because same-day delays are correlated."""
    return hash_split("fl_date", {"train": 70, "eval": 30})


def is_train_day() -> Column:
    """Return whether a flight's date is in the training split."""
    return day_split() == "train"


def label_completed_flights(flights: DataFrame) -> DataFrame:
    """Return completed flights with non-null take-off features and arrival delay, adding the 0/1 label `ontime`."""
    valid_flights = flights.filter(COMPLETED_CONDITION).dropna(
        subset=[*TAKEOFF_FEATURES, "arr_delay"]
    )
    return valid_flights.withColumn("ontime", F.expr(f"int({ON_TIME_CONDITION})"))


def flight_train_days(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Write each date's training flag and flight count to a table, and export it as CSV."""
    out = out or Workspace.fresh(spark)
    daily_counts = (
        load_table(spark, data_dir, "flights")
        .groupBy("fl_date")
        .agg(F.count("*").alias("num_flights"))
    )
    days = daily_counts.select(
        "fl_date", is_train_day().alias("is_train_day"), "num_flights"
    )
    days = replace_table(days, out.table("train_days"))
    export(days, out.folder("train_days"), "csv")
    return days


def flight_random_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 20
) -> DataFrame:
    """Return a seeded random sample of flights for exploration.

    Sampling uses a seeded hash of the flight ID, so the result does not depend on input partitioning.
    """
    num_buckets = 2**32
    is_sampled = (
        F.pmod(F.xxhash64("flight_id", F.lit(seed)), F.lit(num_buckets))
        < fraction * num_buckets
    )
    sample = load_table(spark, data_dir, "flights").filter(is_sampled)
    return sample.select(
        "flight_id", "fl_date", "carrier", "distance", "dep_delay", "arr_delay"
    )


def flight_movements_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot flights into departure and arrival rows, dropping rows with missing times or delays."""
    groups = {
        movement: dict(zip(MOVEMENT_FIELDS, columns))
        for movement, columns in MOVEMENT_SOURCE_COLUMNS.items()
    }
    flights = load_table(spark, data_dir, "flights")
    movements = unpivot_groups(
        flights,
        ["flight_id", "fl_date"],
        "movement",
        groups,
        required=MOVEMENT_FIELDS[1:],
    )
    return movements.select("flight_id", "movement", "fl_date", *MOVEMENT_FIELDS)
