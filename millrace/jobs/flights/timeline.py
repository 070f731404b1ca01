"""Convert carrier-reported local times to UTC timestamps and flight events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import label_ranges
from millrace.functions.times import (
    hhmm_to_utc,
    utc_offset_at_midnight,
    next_day_if_before,
)
from millrace.jobs.flights.records import AIRPORT_SCHEMA, FLIGHT_SCHEMA
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import to_attribute_rows, to_stage_events
from millrace.plans.lineage import stored
from millrace.plans.shaping import spread
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export, read_csv, materialize_csv
from millrace.workspace import Workspace

# Fallback latitude, longitude and time zone for airports missing from the lookup table: the centre of the US.
DEFAULT_AIRPORT_LOCATION = (37.52, -92.17, "America/Chicago")

AIRPORT_KEYS = {"dep": "origin_airport_seq_id", "arr": "dest_airport_seq_id"}
LOCAL_TIME_COLUMNS = {
    "dep": ["crs_dep_time", "dep_time", "wheels_off"],
    "arr": ["wheels_on", "crs_arr_time", "arr_time"],
}
POST_DEPARTURE_COLUMNS = ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]

EVENT_TIME_COLUMNS = {
    "departed": "dep_time",
    "wheelsoff": "wheels_off",
    "arrived": "arr_time",
}
NEW_FIELDS_BY_EVENT = {
    "departed": ["carrier", "origin", "dest", "dep_time", "dep_delay"],
    "wheelsoff": ["taxi_out", "wheels_off"],
    "arrived": ["wheels_on", "taxi_in", "arr_time", "arr_delay", "diverted"],
}

# Delay bin edges in minutes, and labels for the bins below, between and above them.
DELAY_EDGES = [-10, 10, 20]
DELAY_NAMES = ["Early", "Ontime", "Delayed", "Late"]


def to_utc(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert local `hhmm` times to UTC timestamps, and add both airports' coordinates and UTC offsets.

    Supports batch and streaming input. All times use the offset in effect at the start of the flight date.
    Post-departure times that would precede the departure roll over to the next day.
    """
    for prefix, join_key in AIRPORT_KEYS.items():
        columns, offset_col = [
            f"{prefix}_lat",
            f"{prefix}_lon",
            f"{prefix}_zone",
        ], f"{prefix}_tzoffset"
        locations = airports.select(
            "airport_seq_id", "latitude", "longitude", "time_zone"
        ).toDF(join_key, *columns)
        flights = lookup_join(
            flights, locations, [join_key], dict(zip(columns, DEFAULT_AIRPORT_LOCATION))
        )
        flights = flights.withColumn(
            offset_col, utc_offset_at_midnight("fl_date", f"{prefix}_zone")
        ).drop(f"{prefix}_zone")
        flights = flights.withColumns(
            {
                column: hhmm_to_utc("fl_date", column, offset_col)
                for column in LOCAL_TIME_COLUMNS[prefix]
            }
        )
    return flights.withColumns(
        {
            column: next_day_if_before(column, "dep_time")
            for column in POST_DEPARTURE_COLUMNS
        }
    )


def correct_flight_files(
    spark: SparkSession,
    flight_files: str,
    airport_files: str,
    output_folder: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read raw flight and airport CSV files, and write the flights with UTC times and all other fields as CSV."""
    airports = read_csv(spark, airport_files, AIRPORT_SCHEMA, multiline=True)
    utc_flights = materialize_csv(
        spark,
        flight_files,
        FLIGHT_SCHEMA,
        lambda flights: to_utc(flights, airports),
        multiline,
    )
    export(utc_flights, output_folder, "csv")
    return utc_flights


def flight_lifecycle_events(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Write each flight's departed, wheels-off and arrived events, with only the fields available at event time."""
    out = out or Workspace.fresh(spark)
    fields = [column for columns in NEW_FIELDS_BY_EVENT.values() for column in columns]
    flights = to_utc(
        spread(load_table(spark, data_dir, "flights")),
        load_table(spark, data_dir, "airports"),
    )
    events = to_stage_events(
        flights, EVENT_TIME_COLUMNS, NEW_FIELDS_BY_EVENT, "event_name", "notify_time"
    )
    return replace_table(
        events.select("flight_id", "event_name", "notify_time", *fields),
        out.table("flight_events"),
    )


def flight_attribute_records(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    files: int = 10,
    compression: str = "gzip",
) -> DataFrame:
    """Export one JSON record per flight and attribute, with delays as bin labels, to the given number of files.

    Every line repeats the field names, so the files are compressed unless `compression` is "none". Flights are
    materialized and repartitioned in wide format, one row each, before being unpivoted.
    """
    out = out or Workspace.fresh(spark)
    attributes = {
        name.upper(): F.col(name) for name in ("carrier", "origin", "dest", "cancelled")
    }
    attributes |= {
        name.upper(): label_ranges(name, DELAY_EDGES, DELAY_NAMES)
        for name in ("dep_delay", "arr_delay")
    }

    def unpivot_attributes(flights: DataFrame) -> DataFrame:
        columns = {name: name for name in attributes}
        unpivoted = to_attribute_rows(
            flights, ["group_id", "start_time"], columns, "data_name", "data_value"
        )
        return unpivoted.select("group_id", "data_name", "data_value", "start_time")

    flights = to_utc(
        spread(load_table(spark, data_dir, "flights")),
        load_table(spark, data_dir, "airports"),
    )
    flights = flights.withColumnsRenamed(
        {"flight_id": "group_id", "dep_time": "start_time"}
    )
    flights = stored(
        flights.select(
            "group_id",
            "start_time",
            *[expr.alias(name) for name, expr in attributes.items()],
        )
    )
    export(
        unpivot_attributes(flights.repartition(files)),
        out.folder("flight_attributes"),
        "json",
        compression=compression,
    )
    return unpivot_attributes(flights)
