"""Station-level tables and reports. Readings are in tenths of a degree Celsius or of a millimetre."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.geo import great_circle_km
from millrace.operators.ranking import max_row_per_key, top_k
from millrace.operators.reshape import pivot_elements
from millrace.operators.series import cumulative_to_delta_sql
from millrace.plans.lineage import checkpoint
from millrace.sources.catalog import define_view, read_wildcard_tables, snapshot_view
from millrace.sources.datasets import load_table, table_sql_reference
from millrace.sources.files import export, read_csv
from millrace.workspace import Workspace

READING_SCHEMA = """station_id string, obs_date date, element_code string, obs_value double, qflag string,
    latitude double, longitude double"""
DAILY_ELEMENTS = {"PRCP": "prcp", "TMIN": "tmin", "TMAX": "tmax"}

GAUGE_COLUMN_COMMENTS = {
    "station_id": "The station that owns the storage gauge",
    "obs_date": "The day of the reading",
    "running_total": "The gauge's greatest total that day, in tenths of a millimetre",
    "daily_change": "The change since the station's previous reading; negative after a correction",
    "latest_total": "The total on the station's last day",
    "is_latest": "Whether this is the station's last day",
}


def aggregate_station_days(readings: DataFrame, **extra_aggs) -> DataFrame:
    """Pivot unflagged readings to one row per station and day: `prcp` in millimetres, `tmin` and `tmax` in Celsius."""
    valid_readings = readings.filter("qflag IS NULL")
    scaled_value = F.col("obs_value") / 10
    return pivot_elements(
        valid_readings,
        ["station_id", "obs_date"],
        "element_code",
        scaled_value,
        DAILY_ELEMENTS,
        **extra_aggs,
    )


def summarize_station_weather(station_days: DataFrame) -> DataFrame:
    """Compute each station's record low and high in Fahrenheit and its total precipitation.

    Expects the output of `aggregate_station_days`.
    """
    days_with_readings = station_days.dropna(
        "all", subset=list(DAILY_ELEMENTS.values())
    )
    return days_with_readings.groupBy("station_id").agg(
        F.expr("min(tmin) * 1.8 + 32 AS record_low"),
        F.expr("max(tmax) * 1.8 + 32 AS record_high"),
        F.expr("sum(prcp) AS total_precip"),
    )


def export_weather_records(
    spark: SparkSession,
    reading_files: str,
    output_folder: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read headerless CSV readings and write each station's weather summary as one JSON object.

    Rows with the wrong number of fields are quarantined in `<output_folder>_rejects`.
    """
    write_rejects = partial(
        export, folder=f"{output_folder.rstrip('/')}_rejects", file_format="text"
    )
    readings = read_csv(
        spark, reading_files, READING_SCHEMA, multiline=multiline, rejects=write_rejects
    )
    summary = checkpoint(summarize_station_weather(aggregate_station_days(readings)))
    export(summary, output_folder, "json", ignoreNullFields=False)
    return summary


def pivot_yearly_tables(
    spark: SparkSession, wildcard: str, first_suffix: str
) -> DataFrame:
    """Run `aggregate_station_days` on yearly tables from `first_suffix` onward, marking days with any weather type."""
    readings = read_wildcard_tables(
        spark, wildcard, F.col("table_suffix") >= first_suffix
    )
    has_weather = F.bool_or(F.col("element_code").startswith("WT"))
    station_days = aggregate_station_days(
        readings, table_suffix=F.max("table_suffix"), has_weather=has_weather
    )
    return station_days.select(
        "station_id",
        "obs_date",
        "table_suffix",
        *DAILY_ELEMENTS.values(),
        "has_weather",
    )


def running_totals_to_daily(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Convert storage gauges' running totals to daily deltas.

    Creates daily and latest-reading views, and snapshots each to a table with table and column comments.
    """
    out = out or Workspace.fresh(spark)
    totals_subquery = f"""(
        SELECT station_id, obs_date, max(obs_value) AS running_total FROM {table_sql_reference(data_dir, "station_readings")}
        WHERE element_code = 'PACC' AND qflag IS NULL AND obs_value IS NOT NULL GROUP BY ALL)"""
    daily_query = cumulative_to_delta_sql(
        totals_subquery, "station_id", "obs_date", "running_total"
    )
    latest_query = f"SELECT * FROM {out.table('gauge_daily_view')} WHERE is_latest"
    for name, query, description in (
        ("gauge_daily", daily_query, "Daily changes of each storage gauge"),
        ("gauge_latest", latest_query, "The latest reading of each storage gauge"),
    ):
        view = out.table(f"{name}_view")
        define_view(spark, view, query, description)
        snapshot_view(spark, view, out.table(name), description, GAUGE_COLUMN_COMMENTS)
    return spark.table(out.table("gauge_daily"))


def nearest_stations(
    spark: SparkSession,
    data_dir: str,
    latitude: float = 42.0,
    longitude: float = -87.9,
    k: int = 1000,
) -> DataFrame:
    """Return the `k` stations nearest to a point, using each station's last known location."""
    locations = load_table(spark, data_dir, "station_readings").select(
        "station_id", "obs_date", "latitude", "longitude"
    )
    latest_locations = max_row_per_key(
        locations.dropna(), ["station_id"], ["obs_date", "latitude", "longitude"]
    ).drop("obs_date")
    distance = great_circle_km(
        "latitude", "longitude", F.lit(latitude), F.lit(longitude)
    )
    return top_k(
        latest_locations.withColumn("dist_km", distance),
        ["dist_km", "station_id"],
        k,
        "distance_rank",
    )
