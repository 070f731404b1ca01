"""Streaming jobs over incoming flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import is_hhmm
from millrace.jobs.flights.evaluation import DEFAULT_ONTIME_MODEL
from millrace.jobs.flights.records import (
    COMPLETED_CONDITION,
    FLIGHT_SCHEMA,
    ON_TIME_CONDITION,
)
from millrace.jobs.flights.timeline import to_utc
from millrace.ml.scoring import Scorer
from millrace.operators.aggregates import conditional_rate
from millrace.operators.custom import SqlAggregate
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import max_row_per_key
from millrace.operators.reshape import stack
from millrace.sources.catalog import define_view
from millrace.sources.datasets import load_table, table_path_pattern
from millrace.sources.files import export, read_csv
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    append_stream,
    for_each_batch,
    latest_revisions,
    live_rows_sql,
    read_sink,
    write_revisions,
)
from millrace.streaming.sources import stream_table, watch_files
from millrace.streaming.windows import SlidingPanes
from millrace.workspace import Workspace

LATE_SHARE_SCHEMA = (
    "fl_date date, num_flights bigint, num_late bigint, late_ratio double"
)
AIRPORT_WINDOW_KEY = ["airport", "window_start"]
COORDINATE_COLUMNS = ["latitude", "longitude"]

DELAY_AGGREGATE = SqlAggregate(
    add="""struct(count(*) AS flights, sum(dep_delay) AS dep_minutes, count(dep_delay) AS departures,
                  sum(arr_delay) AS arr_minutes, count(arr_delay) AS arrivals)""",
    merge="""struct(sum(state.flights) AS num_flights,
                    try_divide(sum(state.dep_minutes), sum(state.departures)) AS dep_delay,
                    try_divide(sum(state.arr_minutes), sum(state.arrivals)) AS arr_delay)""",
)
LATEST_WINDOWS_QUERY = """
    SELECT airport, latest.* FROM (
        SELECT airport, max_by(struct(* EXCEPT (airport, batch_id)), struct(window_start, batch_id)) AS latest
        FROM {revisions} GROUP BY airport)
"""


def report_late_share(
    spark: SparkSession,
    flight_files: str,
    output_folder: str,
    options: StreamOptions | None = None,
) -> StreamingQuery | None:
    """Write daily late-arrival rates as CSV, in batch mode or, with `options`, whenever new Parquet files arrive."""

    def compute_late_share(flights: DataFrame) -> DataFrame:
        arrivals = flights.filter("arr_delay IS NOT NULL")
        is_late = ~F.expr(ON_TIME_CONDITION)
        return conditional_rate(
            arrivals, ["fl_date"], is_late, ("num_flights", "num_late", "late_ratio")
        )

    def write_batch(daily_rates: DataFrame, _batch_id: int = 0) -> None:
        export(daily_rates, output_folder, "csv", shards=1)

    if options is None:
        return write_batch(
            compute_late_share(spark.read.schema(FLIGHT_SCHEMA).parquet(flight_files))
        )
    return for_each_batch(
        compute_late_share(watch_files(spark, flight_files, FLIGHT_SCHEMA)),
        write_batch,
        options,
        "complete",
    )


def publish_airport_delays(
    flights: DataFrame,
    airports: DataFrame,
    table: str,
    view_name: str,
    options: StreamOptions,
    window_seconds: int = 3600,
) -> StreamingQuery:
    """Write revisions of each airport's flight count and mean delays over sliding windows with 50% overlap.

    The view `view_name` shows each airport's latest window and coordinates. Partial aggregates per half window are
    stored in `<table>_panes`, so arbitrarily late data is included and no window state is held in memory.
    """
    panes = SlidingPanes(
        window_seconds, window_seconds / 2, DELAY_AGGREGATE, "delays", ["airport"]
    )
    coordinates = max_row_per_key(airports, ["airport"], ["airport_seq_id"]).select(
        "airport", *COORDINATE_COLUMNS
    )

    def process_batch(movements: DataFrame, batch_id: int) -> None:
        windows = panes.revise(
            movements, "moved_at", f"{table}_panes", batch_id, "week"
        )
        enriched = lookup_join(
            windows.select(*AIRPORT_WINDOW_KEY, "delays.*"), coordinates, ["airport"]
        )
        write_revisions(enriched, table, batch_id, AIRPORT_WINDOW_KEY)
        view_sql = LATEST_WINDOWS_QUERY.format(revisions=live_rows_sql(table, batch_id))
        # Streams run in a cloned session, so the caller's cached file listing may be stale after a batch replay.
        flights.sparkSession.catalog.refreshTable(table)
        define_view(
            movements.sparkSession,
            view_name,
            view_sql,
            "The latest delays at each airport",
        )

    utc_flights = to_utc(flights, airports)
    departures = utc_flights.selectExpr(
        "origin AS airport", "dep_time AS moved_at", "dep_delay"
    )
    arrivals = utc_flights.selectExpr(
        "dest AS airport", "arr_time AS moved_at", "arr_delay"
    )
    return for_each_batch(
        departures.unionByName(arrivals, allowMissingColumns=True),
        process_batch,
        options,
    )


def score_flight_events(
    flights: DataFrame, model: Scorer, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append an `ontime` value per event: the predicted probability for take-offs, the actual outcome for arrivals.

    The value is null for cancelled and diverted flights. An arrival without a recorded delay counts as on time.
    """
    outcome = F.expr(f"double(coalesce({ON_TIME_CONDITION}, true))")
    events = [
        {
            "event_name": F.lit("wheelsoff"),
            "happened": is_hhmm("wheels_off"),
            "value": "chance",
        },
        {
            "event_name": F.lit("arrived"),
            "happened": is_hhmm("arr_time"),
            "value": outcome,
        },
    ]
    scored = stack(
        model(flights, "chance"), ["flight_id", "cancelled", "diverted"], events
    ).filter("happened")
    predictions = scored.selectExpr(
        "flight_id", "event_name", f"IF({COMPLETED_CONDITION}, value, NULL) AS ontime"
    )
    return append_stream(predictions, table, options)


def stream_daily_late_share(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Ingest flight files added since the last run, and return daily late-arrival rates."""
    out = out or Workspace.fresh(spark)
    folder = out.folder("late_share")
    report_late_share(
        spark, table_path_pattern(data_dir, "flights"), folder, out.stream("late_share")
    ).awaitTermination()
    return read_csv(spark, folder, LATE_SHARE_SCHEMA)


def stream_airport_delays(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream flights to update the live delay view, and return mean delays per airport and one-hour sliding window."""
    out = out or Workspace.fresh(spark)
    flights = stream_table(spark, data_dir, "flights", spread=True)
    airports = load_table(spark, data_dir, "airports")
    table = out.table("airport_delays")
    view_name = out.table("delay_board")
    options = out.stream("airport_delays")
    publish_airport_delays(
        flights, airports, table, view_name, options
    ).awaitTermination()
    return latest_revisions(spark, table, AIRPORT_WINDOW_KEY).drop(*COORDINATE_COLUMNS)


def stream_airport_board(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream flights, and return the live view of each airport's latest delay window and coordinates."""
    out = out or Workspace.fresh(spark)
    stream_airport_delays(spark, data_dir, out)
    return spark.table(out.table("delay_board"))


def stream_ontime_scoring(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    model: Scorer = DEFAULT_ONTIME_MODEL,
) -> DataFrame:
    """Score the flight stream, and return each take-off's on-time probability and each arrival's outcome."""
    out = out or Workspace.fresh(spark)
    flights = stream_table(spark, data_dir, "flights")
    table = out.table("ontime_predictions")
    score_flight_events(
        flights, model, table, out.stream("ontime_predictions")
    ).awaitTermination()
    return read_sink(spark, table)
