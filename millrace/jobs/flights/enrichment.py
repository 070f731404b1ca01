"""Take-off features: the origin's average departure delay and the destination's past-hour average arrival delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import floor_time
from millrace.jobs.flights.models import (
    compute_avg_departure_delays,
    with_avg_departure_delay,
)
from millrace.jobs.flights.records import COMPLETED_CONDITION
from millrace.jobs.flights.timeline import to_utc
from millrace.operators.custom import SqlAggregate
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import cached
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.streaming.history import HistoryTable
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    BATCH_ID,
    for_each_batch,
    latest_revisions,
    write_revisions,
)
from millrace.streaming.sources import stream_table
from millrace.streaming.windows import SlidingPanes
from millrace.workspace import Workspace

MEAN_ARRIVAL_DELAY = SqlAggregate(
    add="struct(sum(arr_delay) AS minutes, count(arr_delay) AS flights)",
    merge="try_divide(sum(state.minutes), sum(state.flights))",
)
HOURLY_ARRIVAL_DELAY_WINDOW = SlidingPanes(
    seconds=3600,
    slide=300,
    aggregate=MEAN_ARRIVAL_DELAY,
    name="avg_arr_delay",
    keys=["dest"],
)


def enrich_takeoffs(
    flights: DataFrame,
    airports: DataFrame,
    avg_delay_table: str,
    table: str,
    options: StreamOptions | None = None,
) -> StreamingQuery | None:
    """Enrich the take-offs of completed flights with average departure and arrival delays, and write them to `table`.

    Batch input overwrites the table. Streaming input requires `options` and writes revisions: a late arrival record
    updates the take-offs whose one-hour lookback window contains it. To support this, the stream stores take-offs in
    `<table>_takeoffs` and five-minute partial aggregates of arrivals in `<table>_arrivals`.
    """
    avg_delays = flights.sparkSession.table(avg_delay_table)
    utc_flights = to_utc(
        with_avg_departure_delay(flights.filter(COMPLETED_CONDITION), avg_delays),
        airports,
    )
    utc_flights = utc_flights.select(
        "flight_id", "dest", "wheels_off", "arr_time", "arr_delay", "avg_dep_delay"
    )
    if not flights.isStreaming:
        replace_table(
            _with_avg_arrival_delay(
                _takeoffs(utc_flights),
                HOURLY_ARRIVAL_DELAY_WINDOW.panes(utc_flights, "arr_time"),
            ),
            table,
        )
        return None

    takeoff_history = HistoryTable(f"{table}_takeoffs", "window_end", "week")
    arrival_history = HistoryTable(f"{table}_arrivals", "pane_start", "week")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            pending_takeoffs = takeoff_history.add(_takeoffs(batch), batch_id)
            new_panes = arrival_history.add(
                HOURLY_ARRIVAL_DELAY_WINDOW.panes(batch, "arr_time"), batch_id
            )
        if batch_id > 0:
            prior_takeoffs = takeoff_history.around(
                new_panes, "pane_start", 0, HOURLY_ARRIVAL_DELAY_WINDOW.seconds
            ).filter(F.col(BATCH_ID) < batch_id)
            pending_takeoffs = pending_takeoffs.unionByName(
                HOURLY_ARRIVAL_DELAY_WINDOW.outdated(
                    prior_takeoffs.drop(BATCH_ID), new_panes
                )
            )
        enriched = _with_avg_arrival_delay(
            pending_takeoffs,
            arrival_history.around(
                pending_takeoffs, "window_end", HOURLY_ARRIVAL_DELAY_WINDOW.seconds, 0
            ),
        )
        write_revisions(enriched, table, batch_id, ["flight_id"])

    return for_each_batch(utc_flights, process_batch, options)


def stream_flight_enrichment(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Store the average departure delays, enrich the flight stream, and return the latest revision of each take-off."""
    out = out or Workspace.fresh(spark)
    avg_delay_table = out.table("usual_delays")
    table = out.table("enriched_takeoffs")
    replace_table(
        compute_avg_departure_delays(load_table(spark, data_dir, "flights")),
        avg_delay_table,
    )
    flights = stream_table(spark, data_dir, "flights", spread=True)
    airports = load_table(spark, data_dir, "airports")
    enrich_takeoffs(
        flights, airports, avg_delay_table, table, out.stream("enriched_takeoffs")
    ).awaitTermination()
    return latest_revisions(spark, table, ["flight_id"])


def _takeoffs(flights: DataFrame) -> DataFrame:
    return flights.filter("wheels_off IS NOT NULL").select(
        "flight_id",
        "dest",
        F.col("wheels_off").alias("notify_time"),
        floor_time("wheels_off", HOURLY_ARRIVAL_DELAY_WINDOW.slide).alias("window_end"),
        "avg_dep_delay",
    )


def _with_avg_arrival_delay(takeoffs: DataFrame, panes: DataFrame) -> DataFrame:
    enriched = lookup_join(
        takeoffs, HOURLY_ARRIVAL_DELAY_WINDOW.windows(panes), ["dest", "window_end"]
    )
    return enriched.select("flight_id", "notify_time", "avg_dep_delay", "avg_arr_delay")
