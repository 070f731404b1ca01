"""Streaming taxi trip counts, and the same traffic metric as a model feature."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import floor_time
from millrace.operators.custom import COUNT, MergeableAggregate
from millrace.operators.joins import as_of_join, with_totals
from millrace.plans.lineage import checkpoint
from millrace.sources.catalog import require_table
from millrace.sources.datasets import load_table
from millrace.streaming.deliveries import for_each_deduplicated_batch
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    create_batch_table,
    latest_revisions,
    read_sink,
    write_revision_stream,
    write_batch,
    write_revisions,
)
from millrace.streaming.sources import replay_archive, stream_table
from millrace.streaming.windows import (
    SlidingPanes,
    count_distinct_with_lateness,
    aggregate_by_window,
)
from millrace.workspace import Workspace

TRAFFIC_COLUMN = "trips_last_5min"
TRAFFIC_WINDOW = SlidingPanes(
    seconds=300, slide=15, aggregate=COUNT, name=TRAFFIC_COLUMN
)
RIDES_PER_MINUTE_WINDOW = SlidingPanes(
    seconds=60, slide=60, aggregate=COUNT, name="rides"
)


def count_pickups(
    trips: DataFrame,
    table: str,
    options: StreamOptions,
    lateness: timedelta = timedelta(seconds=60),
) -> StreamingQuery:
    """Write revisions of `taxi_rides` per pickup minute, until event time is `lateness` past the window end."""
    counts = count_distinct_with_lateness(
        trips, "trip_id", "pickup_datetime", 60, lateness, "taxi_rides"
    )
    return write_revision_stream(counts, table, ["window_start"], options)


def publish_early_counts(
    trips: DataFrame,
    table: str,
    options: StreamOptions,
    mode: str,
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Every `interval`, write the `rides` count for each one-minute publish-time window that has new trips.

    In "accumulating" mode a count covers the whole window so far. In "discarding" mode it covers only the trips since
    the window last fired. If `interval` is None, the job processes the available data and stops.
    """
    if mode not in ("accumulating", "discarding"):
        raise ValueError(
            f"The mode must be 'accumulating' or 'discarding', not {mode!r}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode == "accumulating":
            counts = RIDES_PER_MINUTE_WINDOW.revise(
                batch_df, "publish_time", f"{table}_panes", batch_id
            ).drop("window_end")
        else:
            counts = aggregate_by_window(
                batch_df,
                "publish_time",
                RIDES_PER_MINUTE_WINDOW.seconds,
                rides=F.count("*"),
            )
        write_batch(counts, table, batch_id)

    return for_each_deduplicated_batch(
        trips, "trip_id", process_batch, replace(options, interval=interval)
    )


def publish_traffic(
    trips: DataFrame,
    table: str,
    options: StreamOptions,
    aggregate: MergeableAggregate = COUNT,
    output_col: str = TRAFFIC_COLUMN,
) -> StreamingQuery:
    """Append revisions of `aggregate` over a sliding publish-time window to an existing table.

    Windows are five minutes long and slide every 15 seconds. Each trip is aggregated once, into its 15-second pane in
    `<table>_panes`, rather than once for each of its 20 windows.
    """
    sliding_window = replace(TRAFFIC_WINDOW, aggregate=aggregate, name=output_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = sliding_window.revise(
            batch_df, "publish_time", f"{table}_panes", batch_id
        )
        write_revisions(windows, table, batch_id, ["window_start"])

    require_table(trips.sparkSession, table)
    return for_each_deduplicated_batch(trips, "trip_id", process_batch, options)


def stream_pickups_late_data(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Replay the trips in arrival order and return the latest count for each pickup minute."""
    out = out or Workspace.fresh(spark)
    archive = load_table(spark, data_dir, "taxi_trips").select(
        "trip_id", "publish_time", "pickup_datetime"
    )
    table = out.table("pickups_per_minute")
    job = partial(count_pickups, table=table, options=out.stream("pickups_per_minute"))
    replay_archive(archive, "publish_time", out.folder("inbox/pickups_per_minute"), job)
    return latest_revisions(spark, table, ["window_start"])


def stream_early_results(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Replay the trips in accumulating and discarding modes and join the per-minute results for comparison."""
    out = out or Workspace.fresh(spark)
    archive = load_table(spark, data_dir, "taxi_trips").select(
        "trip_id", "publish_time"
    )

    def start_query(mode: str, trips: DataFrame) -> StreamingQuery:
        name = f"{mode}_rides"
        return publish_early_counts(
            trips, out.table(name), out.stream(name), mode, interval=None
        )

    jobs = partial(start_query, "accumulating"), partial(start_query, "discarding")
    replay_archive(archive, "publish_time", out.folder("inbox/early_rides"), *jobs)
    totals = read_sink(spark, out.table("accumulating_rides")).groupBy("window_start")
    increments = read_sink(spark, out.table("discarding_rides")).groupBy("window_start")
    return totals.agg(F.max("rides").alias("accumulated_rides")).join(
        increments.agg(
            F.sum("rides").alias("summed_increments"), F.count("*").alias("firings")
        ),
        "window_start",
        "full",
    )


def stream_trips_last_5min(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream the trips and return the count per five-minute publish-time window, sliding every 15 seconds."""
    out = out or Workspace.fresh(spark)
    table = out.table("live_traffic")
    create_batch_table(
        spark,
        table,
        f"window_start timestamp, window_end timestamp, {TRAFFIC_COLUMN} bigint",
    )
    trips = stream_table(spark, data_dir, "taxi_trips").select(
        "trip_id", "publish_time"
    )
    publish_traffic(trips, table, out.stream("live_traffic")).awaitTermination()
    return latest_revisions(spark, table, ["window_start"])


def taxi_latest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's five-minute traffic count as of pickup (for training) and the latest count (for scoring)."""
    raw_trips = load_table(spark, data_dir, "taxi_trips")
    trips = raw_trips.select("trip_id", "publish_time", "pickup_datetime").distinct()
    max_publish_time = raw_trips.agg(F.max("publish_time")).scalar()
    windows = checkpoint(
        TRAFFIC_WINDOW.windows(TRAFFIC_WINDOW.panes(trips, "publish_time")).drop(
            "window_start"
        )
    )
    latest_traffic = windows.filter(F.col("window_end") <= max_publish_time).agg(
        F.max_by(TRAFFIC_COLUMN, "window_end").alias(f"latest_{TRAFFIC_COLUMN}")
    )
    pickups = trips.select(
        "trip_id",
        floor_time("pickup_datetime", TRAFFIC_WINDOW.slide).alias("window_end"),
    )
    return with_totals(
        as_of_join(pickups, windows, "window_end").drop("window_end"), latest_traffic
    )
