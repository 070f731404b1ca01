"""Streaming jobs for road conditions: latest readings, sliding-window speeds and a wide-column store."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.roads.readings import FIELDS, parse_readings
from millrace.operators.custom import SqlAggregate, run_sql_step
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import max_row_per_key
from millrace.sources.catalog import define_view
from millrace.sources.cells import (
    CELL_COLUMNS,
    range_partition_by_key,
    newest_first,
    row_key,
    to_cells,
)
from millrace.streaming.deliveries import for_each_deduplicated_batch
from millrace.streaming.history import HistoryTable
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    BATCH_ID,
    for_each_batch,
    latest_revisions,
    live_batches,
    live_rows_sql,
    write_revision_stream,
    write_batch,
    write_compacted,
    write_revisions,
)
from millrace.streaming.sources import stream_table
from millrace.streaming.windows import (
    SlidingPanes,
    deduplicate_within_watermark,
    aggregate_by_window,
)
from millrace.workspace import Workspace

READING_COLUMNS = [
    "sensor_id",
    "reading_time",
    "latitude",
    "longitude",
    "highway",
    "direction",
    "lane",
    "speed",
]
CELL_KEY = ["row_key", "qualifier"]
CELL_VERSION = ["publish_time", "message_id"]
SENSOR_WINDOW = ("sensor_id", "window_start")

SPEEDS = SqlAggregate(
    add="struct(count(*) AS readings, sum(speed) AS total, max(speed) AS top)",
    merge="""struct(sum(state.readings) AS readings, sum(state.total) / sum(state.readings) AS avg_speed,
                    max(state.top) AS max_speed)""",
)


def store_readings(
    messages: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append valid readings to `table`, deduplicated by message ID."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            parse_readings(batch_df).select("message_id", *READING_COLUMNS),
            table,
            batch_id,
        )

    return for_each_deduplicated_batch(messages, "message_id", append_batch, options)


def create_latest_readings_view(
    spark: SparkSession, table: str, view: str
) -> DataFrame:
    """Create a view of each sensor's latest readings, including ties, over the table written by `store_readings`."""
    spark.catalog.refreshTable(table)
    latest_times_sql = (
        f"SELECT sensor_id, max(reading_time) FROM {table} GROUP BY sensor_id"
    )
    query = f"SELECT * EXCEPT ({BATCH_ID}) FROM {table} WHERE (sensor_id, reading_time) IN ({latest_times_sql})"
    return define_view(spark, view, query, "The latest readings of each road sensor")


def average_speeds(
    messages: DataFrame,
    table: str,
    options: StreamOptions,
    interval_seconds: int = 3600,
    query: str | None = None,
    lateness: timedelta | None = None,
    keys: Sequence[str] = SENSOR_WINDOW,
) -> StreamingQuery:
    """Write revisions of each sensor's average and maximum speed over windows that slide by half their length.

    By default, late readings are always included and no window state is held in memory: partial aggregates per half
    window are stored in `<table>_panes`. `query` replaces the aggregate with custom SQL over `{readings}`, which must
    return one row per `keys` for the same windows; the individual readings are then stored in `<table>_readings`.
    With `lateness`, only the streaming state is retained, and readings later than that watermark delay are dropped.
    """
    panes = SlidingPanes(
        interval_seconds, interval_seconds / 2, SPEEDS, "speeds", ["sensor_id"]
    )
    history = HistoryTable(f"{table}_readings", "reading_time")

    def aggregate_speeds(readings: DataFrame, *group_columns: str) -> DataFrame:
        aggregates = {
            "readings": F.count("*"),
            "avg_speed": F.avg("speed"),
            "max_speed": F.max("speed"),
        }
        return aggregate_by_window(
            readings,
            "reading_time",
            panes.seconds,
            panes.slide,
            group_columns,
            **aggregates,
        )

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        if query:
            new_readings = history.add(parse_readings(batch_df), batch_id)
            in_range = history.around(
                new_readings, "reading_time", interval_seconds, interval_seconds
            )
            affected = aggregate_speeds(new_readings).select("window_start")
            windows = lookup_join(
                run_sql_step(query, readings=in_range),
                affected,
                ["window_start"],
                how="left_semi",
            )
        else:
            windows = panes.revise(
                parse_readings(batch_df), "reading_time", f"{table}_panes", batch_id
            )
            windows = windows.select(*SENSOR_WINDOW, "speeds.*")
        write_revisions(windows, table, batch_id, keys)

    if lateness is None:
        return for_each_deduplicated_batch(
            messages, "message_id", update_windows, options
        )
    watermarked = parse_readings(messages).withWatermark(
        "reading_time", f"{lateness.total_seconds()} seconds"
    )
    watermarked = deduplicate_within_watermark(watermarked, "message_id")
    aggregated = (
        run_sql_step(query, readings=watermarked)
        if query
        else aggregate_speeds(watermarked, "sensor_id")
    )
    return write_revision_stream(aggregated, table, keys, options)


def upsert_sensor_cells(
    messages: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert readings as cells keyed by `highway#direction#lane#reversed time`, keeping the latest by publish time.

    As in a wide-column store, writes go to key-ordered files in `<table>_versions`, which are compacted as they
    accumulate. `table` is a view that merges them into one row per cell. Filters on `row_key` are pushed down to the
    file scan.
    """
    versions_table = f"{table}_versions"
    latest_cell_expr = f"max_by(struct(family, cell_time, cell_value), struct({', '.join(CELL_VERSION)})) AS cell"

    def compact_cells(cells: DataFrame) -> DataFrame:
        return range_partition_by_key(max_row_per_key(cells, CELL_KEY, CELL_VERSION))

    def convert_to_cells(df: DataFrame) -> DataFrame:
        columns_by_qualifier = {field: field for field in FIELDS} | {
            "sensorId": "sensor_id"
        }
        cells = to_cells(
            df,
            F.col("row_key"),
            "lane",
            "reading_time",
            columns_by_qualifier,
            keep=CELL_VERSION,
        )
        # A `#` in a name can make two roads' keys collide. Those rows share a partition, so this needs no shuffle.
        return max_row_per_key(cells, CELL_KEY, CELL_VERSION)

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        key = row_key("highway", "direction", "lane", newest_first("reading_time"))
        keyed_readings = _deduplicate_by_publish_time(readings).withColumn(
            "row_key", key
        )
        write_compacted(
            range_partition_by_key(keyed_readings, convert_to_cells),
            versions_table,
            batch_id,
            compact_cells,
        )
        # Streams run in a cloned session, so the caller's session may cache a stale file listing for a replayed batch.
        messages.sparkSession.catalog.refreshTable(versions_table)
        cells_sql = live_rows_sql(versions_table, batch_id)
        # Cells are unique within a stored batch, so merging is only needed when multiple batches are live.
        if len(live_batches(batch_id)) > 1:
            latest_cells_sql = f"SELECT row_key, qualifier, {latest_cell_expr} FROM {cells_sql} GROUP BY ALL"
            cells_sql = f"(SELECT row_key, qualifier, cell.* FROM ({latest_cells_sql}))"
        define_view(
            readings.sparkSession,
            table,
            f"SELECT {', '.join(CELL_COLUMNS)} FROM {cells_sql}",
            "Road cells",
        )

    return for_each_batch(parse_readings(messages), upsert_batch, options)


def stream_current_conditions(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream the sensor messages into a typed table, and return each sensor's latest readings."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "lane_readings")
    table = out.table("road_readings")
    store_readings(messages, table, out.stream("road_readings")).awaitTermination()
    return create_latest_readings_view(spark, table, out.table("current_conditions"))


def stream_average_speeds(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream the sensor messages, and return each sensor's average and maximum speed per one-hour sliding window."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "lane_readings")
    table = out.table("average_speeds")
    average_speeds(messages, table, out.stream("average_speeds")).awaitTermination()
    return latest_revisions(spark, table, SENSOR_WINDOW)


def stream_sensor_cells(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream the sensor messages into a wide-column table whose keys sort newest first, and return its cells."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "lane_readings", spread=True)
    table = out.table("sensor_cells")
    upsert_sensor_cells(messages, table, out.stream("sensor_cells")).awaitTermination()
    return spark.table(table)


def _deduplicate_by_publish_time(readings: DataFrame) -> DataFrame:
    """Return the latest published raw fields per road, lane and reading time. Ties take each field's maximum string."""
    raw_fields = readings.select("sent.*", "sensor_id", "reading_time", *CELL_VERSION)
    keys = ["highway", "direction", "lane", "reading_time"]
    latest = {
        name: F.max(F.struct(*CELL_VERSION, name))
        for name in raw_fields.drop(*keys, *CELL_VERSION).columns
    }
    latest |= dict.fromkeys(CELL_VERSION, latest["speed"])
    return raw_fields.groupBy(*keys).agg(
        *[max_struct[name].alias(name) for name, max_struct in latest.items()]
    )
