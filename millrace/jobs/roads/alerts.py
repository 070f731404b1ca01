"""Alerts for lanes that are much slower than their location's average, which may indicate an accident.

A late reading changes its windows' means, so it can raise or retract alerts on other readings. The job therefore stores
readings in a table rather than in streaming state, and re-evaluates every location and window affected by a batch.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.roads.readings import parse_readings
from millrace.operators.joins import lookup_join
from millrace.streaming.deliveries import for_each_deduplicated_batch
from millrace.streaming.history import HistoryTable
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    BATCH_ID,
    latest_revisions,
    live_rows,
    read_sink,
    write_compacted,
    write_revisions,
)
from millrace.streaming.sources import stream_table
from millrace.workspace import Workspace

LOCATION_WINDOW_KEY = ["location_key", "window_start"]
READING_COLUMNS = ["message_id", "location_key", "reading_time", "lane", "speed"]
ALERT_COLUMNS = ["window_start", *READING_COLUMNS, "avg_speed"]

# The id of the batch that computed a mean or raised an alert. Compaction may have moved the row to a later batch.
EVALUATION_BATCH_COLUMN = "judged_in"

# Speeds are compared exactly, with up to this many digits on either side of the decimal point.
FRACTION_DIGITS = 18


def raise_slowdown_alerts(
    messages: DataFrame,
    table: str,
    options: StreamOptions,
    interval_seconds: int = 3600,
    ratio: float = 0.5,
) -> StreamingQuery:
    """Write alerts for readings below `ratio` times their location's mean speed in a window. See `current_alerts`.

    Windows slide by half their duration. Readings are stored in `<table>_readings`, and the means in `<table>_means`.
    A speed with more than `FRACTION_DIGITS` integer or fractional digits fails the job rather than being rounded.
    """
    history = HistoryTable(f"{table}_readings", "reading_time")

    def assign_windows(readings: DataFrame) -> DataFrame:
        window = F.window(
            "reading_time",
            f"{interval_seconds} seconds",
            f"{interval_seconds / 2} seconds",
        )
        return readings.withColumn("window_start", window["start"]).drop(BATCH_ID)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_readings = parse_readings(batch).select(
            *READING_COLUMNS, *_fixed_point_speed()
        )
        readings_in_range = history.around(
            history.add(new_readings, batch_id),
            "reading_time",
            interval_seconds,
            interval_seconds,
        )
        readings = assign_windows(
            readings_in_range.withColumn("is_new", F.col(BATCH_ID) == batch_id)
        )
        totals = readings.groupBy(*LOCATION_WINDOW_KEY).agg(
            F.sum("whole").alias("total_whole"),
            F.sum("fraction").alias("total_fraction"),
            F.count("*").alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.bool_or("is_new").alias("touched"),
        )
        updated_totals = (
            totals.filter("touched")
            .drop("touched")
            .withColumn(EVALUATION_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        )
        write_revisions(updated_totals, f"{table}_means", batch_id, LOCATION_WINDOW_KEY)
        means = read_sink(batch.sparkSession, f"{table}_means")
        means = means.filter(
            f"{BATCH_ID} = {batch_id} AND {EVALUATION_BATCH_COLUMN} = {batch_id}"
        )
        alerts = lookup_join(readings, means, LOCATION_WINDOW_KEY, how="inner").filter(
            _is_below_threshold(Fraction(str(ratio)))
        )
        write_compacted(
            alerts.select(*ALERT_COLUMNS, EVALUATION_BATCH_COLUMN),
            table,
            batch_id,
            partial(_filter_active_alerts, table=table),
        )

    return for_each_deduplicated_batch(messages, "message_id", process_batch, options)


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Return the active alerts: those raised by the latest evaluation of their location and window."""
    return _filter_active_alerts(live_rows(spark, table), table).select(ALERT_COLUMNS)


def stream_slowdown_alerts(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream the sensor messages, and return readings below half their location's mean in a one-hour sliding window."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "lane_readings")
    table = out.table("slowdown_alerts")
    raise_slowdown_alerts(
        messages, table, out.stream("slowdown_alerts")
    ).awaitTermination()
    return current_alerts(spark, table)


def _filter_active_alerts(alerts: DataFrame, table: str) -> DataFrame:
    means = latest_revisions(alerts.sparkSession, f"{table}_means", LOCATION_WINDOW_KEY)
    return alerts.join(
        means, [*LOCATION_WINDOW_KEY, EVALUATION_BATCH_COLUMN], "left_semi"
    )


def _fixed_point_speed() -> list[Column]:
    """Split the raw speed into two integers, its `whole` part and scaled `fraction`, so that sums are exact."""
    raw_speed = F.col("sent.speed")
    fits_precision = raw_speed.rlike(
        rf"\A[+-]?0*+\d{{0,{FRACTION_DIGITS}}}(\.\d{{0,{FRACTION_DIGITS}}}+0*)?\z"
    )
    precision_error = F.raise_error(
        F.format_string(
            "The speed %s has too many digits to be compared exactly", raw_speed
        )
    )
    exact_speed = (
        F.when(fits_precision, raw_speed)
        .otherwise(precision_error)
        .cast(f"decimal({2 * FRACTION_DIGITS},{FRACTION_DIGITS})")
    )
    whole = F.floor(exact_speed)
    fraction = (exact_speed - whole).cast(
        f"decimal({FRACTION_DIGITS},{FRACTION_DIGITS})"
    ) * F.lit(10**FRACTION_DIGITS).cast(f"decimal({FRACTION_DIGITS + 1})")
    return [
        whole.alias("whole"),
        fraction.cast(f"decimal({FRACTION_DIGITS})").alias("fraction"),
    ]


def _is_below_threshold(ratio: Fraction) -> Column:
    """Check speed * readings < ratio * total in integer arithmetic, carrying from the fractional to the whole part."""
    whole_diff, fraction_diff = (
        f"({part} * readings * {ratio.denominator} - total_{part} * {ratio.numerator})"
        for part in ("whole", "fraction")
    )
    return F.expr(
        f"{whole_diff} + ({fraction_diff} - pmod({fraction_diff}, {10**FRACTION_DIGITS})) div {10**FRACTION_DIGITS} < 0"
    )
