import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.roads import alerts, conditions
from millrace.jobs.roads.readings import FIELDS, parse_readings
from millrace.operators.ranking import max_row_per_key
from millrace.sources.cells import CELL_COLUMNS, newest_first, row_key, to_cells
from millrace.sources.datasets import load_table
from millrace.streaming.sinks import latest_revisions, read_sink
from tests.support import (
    assert_rows_equal,
    delete_last_commit,
    get_physical_plan,
    corrupt_files,
    utc,
)

SPEED_SQL = """
    SELECT sensor_id, window.start AS window_start,
           count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed
    FROM {readings} GROUP BY sensor_id, window(reading_time, '60 minutes', '30 minutes')
"""


def make_lane_reading(message_id, time_of_day, speed, lane=1, direction="N") -> dict:
    payload = f"2024-05-15 {time_of_day}:00,31.0,-115.50,5,{direction},{lane},{speed}"
    return {
        "message_id": message_id,
        "publish_time": utc(2024, 5, 15, 9, message_id),
        "payload": payload,
    }


def test_parse_readings_drops_incomplete_and_malformed_lines(frame):
    valid = "2024-05-15T06:00:00,31.0,-115.50,5,,2,60"
    # Synthetic, deliberately malformed lines.
    invalid = [
        valid + ",",
        valid[:-2],
        valid.replace("-15T", "-32T"),
        valid.replace(",2,", ",2.5,"),
        valid + "d",
        "",
        None,
    ]
    readings = parse_readings(
        frame("payload string", *[(line,) for line in (valid, *invalid)])
    )
    assert_rows_equal(
        readings.select("sensor_id", "direction", "lane", "speed"),
        [("31.0,-115.50,5,,2", "", 2, 60.0)],
    )


def test_out_of_order_reading_does_not_replace_latest_readings(spark, feed, out):
    topic = feed("lane_readings")
    table = out.table("readings")
    options = out.stream("readings")
    latest = make_lane_reading(1, "06:10", 50)
    for batch in (
        [latest],
        [latest, make_lane_reading(2, "06:05", 40), make_lane_reading(3, "06:10", 51)],
    ):
        conditions.store_readings(
            topic.deliver(batch), table, options
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    assert read_sink(spark, table).count() == 3
    assert_rows_equal(
        conditions.create_latest_readings_view(spark, table, out.table("now")).select(
            "message_id"
        ),
        [(1,), (3,)],
    )


@pytest.mark.parametrize(
    "variant", [{}, {"query": SPEED_SQL}, {"lateness": timedelta(hours=3)}]
)
def test_late_readings_update_window_aggregates(spark, feed, out, variant):
    topic = feed("lane_readings")
    table = out.table("speeds")
    first_batch = [make_lane_reading(1, "06:00", 60), make_lane_reading(2, "08:00", 10)]
    for batch in (first_batch, [first_batch[0], make_lane_reading(3, "06:30", 30)]):
        conditions.average_speeds(
            topic.deliver(batch), table, out.stream("s"), **variant
        ).awaitTermination()
    windows = latest_revisions(spark, table, ["sensor_id", "window_start"])
    expected = [
        ("05:30", 1, 60.0),
        ("06:00", 2, 45.0),
        ("06:30", 1, 30.0),
        ("07:30", 1, 10.0),
        ("08:00", 1, 10.0),
    ]
    assert_rows_equal(
        windows.selectExpr(
            "date_format(window_start, 'HH:mm')", "readings", "avg_speed"
        ),
        expected,
    )


def test_late_readings_raise_and_retract_alerts(spark, feed, out):
    topic = feed("lane_readings")
    table = out.table("alerts")
    options = out.stream("alerts")

    def process_batch(*messages):
        alerts.raise_slowdown_alerts(
            topic.deliver(list(messages)), table, options
        ).awaitTermination()
        return alerts.current_alerts(spark, table).selectExpr(
            "message_id", "date_format(window_start, 'HH:mm')"
        )

    exactly_half_the_mean = make_lane_reading(1, "06:10", 0.1)
    assert_rows_equal(
        process_batch(
            exactly_half_the_mean,
            make_lane_reading(2, "06:10", 0.2, 2),
            make_lane_reading(3, "06:10", 0.3, 3),
        ),
        [],
    )
    assert_rows_equal(process_batch(make_lane_reading(4, "06:40", 0.4)), [(1, "06:00")])
    delete_last_commit(options.checkpoint)
    assert_rows_equal(
        process_batch(
            make_lane_reading(5, "06:45", 0.1), make_lane_reading(6, "06:50", 0.1)
        ),
        [],
    )


def test_compaction_keeps_only_active_alerts(spark, feed, out, monkeypatch):
    monkeypatch.setattr("millrace.streaming.sinks.COMPACT_EVERY", 2)
    topic = feed("lane_readings")
    table = out.table("alerts")
    options = out.stream("alerts")
    lanes = [("N", 10), ("N", 50), ("S", 10), ("S", 50)]
    first_batch = [
        make_lane_reading(i, "06:10", speed, direction=direction)
        for i, (direction, speed) in enumerate(lanes)
    ]
    for batch in (first_batch, [make_lane_reading(4, "06:10", 0, direction="S")]):
        messages = topic.deliver(batch)
        alerts.raise_slowdown_alerts(messages, table, options).awaitTermination()
    delete_last_commit(options.checkpoint)
    alerts.raise_slowdown_alerts(messages, table, options).awaitTermination()
    corrupt_files(Path(out.root).glob("tables/alerts*/batch_id=0/*.parquet"))
    for active_alerts in (
        alerts.current_alerts(spark, table),
        read_sink(spark, table).filter("batch_id = 1"),
    ):
        assert_rows_equal(active_alerts.select("message_id"), [(0,), (4,)] * 2)


def test_speed_comparison_is_exact_and_rejects_excess_precision(spark, tables):
    speed_pairs = {
        "A": ("9.9999999999", 30),
        "B": ("10.000", 30),
        "C": (10**17, f"{3 * 10**17}.{1:018}"),
        "D": ("-.5", -1.6),
    }
    lanes = [
        (direction, speed)
        for direction, speeds in speed_pairs.items()
        for speed in speeds
    ]
    data_dir = tables(
        lane_readings=[
            make_lane_reading(i, "06:10", speed, direction=direction)
            for i, (direction, speed) in enumerate(lanes)
        ]
    )
    assert_rows_equal(
        alerts.stream_slowdown_alerts(spark, data_dir).select("message_id"),
        [(0,), (4,), (7,)] * 2,
    )
    with pytest.raises(StreamingQueryException, match="too many digits"):
        alerts.stream_slowdown_alerts(
            spark, tables(lane_readings=[make_lane_reading(1, "06:10", f"9.{1:019}")])
        )


def test_upsert_keeps_latest_published_cell_regardless_of_arrival_order(
    spark, feed, out
):
    topic = feed("lane_readings")
    table = out.table("cells")
    for batch in (
        [make_lane_reading(2, "06:00", "50.0", direction="")],
        [make_lane_reading(1, "06:00", 40, direction="")],
    ):
        conditions.upsert_sensor_cells(
            topic.deliver(batch), table, out.stream("cells")
        ).awaitTermination()
        delete_last_commit(out.stream("cells").checkpoint)
        assert spark.table(table).count() == 7
    cells = spark.sql(f"SELECT * FROM {table} WHERE startswith(row_key, '5##1#')")
    values = {cell.qualifier: cell.cell_value for cell in cells.collect()}
    assert (
        cells.count() == len(values) == 7
        and values["speed"] == "50.0"
        and "direction" not in values
    )
    assert "StringStartsWith(row_key" in get_physical_plan(cells)


def test_readings_are_deduplicated_and_shuffled_before_exploding_into_cells(
    feed, out, monkeypatch
):
    plans = []
    original_write = conditions.write_compacted
    monkeypatch.setattr(
        conditions,
        "write_compacted",
        lambda df, *args: (
            plans.append(get_physical_plan(df)),
            original_write(df, *args),
        ),
    )
    messages = feed("lane_readings").deliver([make_lane_reading(1, "06:00", 50)])
    conditions.upsert_sensor_cells(
        messages, out.table("cells"), out.stream("cells")
    ).awaitTermination()
    operators = re.findall(
        r"^\(\d+\) \w*(Aggregate|Exchange|Generate)$", plans[0], re.MULTILINE
    )
    assert (
        operators[0] == "Aggregate"
        and "Exchange" not in operators[operators.index("Generate") :]
    )


def test_cell_files_are_sorted_and_range_partitioned_by_key(
    spark, tables, out, many_tasks
):
    data_dir = tables(
        lane_readings=[
            make_lane_reading(i, f"06:{i:02}", 50, lane=i % 12) for i in range(60)
        ]
    )
    conditions.stream_sensor_cells(spark, data_dir, out)
    paths = Path(out.root).glob("tables/sensor_cells_versions/*/*.parquet")
    keys_per_file = sorted(
        [
            (cell["row_key"], cell["qualifier"])
            for cell in pq.read_table(path).to_pylist()
        ]
        for path in paths
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and len(keys) == 60 * 8 and keys == sorted(keys)


def test_conflicting_readings_are_resolved_per_cell(spark, tables, out):
    # Synthetic edge-case and malformed messages.
    early = utc(2024, 5, 15, 9)
    late = utc(2024, 5, 15, 10)
    colliding_row_keys = [
        (1, early, "2024-05-15 06:00:00,1,1,5,#,1,10"),
        (2, late, "2024-05-15 06:00:00,2,2,5#,,1,20"),
    ]
    conflicting_payloads = [
        (3, late, "2024-05-15T06:00:00,1,9,6,N,1,70"),
        (3, late, "2024-05-15 06:00:00,2,8,6,N,1,60"),
    ]
    null_versions = [
        (4, None, "2024-05-15 06:00:00,1,1,,,1,90"),
        (None, early, "2024-05-15 06:00:00,1,1,,,1,30"),
    ]
    padded_lane = [(5, None, "2024-05-15 06:00:00,1,1,6,N,01,40")] * 2
    messages = [
        *colliding_row_keys,
        *conflicting_payloads,
        *null_versions,
        *padded_lane,
        (6, late, ""),
        (7, late, None),
    ]
    data_dir = tables(
        lane_readings=[
            dict(zip(("message_id", "publish_time", "payload"), message))
            for message in messages
        ]
    )

    readings = parse_readings(load_table(spark, data_dir, "lane_readings"))
    key = row_key("highway", "direction", "sent.lane", newest_first("reading_time"))
    values = {field: f"sent.{field}" for field in FIELDS} | {"sensorId": "sensor_id"}
    cell_versions = to_cells(
        readings, key, "lane", "reading_time", values, keep=conditions.CELL_VERSION
    )
    expected = max_row_per_key(
        cell_versions, conditions.CELL_KEY, conditions.CELL_VERSION
    )
    assert expected.count() == 8 + 8 + 6 + 8
    assert_rows_equal(
        conditions.stream_sensor_cells(spark, data_dir, out),
        expected.select(CELL_COLUMNS),
    )
    assert_rows_equal(
        read_sink(spark, out.table("sensor_cells_versions")).drop("batch_id"), expected
    )


def test_batch_without_readings_writes_no_cells(spark, tables):
    assert_rows_equal(
        conditions.stream_sensor_cells(
            spark, tables(lane_readings=[{"message_id": 1}])
        ),
        [],
    )


def test_cells_are_read_without_shuffle_when_stored_in_single_batch(
    spark, feed, out, monkeypatch
):
    monkeypatch.setattr("millrace.streaming.sinks.COMPACT_EVERY", 2)
    topic = feed("lane_readings")
    table = out.table("cells")
    shuffled = []
    for batch_id in range(4):
        messages = topic.deliver([make_lane_reading(batch_id, "06:00", batch_id)] * 2)
        conditions.upsert_sensor_cells(
            messages, table, out.stream("cells")
        ).awaitTermination()
        cells = spark.table(table)
        assert cells.columns == CELL_COLUMNS and cells.count() == 8
        assert_rows_equal(
            cells.filter("qualifier = 'speed'").select("cell_value"), [(str(batch_id),)]
        )
        assert "StringStartsWith(row_key" in get_physical_plan(
            cells.filter("startswith(row_key, '5#N#')")
        )
        shuffled.append("Exchange" in get_physical_plan(cells))
    assert shuffled == [False, False, True, False]
