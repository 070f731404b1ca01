"""Streams restarted between batches of new, month-old and duplicate messages must match batch SQL over all input."""

import importlib

import pytest

from millrace.cli import get_data_dir_jobs
from millrace.jobs import taxi
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    utc,
    write_with_sample_schema,
)


def log_message(number: int, at) -> dict:
    fields = '"ip":"1.2.3.4","user_id":"u","lat":1,"lng":2,"http_request":"a b","http_response":200,"num_bytes":5'
    payload = (
        f'{{{fields},"user_agent":"c","timestamp":"{at:%Y-%m-%dT%H:%M:%S}.000000Z"}}'
    )
    return {
        "message_id": number,
        "publish_time": at,
        "sequence_num": -number,
        "payload": payload,
    }


def lane_message(number: int, at) -> dict:
    payload = (
        f"{at:%Y-%m-%d %H:%M:%S},31.0,-115.5,5,N,{number},{9 if number % 2 else 70}"
    )
    return {"message_id": number, "publish_time": at, "payload": payload}


def trip_message(number: int, at) -> dict:
    return {"trip_id": number, "publish_time": at, "pickup_datetime": at}


def birth_record(number: int, at) -> dict:
    return {
        "source_id": number << 20,
        "is_male": True,
        "mother_age": at.day,
        "plurality": 1,
        "gestation_weeks": 40,
    }


MESSAGE_FACTORIES = {
    "web_logs": log_message,
    "lane_readings": lane_message,
    "taxi_trips": trip_message,
    "births": birth_record,
}
NEW = utc(2024, 5, 20, 6, 10)
MONTH_OLD = utc(2024, 4, 15, 6, 10)
DELIVERIES = [
    [(1, NEW)],
    [(2, NEW)],
    [(3, MONTH_OLD), (4, MONTH_OLD), (1, NEW)],
    [(3, MONTH_OLD)],
]


def run_job_per_delivery(job, table, out, tmp_path):
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    for index, batch in enumerate(DELIVERIES):
        write_with_sample_schema(
            table,
            [MESSAGE_FACTORIES[table](*message) for message in batch],
            table_dir / f"{index}.parquet",
        )
        result = job(out.spark, str(tmp_path), out)
    return result


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_average_speeds", "lane_readings"),
        ("stream_current_conditions", "lane_readings"),
        ("stream_slowdown_alerts", "lane_readings"),
        ("stream_trips_last_5min", "taxi_trips"),
        ("stream_traffic_dead_letters", "web_logs"),
        ("stream_weblog_ingest", "web_logs"),
        ("stream_words_per_window", "web_logs"),
        ("stream_birth_weight_scoring", "births"),
    ],
)
def test_messages_are_processed_exactly_once(out, tmp_path, name, table):
    job = get_data_dir_jobs()[name]
    sql = getattr(
        importlib.import_module(job.__module__.rpartition(".")[0] + ".sql"),
        f"{name.upper()}_SQL",
    )
    assert (
        assert_matches_sql(
            run_job_per_delivery(job, table, out, tmp_path), str(tmp_path), sql
        )
        >= 2
    )


def test_accumulated_and_incremental_early_counts_include_late_trips_once(
    out, tmp_path
):
    counts = run_job_per_delivery(
        taxi.stream_early_results, "taxi_trips", out, tmp_path
    )
    by_month = counts.selectExpr(
        "month(window_start)", "accumulated_rides", "summed_increments"
    )
    assert_rows_equal(by_month, [(4, 2, 2), (5, 2, 2)])
