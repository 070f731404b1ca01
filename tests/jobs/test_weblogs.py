import gzip
import json
from datetime import datetime, timedelta

import pytest

from millrace.jobs.weblogs import batch, rollup, streams
from millrace.sources.cells import replace_family
from millrace.streaming import deliveries
from millrace.streaming.sinks import read_sink, summed_increments
from tests.support import assert_rows_equal, delete_last_commit, utc

NINE = datetime(2024, 5, 14, 9)
ONE_PAST_NINE = datetime(2024, 5, 14, 9, 1)


def log(
    user_id="u", second=0, size=100, request='"GET /a HTTP/1.0"', response=200
) -> str:
    """Build a synthetic JSON log line."""
    timestamp = (NINE + timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    fields = {
        "ip": "192.0.2.1",
        "user_id": user_id,
        "lat": 1,
        "lng": None,
        "timestamp": timestamp,
        "user_agent": "é",
    }
    return json.dumps(
        fields | {"http_request": request, "http_response": response, "num_bytes": size}
    )


def make_message(message_id, payload, offset_seconds=0, sequence_num=None) -> dict:
    publish_time = utc(2024, 5, 14, 9) + timedelta(seconds=offset_seconds)
    return {
        "message_id": message_id,
        "payload": payload,
        "publish_time": publish_time,
        "sequence_num": sequence_num,
    }


# Synthetic test data; the last three lines are intentionally malformed.
LOG_LINES = [log(), log(), log(None, 60, None, None, None), log(size=2**40, second=59)]
LOG_LINES += ["", "{", log().replace("-05-", "-13-")]


@pytest.fixture
def log_folder(tmp_path) -> str:
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join(LOG_LINES).encode()))
    return str(tmp_path)


def test_user_summary_is_idempotent_and_accepts_custom_sql(spark, log_folder, out):
    query = "SELECT user_id, count(*) n, sum(num_bytes) s, max(num_bytes) hi, min(num_bytes) lo FROM {logs} GROUP BY 1"
    for custom_query in (None, query):
        users_df = batch.summarize_users(
            spark, log_folder, out.table("logs"), out.table("users"), custom_query
        )
        assert_rows_equal(
            users_df, [("u", 3, 2**40 + 200, 2**40, 100), (None, 1, None, None, None)]
        )
        assert spark.table(out.table("logs")).count() == 4


def test_archive_preserves_all_raw_lines(spark, log_folder, out):
    filtered_df = batch.archive_and_filter(
        spark, log_folder, out.folder("archive"), out.table("small")
    )
    assert filtered_df.count() == 2 and "user_agent" not in filtered_df.columns
    assert_rows_equal(
        spark.read.text(out.folder("archive")), [(line,) for line in LOG_LINES]
    )


def test_minute_window_start_is_inclusive(spark, log_folder, out):
    assert_rows_equal(
        batch.summarize_minutes(spark, log_folder, out.table("minutes")),
        [(NINE, 3), (ONE_PAST_NINE, 1)],
    )


def test_null_response_is_classified_as_suspect(spark, log_folder, out):
    summary_df = batch.summarize_outcomes(
        spark, f"{log_folder}/*.gz", out.folder("methods")
    )
    assert_rows_equal(
        summary_df.select("method", "outcome", "total_freq"),
        [("GET", "normal", 3), (None, "suspect", 1)],
    )
    assert_rows_equal(
        spark.read.csv(out.folder("methods"), header=True), [("GET", "3"), (None, "1")]
    )


def test_rollup_is_idempotent_and_volume_drops_are_flagged_across_gaps(
    spark, frame, out
):
    timestamps = [utc(1970, 1, 1, 0, 59)] * 3 + [utc(1970, 1, 1, 2)]
    cells = [(f"action#{i}", "q", ts, "v") for i, ts in enumerate(timestamps)] + [
        ("other#9", "q", timestamps[0], "v")
    ]
    table = out.table("cells")
    schema = "row_key string, qualifier string, cell_time timestamp, cell_value string"
    replace_family(frame(schema, *cells), table, "f")
    rollup.roll_up_minutes(spark, table, "action")
    drops_df = rollup.flag_volume_drops(rollup.roll_up_minutes(spark, table, "action"))
    assert_rows_equal(
        drops_df.drop("minute_start"),
        [("hourly#0", 3, None, False), ("hourly#7200000", 1, 3, True)],
    )
    assert spark.table(table).count() == 7


def test_ingest_is_exactly_once_after_crash(spark, feed, out):
    topic = feed("web_logs")
    options = out.stream("ingest")
    first_batch = [make_message(1, log()), make_message(2, "")]
    for delivery in (
        first_batch,
        [*first_batch, make_message(3, log(), 30), make_message(4, log(), 60)],
    ):
        streams.ingest_logs(
            topic.deliver(delivery), out.table("raw"), out.table("minutes"), options
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    assert_rows_equal(
        read_sink(spark, out.table("raw")).select("message_id"), [(1,), (3,), (4,)]
    )
    views_df = summed_increments(
        spark, out.table("minutes"), ["window_start"], "page_views"
    )
    assert_rows_equal(views_df, [(NINE, 2), (ONE_PAST_NINE, 1)])


def test_late_messages_update_window_and_dead_letters_preserve_payload(
    spark, feed, out
):
    topic = feed("web_logs")
    table = out.table("views")
    dead_letter_dir = out.folder("dead")
    first_batch = [
        make_message(1, log()),
        make_message(2, " cut\noff "),
        make_message(3, None),
    ]
    for delivery in (
        first_batch,
        [*first_batch, make_message(4, log(), 119), make_message(5, log(), 120)],
    ):
        messages_df = topic.deliver(delivery)
        streams.count_views_with_dead_letters(
            messages_df, table, dead_letter_dir, out.stream("s")
        ).awaitTermination()
    assert_rows_equal(
        read_sink(spark, table).groupBy("window_start").sum("page_views", "too_late"),
        [(NINE, 2, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(dead_letter_dir).select("payload"),
        [(" cut\noff ",), (None,)],
    )


def test_max_sequence_number_is_recovered_after_crash(spark, feed, out):
    topic = feed("web_logs")
    table = out.table("order")
    options = out.stream("order")
    first_batch = [
        make_message(1, log(), 0, 1),
        make_message(2, log(), 0, 5),
        make_message(3, log(None), 1, 9),
        make_message(4, log(), 1, None),
    ]
    second_batch = [
        first_batch[0],
        make_message(5, log(), 2, 4),
        make_message(6, log(), 3, 5),
    ]
    for delivery in (first_batch, second_batch, [make_message(7, log(None), 4, 8)]):
        streams.track_sequence_order(
            topic.deliver(delivery), table, options, carry_every=1
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    assert_rows_equal(
        streams.sequence_totals(spark, table), [("u", 4, 1, 5), (None, 2, 1, 9)]
    )


def test_sequence_tracking_reads_each_message_once_and_does_not_cache_payload(
    feed, out, monkeypatch
):
    captured_dfs = []
    original_cached = deliveries.cached
    monkeypatch.setattr(
        deliveries, "cached", lambda df: captured_dfs.append(df) or original_cached(df)
    )
    topic = feed("web_logs")
    table = out.table("order")
    options = out.stream("order")
    for ids in ([1, 2, 3], [3, 4]):
        query = streams.track_sequence_order(
            topic.deliver([make_message(i, log(), i, i) for i in ids]), table, options
        )
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            ids
        )
    assert captured_dfs and not [
        df for df in captured_dfs if "payload" in df.columns or df.is_cached
    ]


def test_deduplication_keeps_first_sequenced_message_per_id_even_if_invalid(
    spark, feed, out
):
    topic = feed("web_logs")
    table = out.table("order")
    options = out.stream("order")
    # Synthetic messages with intentionally malformed payloads and duplicate IDs.
    invalid_messages = [
        make_message(1, "{", 0, 99),
        make_message(2, None, 0, 99),
        make_message(3, "", 0, 99),
        make_message(4, log(), 0, None),
    ]
    duplicates = [
        make_message(1, log(), 1, 50),
        make_message(4, log(), 1, 5),
        *[make_message(5, log(None), 2, 7)] * 3,
    ]
    null_id_message = make_message(None, log(), 3, 4)
    null_time_message = make_message(6, log(None), 0, 6) | {"publish_time": None}
    for delivery in (
        invalid_messages,
        [*duplicates, null_id_message],
        [],
        [null_id_message, null_time_message, make_message(7, log(""), 4, 1)],
    ):
        streams.track_sequence_order(
            topic.deliver(delivery), table, options
        ).awaitTermination()
    assert_rows_equal(
        streams.sequence_totals(spark, table),
        [("u", 2, 1, 5), (None, 2, 1, 7), ("", 1, 0, 1)],
    )
