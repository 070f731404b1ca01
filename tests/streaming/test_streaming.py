import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.operators.custom import COUNT, SqlAggregate
from millrace.streaming import sinks
from millrace.streaming.deliveries import for_each_deduplicated_batch
from millrace.streaming.history import HistoryTable
from millrace.streaming.sinks import for_each_batch, read_sink, write_batch
from millrace.streaming.sources import replay_archive
from millrace.streaming.windows import SlidingPanes, aggregate_by_window
from tests.support import (
    assert_rows_equal,
    delete_last_commit,
    get_physical_plan,
    rows,
    corrupt_files,
    utc,
)


def run_dedup_stream(stream_df, workspace) -> list[int]:
    """Run a streaming deduplication query to completion and return all message IDs in the sink, sorted."""
    table = workspace.table("t")
    options = workspace.stream("t")
    for_each_deduplicated_batch(
        stream_df,
        "message_id",
        lambda batch_df, batch_id: write_batch(batch_df, table, batch_id),
        options,
    ).awaitTermination()
    return sorted(row.message_id for row in read_sink(workspace.spark, table).collect())


def test_sliding_panes_match_native_spark_windows(frame):
    rng = random.Random(8)
    timestamps = [
        utc(2024, 1, 1) + timedelta(seconds=rng.randrange(0, 900, 5)) for _ in range(60)
    ]
    events_df = frame(
        "k int, at timestamp, v int",
        *[(i % 2, ts, i) for i, ts in enumerate(timestamps)],
        (0, None, 99)
    )
    sliding_panes = SlidingPanes(
        60, 15, SqlAggregate("max(v)", "max(state)"), "top", ["k"]
    )
    expected_df = aggregate_by_window(events_df, "at", 60, 15, ["k"], top=F.max("v"))
    assert_rows_equal(
        sliding_panes.windows(sliding_panes.panes(events_df, "at")).drop("window_end"),
        expected_df,
    )


def test_window_duration_must_be_multiple_of_slide_duration():
    with pytest.raises(ValueError, match="whole number"):
        SlidingPanes(60, 25, COUNT, "n")


def test_replay_archive_delivers_rows_exactly_once_and_in_order(spark, frame, out):
    archive_df = frame(
        "id int, at timestamp",
        *[(i, utc(2024, 1, 1, i // 2)) for i in reversed(range(12))]
    )

    def start_query(stream_df):
        return for_each_batch(
            stream_df,
            lambda batch_df, batch_id: write_batch(batch_df, out.table("t"), batch_id),
            out.stream("t"),
        )

    replay_archive(archive_df, "at", out.folder("inbox"), start_query)
    batch_ids = [
        batch_id
        for _, batch_id in sorted(
            rows(read_sink(spark, out.table("t")).select("id", "batch_id"))
        )
    ]
    assert (
        len(batch_ids) == 12
        and batch_ids == sorted(batch_ids)
        and set(batch_ids) == {0, 1, 2}
    )


def test_dedup_handles_out_of_order_messages_and_prunes_seen_ids_by_day(feed, out):
    source = feed("web_logs")
    old_message, new_message = (
        {"message_id": year, "publish_time": utc(year, 1, 1)} for year in (2001, 2024)
    )
    for messages in (
        [new_message],
        [new_message],
        [old_message, new_message, old_message],
    ):
        run_dedup_stream(source.deliver(messages), out)
    delete_last_commit(out.stream("t").checkpoint)
    assert run_dedup_stream(source.stream(), out) == [2001, 2024]
    corrupt_files(
        Path(out.stream("t").checkpoint).glob("seen_ids/id_zone=19723/*/*.parquet")
    )
    assert run_dedup_stream(
        source.deliver([old_message, old_message | {"message_id": 1}]), out
    ) == [1, 2001, 2024]


def test_new_checkpoint_cannot_overwrite_batches_from_another_stream(spark, feed, out):
    stream_df = feed("web_logs").deliver([{"message_id": 1}])

    def run_query(checkpoint_name):
        options = out.stream(checkpoint_name)
        for_each_batch(
            stream_df,
            lambda batch_df, batch_id: write_batch(batch_df, out.table("t"), batch_id),
            options,
        ).awaitTermination()

    run_query("first")
    with pytest.raises(StreamingQueryException, match="another stream"):
        run_query("second")
    assert read_sink(spark, out.table("t")).count() == 1


def test_epoch_timestamp_is_not_dropped_as_late_in_first_batch(feed, out):
    assert run_dedup_stream(
        feed("web_logs").deliver([{"message_id": 1, "publish_time": utc(1970, 1, 1)}]),
        out,
    ) == [1]


def test_stateful_stream_batch_handlers_use_adaptive_query_execution(feed, out):
    stream_df = (
        feed("web_logs").deliver([{"message_id": 1}]).dropDuplicates(["message_id"])
    )
    plans = []

    def capture_plan(batch_df, _batch_id):
        batch_df.count()
        plans.append(get_physical_plan(batch_df.groupBy("payload").count()))

    for_each_batch(stream_df, capture_plan, out.stream("t")).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_history_table_reads_only_date_partitions_near_new_rows(frame, out):
    history = HistoryTable(out.table("t"), "at")
    history.add(
        frame(
            "at timestamp",
            (utc(2024, 1, 1),),
            (utc(2024, 1, 4, 23, 59),),
            (utc(2024, 1, 4, 23, 58),),
        ),
        0,
    )
    history.add(
        frame("at timestamp", (utc(2024, 1, 5, 0, 0, 30),), (utc(2024, 1, 6),)), 1
    )
    retried_batch_df = history.add(frame("at timestamp", (utc(2024, 1, 5),)), 1)
    in_range_df = history.around(retried_batch_df, "at", before=60, after=10**6)
    assert_rows_equal(
        in_range_df.selectExpr("minute(at)", "batch_id"), [(59, 0), (0, 1)]
    )
    corrupt_files(Path(out.root).glob("tables/t/*/period_start=2024-01-01/*.parquet"))
    assert in_range_df.count() == 2


def test_history_table_prunes_partitions_between_disjoint_time_ranges(frame, out):
    history = HistoryTable(out.table("t"), "at")
    history.add(
        frame("at timestamp", *[(utc(2024, 1, day, 12),) for day in (1, 15, 30)]), 0
    )
    corrupt_files(Path(out.root).glob("tables/t/*/period_start=2024-01-15/*.parquet"))
    batch_df = frame(
        "at timestamp", (utc(2024, 1, 1, 12, 1),), (utc(2024, 1, 30, 11, 59),)
    )
    assert_rows_equal(
        history.around(batch_df, "at", 60, 60).selectExpr("day(at)"), [(1,), (30,)]
    )


def test_dedup_keeps_one_row_for_heavily_duplicated_message(feed, out):
    source = feed("web_logs")
    for unique_id in (2, 3):
        messages = [
            {"message_id": message_id, "publish_time": utc(2024, 1, 1)}
            for message_id in [unique_id] + [1] * 999
        ]
        stored_ids = run_dedup_stream(source.deliver(messages), out)
    assert stored_ids == [1, 2, 3]


def test_revision_compaction_lets_readers_skip_old_batches(
    spark, frame, out, monkeypatch
):
    assert len(sinks.live_batches(10**6)) < 30
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        revisions_df = frame("k int, v int", (-1, batch_id), (batch_id, None))
        sinks.write_revisions(revisions_df, out.table("t"), batch_id, ["k"])
    corrupt_files(Path(out.root).glob("tables/t/batch_id=[012]/*.parquet"))
    assert_rows_equal(
        sinks.latest_revisions(spark, out.table("t"), ["k"]),
        [(-1, 4), *[(k, None) for k in range(5)]],
    )
