"""Streaming jobs over a topic of log messages: `message_id`, `publish_time`, `sequence_num` and `payload`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import floor_time, add_seconds
from millrace.jobs.weblogs.records import parse_logs, extract_valid_logs
from millrace.operators.custom import run_sql_step
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import PrefixScan, prefix_scan
from millrace.plans.lineage import cached, checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.streaming.deliveries import for_each_deduplicated_batch
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import (
    BATCH_ID,
    create_batch_table,
    read_sink,
    summed_increments,
    write_batch,
)
from millrace.streaming.sources import replay_archive, stream_table
from millrace.streaming.windows import aggregate_by_window
from millrace.workspace import Workspace

DEAD_LETTER_WINDOW_SECONDS = 120
SEQUENCE_SCHEMA = (
    "user_id string, messages bigint, out_of_order bigint, max_sequence_num bigint"
)

WORD_FUNCTIONS = {
    "count_words(line STRING) RETURNS INT": "coalesce(regexp_count(line, '[^ ]+'), 0)"
}
WORDS_PER_WINDOW_QUERY = """
    SELECT window.start AS window_start, count(*) AS messages, sum(words) AS num_words
    FROM (SELECT publish_time, count_words(payload) AS words FROM {messages})
    GROUP BY window(publish_time, '2 minutes', '30 seconds')
"""


def ingest_logs(
    messages: DataFrame, raw_table: str, minute_table: str, options: StreamOptions
) -> StreamingQuery:
    """Append valid messages to `raw_table` and page view increments per minute of publish time to `minute_table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(extract_valid_logs(batch_df, "payload")) as logs:
            write_batch(
                logs.withColumn("processing_timestamp", F.current_timestamp()),
                raw_table,
                batch_id,
            )
            write_batch(
                aggregate_by_window(logs, "publish_time", 60, page_views=F.count("*")),
                minute_table,
                batch_id,
            )

    return for_each_deduplicated_batch(messages, "message_id", process_batch, options)


def count_views_with_dead_letters(
    messages: DataFrame,
    table: str,
    dead_letter_folder: str,
    options: StreamOptions,
    window_seconds: int = 60,
    lateness_seconds: int = 60,
) -> StreamingQuery:
    """Write `page_views` increments per event-time window and route raw invalid payloads to `dead_letter_folder`.

    A message counts as a page view if it was published less than `lateness_seconds` after its window ended, and as
    `too_late` otherwise. Measuring lateness by publish time makes the counts independent of micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deadline = add_seconds(
            floor_time("event_time", window_seconds), window_seconds + lateness_seconds
        )
        is_on_time = F.col("publish_time") < deadline
        counts = {
            "page_views": F.count_if(is_on_time),
            "too_late": F.count_if(~is_on_time),
        }
        arrival_window = floor_time("publish_time", DEAD_LETTER_WINDOW_SECONDS).alias(
            "window_start"
        )
        with cached(parse_logs(batch_df, "payload").drop("log")) as parsed:
            dead_letters = parsed.filter("event_time IS NULL").select(
                "message_id", arrival_window, "payload"
            )
            export(
                dead_letters, f"{dead_letter_folder}/{BATCH_ID}={batch_id}", "parquet"
            )
            write_batch(
                aggregate_by_window(parsed, "event_time", window_seconds, **counts),
                table,
                batch_id,
            )

    return for_each_deduplicated_batch(messages, "message_id", process_batch, options)


def track_sequence_order(
    messages: DataFrame, table: str, options: StreamOptions, carry_every: int = 100
) -> StreamingQuery:
    """Write per-user increments of total and out-of-order message counts. See `sequence_totals`.

    A message is out of order if its sequence number is below that of an earlier arrival from the same user.

    The output table also serves as state, holding the maximum sequence numbers of earlier batches. Unlike per-key
    streaming state, this lets a hot user key be split across tasks. Every `carry_every` batches, each user's maximum
    is carried forward, which bounds how far back a batch has to read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("_valid").drop("_valid")
        snapshot_batch_id = (batch_id - 1) // carry_every * carry_every
        history = read_sink(valid_df.sparkSession, table).filter(
            F.col(BATCH_ID).between(snapshot_batch_id, batch_id - 1)
        )
        previous_max = history.groupBy("user_id").agg(
            F.max("max_sequence_num").alias("before_batch")
        )
        running_max = prefix_scan(
            valid_df,
            ["user_id"],
            ["publish_time", "message_id"],
            in_batch=PrefixScan("max", "sequence_num"),
        )
        joined = lookup_join(running_max, previous_max, ["user_id"])
        increments = joined.groupBy("user_id").agg(
            F.count("*").alias("messages"),
            F.expr(
                "count_if(sequence_num < greatest(before_batch, in_batch)) AS out_of_order"
            ),
            F.max("sequence_num").alias("max_sequence_num"),
        )
        if batch_id % carry_every == 0:
            increments = increments.union(
                previous_max.selectExpr("user_id", "0", "0", "before_batch")
            )
        write_batch(checkpoint(increments), table, batch_id)

    create_batch_table(messages.sparkSession, table, SEQUENCE_SCHEMA)
    # Parse on read to avoid shuffling or caching payloads. Invalid messages still take part in deduplication by id.
    logs = extract_valid_logs(
        messages.filter("sequence_num IS NOT NULL"), "payload", mark="_valid"
    )
    arrivals = logs.select(
        "user_id", "publish_time", "message_id", "sequence_num", "_valid"
    )
    return for_each_deduplicated_batch(
        arrivals, "message_id", process_batch, options, read_once=True
    )


def publish_sql_increments(
    messages: DataFrame,
    query: str,
    table: str,
    options: StreamOptions,
    functions: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Run `query` on each micro-batch's deduplicated `{messages}` and write its counts and sums as increments."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(run_sql_step(query, functions, messages=batch_df), table, batch_id)

    return for_each_deduplicated_batch(messages, "message_id", process_batch, options)


def sequence_totals(spark: SparkSession, table: str) -> DataFrame:
    """Aggregate the increments written by `track_sequence_order` into per-user totals."""
    increments = read_sink(spark, table)
    return increments.groupBy("user_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("out_of_order").alias("out_of_order"),
        F.max("max_sequence_num").alias("max_sequence_num"),
    )


def stream_weblog_ingest(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream log messages into a raw table and return page views per minute of publish time."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "web_logs")
    minute_table = out.table("arrival_minute_views")
    ingest_logs(
        messages, out.table("raw_logs"), minute_table, out.stream("log_ingest")
    ).awaitTermination()
    return summed_increments(spark, minute_table, ["window_start"], "page_views")


def stream_traffic_dead_letters(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Stream log messages and count them by window and outcome: `counted`, `too_late` or `dead_letter`."""
    out = out or Workspace.fresh(spark)
    messages = stream_table(spark, data_dir, "web_logs")
    table = out.table("event_minute_views")
    folder = out.folder("dead_letters")
    count_views_with_dead_letters(
        messages, table, folder, out.stream("minute_views")
    ).awaitTermination()
    valid_counts = read_sink(spark, table).selectExpr(
        "stack(2, 'counted', page_views, 'too_late', too_late) AS (outcome, messages)",
        "window_start",
    )
    dead_letters = spark.read.parquet(folder).selectExpr(
        "'dead_letter' AS outcome", "1 AS messages", "window_start"
    )
    outcomes = valid_counts.unionByName(dead_letters).filter("messages > 0")
    return outcomes.groupBy("outcome", "window_start").agg(
        F.sum("messages").alias("messages")
    )


def stream_out_of_order_messages(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Replay log messages in arrival order and count out-of-order messages per user."""
    out = out or Workspace.fresh(spark)
    table = out.table("sequence_order")
    options = out.stream("sequence_order")
    archive = load_table(spark, data_dir, "web_logs")
    inbox = out.folder("inbox/sequence_order")
    replay_archive(
        archive,
        "publish_time",
        inbox,
        lambda messages: track_sequence_order(messages, table, options),
        steps=2,
    )
    return sequence_totals(spark, table)


def stream_words_per_window(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Count streamed messages and words with SQL, in two-minute publish-time windows that slide every 30 seconds."""
    out = out or Workspace.fresh(spark)
    table = out.table("words_per_window")
    options = out.stream("words_per_window")
    messages = stream_table(spark, data_dir, "web_logs")
    publish_sql_increments(
        messages, WORDS_PER_WINDOW_QUERY, table, options, WORD_FUNCTIONS
    ).awaitTermination()
    return summed_increments(spark, table, ["window_start"], "messages", "num_words")
