"""Streaming sinks with exactly-once output across job restarts.

Spark replays an interrupted micro-batch with the same id. A *batch table* is therefore partitioned by `batch_id`, and
a replay overwrites its partition instead of appending to it. Rows are either increments, which are summed, or
revisions, where the latest one per key is the current value.

Revisions are compacted on write, in tiers: every `COMPACT_EVERY`-th batch merges the batches since the previous
compaction, every `COMPACT_EVERY`-th compacted batch merges those in turn, and so on. Readers only scan the few *live*
batches that have not been superseded.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.plans.lineage import checkpoint
from millrace.session import (
    ADAPTIVE_EXECUTION,
    PARQUET_TIMESTAMP_SETTINGS,
    changed_settings,
    fallback_settings,
)
from millrace.sources.catalog import (
    create_table,
    create_with_path_fallback,
    replace_partition,
)
from millrace.streaming.options import StreamOptions

BATCH_ID = "batch_id"
OWNER_PROPERTY = "millrace.stream"
COMPACT_EVERY = 16

# Defaults, applied unless set in the session. RocksDB keeps state on disk, so it need not fit in memory.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    **PARQUET_TIMESTAMP_SETTINGS,
}


def append_stream(
    stream: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append every row of `stream` to `table` exactly once, creating the table if it does not exist."""

    def start(writer: DataStreamWriter) -> StreamingQuery:
        return create_with_path_fallback(
            stream.sparkSession,
            table,
            lambda path_options: writer.toTable(table, "parquet", **path_options),
        )

    return _start_query(stream, options, start)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler(rows, batch_id)` for each micro-batch. The handler must be idempotent for a given batch id."""
    aqe_setting = stream.sparkSession.conf.get(ADAPTIVE_EXECUTION)

    def handle_with_aqe(rows: DataFrame, batch_id: int) -> None:
        # A stateful stream disables adaptive query execution (AQE) in its session, but the handler needs it for skewed joins.
        with changed_settings(rows.sparkSession, {ADAPTIVE_EXECUTION: aqe_setting}):
            handler(rows, batch_id)

    def start(writer: DataStreamWriter) -> StreamingQuery:
        return writer.outputMode(output_mode).foreachBatch(handle_with_aqe).start()

    return _start_query(stream, options, start)


def write_revision_stream(
    aggregate: DataFrame, table: str, keys: Sequence[str], options: StreamOptions
) -> StreamingQuery:
    """Write the updates of a streaming aggregation grouped by `keys` to a batch table as revisions."""
    create_batch_table(
        aggregate.sparkSession, table, aggregate.schema.toNullable().toDDL()
    )
    return for_each_batch(
        aggregate,
        lambda rows, batch_id: write_revisions(rows, table, batch_id, keys),
        options,
        "update",
    )


def create_batch_table(spark: SparkSession, table: str, columns: str) -> None:
    """Create a batch table with the given DDL columns if it does not exist."""
    create_table(spark, table, columns, f"{BATCH_ID} bigint")


def write_batch(
    rows: DataFrame, table: str, batch_id: int, then_by: Sequence[str] = ()
) -> DataFrame:
    """Write one micro-batch to a batch table, creating the table if needed, and return the rows as stored.

    The first batch records its stream as the table's owner, because a stream with a new checkpoint would restart at
    batch 0 and overwrite existing partitions.
    """
    spark = rows.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if batch_id == 0 and _get_table_owner(spark, table) not in (None, query_id):
        raise ValueError(
            f"Table {table} holds the batches of another stream; resume from that stream's checkpoint"
        )
    replace_partition(rows, table, BATCH_ID, batch_id, then_by)
    if batch_id == 0 and query_id:
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{OWNER_PROPERTY}' = '{query_id}')"
        )
    return spark.table(table).filter(f"{BATCH_ID} = {batch_id}").drop(BATCH_ID)


def write_revisions(
    rows: DataFrame, table: str, batch_id: int, keys: Sequence[str]
) -> None:
    """Write one micro-batch of revisions, which must have at most one row per key. See `latest_revisions`."""
    write_compacted(rows, table, batch_id, partial(_latest_per_key, keys=keys))


def write_compacted(
    rows: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Write one micro-batch. If compaction is due, first `merge` its rows with the batches it supersedes."""
    if superseded_ids := set(live_batches(batch_id - 1)) - set(live_batches(batch_id)):
        superseded_rows = read_sink(rows.sparkSession, table).filter(
            F.col(BATCH_ID).isin(superseded_ids)
        )
        rows = checkpoint(
            merge(
                superseded_rows.unionByName(rows.withColumn(BATCH_ID, F.lit(batch_id)))
            ).drop(BATCH_ID)
        )
    write_batch(rows, table, batch_id)


def live_batches(last: int) -> list[int]:
    """Return the ids of the batches in a compacted table that together hold all data through batch `last`."""
    live_ids, remaining, tier_span = [], last + 1, 1
    while remaining:
        if remaining % (tier_span * COMPACT_EVERY):
            live_ids.append(remaining - 1)
            remaining -= tier_span
        else:
            tier_span *= COMPACT_EVERY
    return live_ids


def read_sink(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table so that it includes all streaming output written so far."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def summed_increments(
    spark: SparkSession, table: str, keys: Sequence[str], *counts: str
) -> DataFrame:
    """Sum the `counts` columns by `keys` over a batch table of increments."""
    return read_sink(spark, table).groupBy(*keys).sum(*counts).toDF(*keys, *counts)


def latest_revisions(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per key from a table written by `write_revisions`."""
    return _latest_per_key(live_rows(spark, table), keys)


def live_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read a compacted table, excluding batches superseded by a later compaction."""
    batch_ids = (
        spark.sql(f"SHOW PARTITIONS {table}")
        .selectExpr("bigint(split_part(partition, '=', 2))")
        .collect()
    )
    (last_batch_id,) = max(batch_ids, default=[-1])
    return read_sink(spark, table).filter(
        F.col(BATCH_ID).isin(live_batches(last_batch_id))
    )


def live_rows_sql(table: str, last: int) -> str:
    """Return a subquery for a compacted table's live rows as of batch `last`, for a view recreated on every batch."""
    return f"(SELECT * FROM {table} WHERE {BATCH_ID} IN ({', '.join(map(str, live_batches(last)))}))"


def _latest_per_key(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = revisions.drop(*keys, BATCH_ID).columns
    return revisions.groupBy(*keys).agg(
        *[F.max_by(name, BATCH_ID).alias(name) for name in value_cols]
    )


def _get_table_owner(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(OWNER_PROPERTY)


def _start_query(
    stream: DataFrame,
    options: StreamOptions,
    start: Callable[[DataStreamWriter], StreamingQuery],
) -> StreamingQuery:
    spark = stream.sparkSession
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # The state partition count is fixed on first start and never coalesced, so default to the cluster's parallelism.
    partition_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with fallback_settings(spark, STREAM_SETTINGS | partition_settings):
        return start(
            stream.writeStream.option("checkpointLocation", options.checkpoint).trigger(
                **trigger
            )
        )
