"""Deduplicate streaming messages regardless of how late they arrive or how often they are redelivered.

A state store would either grow without bound or evict IDs and then drop or duplicate late messages. Instead, seen IDs
are stored as files under the checkpoint directory, bucketed so that all duplicates of a message share a bucket. Each
micro-batch reads only the buckets for its own messages. Duplicates within a micro-batch are removed by a batch
aggregation, whose map-side partial aggregation reduces bursts of duplicates before the shuffle.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.joins import lookup_join
from millrace.plans.lineage import cached
from millrace.sources.storage import hadoop_path
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import BATCH_ID, for_each_batch

ZONE = "id_zone"


def bucket_by_day(time: str = "publish_time") -> Column:
    """Return a daily bucket ID for messages whose duplicates share a timestamp."""
    return F.zeroifnull(F.unix_date(F.to_date(time)))


def bucket_by_id_range(
    key: str, ids_per_range: int = 1 << 20, num_buckets: int = 256
) -> Column:
    """Return a range-based bucket ID for records with only an integer ID. Sequential IDs hit few buckets at a time."""
    return F.zeroifnull(F.expr(f"pmod({key} div {ids_per_range}, {num_buckets})"))


def for_each_deduplicated_batch(
    messages: DataFrame,
    key: str,
    handler: Callable[[DataFrame, int], object],
    options: StreamOptions,
    bucket_expr: Column | None = None,
    read_once: bool = False,
) -> StreamingQuery:
    """Call `handler(df, batch_id)` for each micro-batch, deduplicated by `key` within and across batches.

    `bucket_expr` must give the same integer for all duplicates of a message. It defaults to the day of `publish_time`.

    Every micro-batch after the first needs an extra scan to find its buckets. With `read_once`, that scan caches the
    batch to avoid rereading the source, which is worthwhile for narrow rows that are expensive to compute.
    """
    seen_ids_dir = f"{options.checkpoint}/seen_ids"

    def process_new_records(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.dropDuplicates([key])
        if batch_id > 0:
            deduplicated_df = lookup_join(
                deduplicated_df,
                _read_seen_ids(batch_df, key, seen_ids_dir, batch_id),
                [key],
                how="left_anti",
            )
        with cached(deduplicated_df):
            handler(deduplicated_df.drop(ZONE), batch_id)
            ids_writer = deduplicated_df.select(
                key, ZONE, F.lit(batch_id).alias(BATCH_ID)
            ).write.mode("overwrite")
            ids_writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                ZONE, BATCH_ID
            ).parquet(seen_ids_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if read_once and batch_id > 0 else nullcontext():
            process_new_records(batch_df, batch_id)

    return for_each_batch(
        messages.withColumn(
            ZONE, bucket_by_day() if bucket_expr is None else bucket_expr
        ),
        process_batch,
        options,
    )


def _read_seen_ids(
    batch_df: DataFrame, key: str, folder: str, batch_id: int
) -> DataFrame:
    """Read earlier batches' IDs from this batch's buckets, excluding any written by a failed attempt of this batch."""
    spark = batch_df.sparkSession
    filesystem, _ = hadoop_path(spark, folder)
    bucket_paths = [
        f"{folder}/{ZONE}={bucket}"
        for (bucket,) in batch_df.select(ZONE).distinct().collect()
    ]
    existing_paths = [
        path for path in bucket_paths if filesystem.exists(hadoop_path(spark, path)[1])
    ]
    if not existing_paths:
        return batch_df.select(key).limit(0)
    reader = spark.read.schema(batch_df.select(key).schema).option("basePath", folder)
    return (
        reader.parquet(*existing_paths).filter(F.col(BATCH_ID) < batch_id).select(key)
    )
