"""Checkpointing, materialization and caching of intermediate results, all tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from millrace.session import PARQUET_TIMESTAMP_SETTINGS, fallback_settings
from millrace.sources.storage import hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Shuffle files are not needed once a table is materialized, and splitting a skewed join key is worth an extra shuffle.
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
}

Store = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    Uses `spark.checkpoint.dir`, or else the context's existing directory. If neither is set, only a local session
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint directory, truncating its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a new directory, by default under the checkpoint directory, and read it back.

    Unlike a checkpoint, the copy is compact, supports column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    folder = folder or unique_scratch_path(spark, "table")
    with fallback_settings(spark, MATERIALIZE_SETTINGS):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a version of `stored` that writes intermediate tables to a scratch directory, which is deleted on exit."""
    scratch_dir = unique_scratch_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        filesystem, path = hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)


@contextmanager
def cached(df: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Its lineage is preserved, so lost partitions are recomputed.

    Cached partitions are sized adaptively unless `keep_partitioning` is set for later joins to reuse the partitioning.
    In that case the cache is populated eagerly, because Spark only knows its partitioning once it is materialized.
    """
    if df.is_cached:
        yield df
        return
    with fallback_settings(
        df.sparkSession, {ADAPTIVE_CACHE_SETTING: str(not keep_partitioning)}
    ):
        df.persist()
    try:
        if keep_partitioning:
            df.count()
        yield df
    finally:
        df.unpersist()
