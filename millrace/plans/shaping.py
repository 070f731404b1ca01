"""Parallelism, evaluation order and broadcast decisions."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 500_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a file scan has too few files and partitions to be sure of using every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.rdd.getNumPartitions() <= num_cores and 0 < len(df.inputFiles()) < num_cores
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Larger inputs are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(df)
        else df
    )


def task_count(spark: SparkSession) -> int:
    """Return a task count for compute-heavy stages with small inputs, which AQE would coalesce into too few tasks."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def before_expansion(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before they are exploded."""
    return df.repartition(task_count(df.sparkSession))


def limit_partition_rows(df: DataFrame, limit: int) -> DataFrame:
    """Repartition `df` if any partition has more than `limit` rows. Triggers a job to count them.

    The new partitions target at most half of `limit` rows each. If none is oversized, `df` is returned unchanged.
    """
    total_rows, max_partition_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not total_rows or max_partition_rows <= limit:
        return df
    return df.repartition(
        max(
            ceil(2 * total_rows / limit),
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that later filters and projections reuse it instead of re-evaluating its expression.

    Catalyst inlines a regular column's expression into every filter it pushes down, but not a generator's.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def broadcast_if_small(
    df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count `rows` is at most `limit`, to avoid a shuffle join."""
    return F.broadcast(df) if rows <= limit else df
