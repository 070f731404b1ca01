"""File-based streaming sources. Jobs also accept any other streaming DataFrame."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.columns import Schema
from millrace.plans.shaping import is_small_scan
from millrace.session import use_utc
from millrace.sources.datasets import load_table, table_path_pattern


def watch_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that match `path`, picking up new files as they arrive."""
    use_utc(spark)
    reader = spark.readStream.format(file_format).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).load(path)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Stream an input table, reading existing files in the first micro-batch and new files as they arrive.

    With `spread`, a table with few files is repartitioned across all cores, for jobs that do not begin with a shuffle.
    """
    table_df = load_table(spark, data_dir, table_name)
    stream_df = watch_files(
        spark, table_path_pattern(data_dir, table_name), table_df.schema
    )
    return (
        stream_df.repartition(spark.sparkContext.defaultParallelism)
        if spread and is_small_scan(table_df)
        else stream_df
    )


def replay_archive(
    archive_df: DataFrame,
    time_col: str,
    landing_dir: str,
    *jobs: Callable[[DataFrame], StreamingQuery],
    steps: int = 3
) -> None:
    """Backfill order-sensitive jobs by replaying archived messages in `time_col` order.

    The archive is appended to `landing_dir` in `steps` time ranges with similar row counts. After each write, every job
    is started on a stream of that directory and must terminate once it has processed all available data.
    """
    probabilities = [step / steps for step in range(1, steps)]
    micros_df = archive_df.select(F.unix_micros(time_col).alias("micros"))
    boundaries = [
        F.timestamp_micros(F.lit(int(q)))
        for q in sorted(set(micros_df.approxQuantile("micros", probabilities, 0.01)))
    ]
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = (
            archive_df if start is None else archive_df.filter(F.col(time_col) >= start)
        )
        batch_df = batch_df if end is None else batch_df.filter(F.col(time_col) < end)
        batch_df.write.mode("append").parquet(landing_dir)
        for query in [
            job(watch_files(archive_df.sparkSession, landing_dir, archive_df.schema))
            for job in jobs
        ]:
            query.awaitTermination()
