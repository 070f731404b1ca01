"""Idempotent batch jobs that load raw log files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import rounded_ratio
from millrace.functions.times import parse_iso_timestamp
from millrace.jobs.weblogs.records import read_logs, extract_valid_logs
from millrace.operators.custom import run_sql_step
from millrace.operators.ordered import with_running_aggregate
from millrace.plans.lineage import cached, checkpoint
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export, fan_out, read_lines
from millrace.streaming.windows import aggregate_by_window


def load_logs(spark: SparkSession, input_folder: str, table: str) -> DataFrame:
    """Load valid log lines into a typed table, overwriting its contents."""
    return replace_table(read_logs(spark, input_folder), table)


def archive_and_filter(
    spark: SparkSession,
    input_folder: str,
    archive_folder: str,
    table: str,
    bytes_below: int = 120,
) -> DataFrame:
    """Archive all raw lines and load small responses into a table without `user_agent`, reading the input once."""

    def load_small_responses(lines: DataFrame) -> None:
        replace_table(
            extract_valid_logs(lines)
            .filter(F.col("num_bytes") < bytes_below)
            .drop("user_agent"),
            table,
        )

    fan_out(
        read_lines(spark, input_folder),
        lambda lines: export(lines, archive_folder, "text"),
        load_small_responses,
    )
    return spark.table(table)


def traffic_by_user(logs: DataFrame) -> DataFrame:
    """Aggregate page views and bytes served per user."""
    return logs.groupBy("user_id").agg(
        F.count("*").alias("page_views"),
        F.sum("num_bytes").alias("total_bytes"),
        F.max("num_bytes").alias("max_bytes"),
        F.min("num_bytes").alias("min_bytes"),
    )


def summarize_users(
    spark: SparkSession,
    input_folder: str,
    log_table: str,
    user_table: str,
    query: str | None = None,
) -> DataFrame:
    """Load the logs into `log_table` and write a per-user summary to `user_table`.

    The summary defaults to `traffic_by_user`. To override it, pass a SQL `query` that selects `FROM {logs}`.
    """
    logs = load_logs(spark, input_folder, log_table)
    return replace_table(
        run_sql_step(query, logs=logs) if query else traffic_by_user(logs), user_table
    )


def summarize_minutes(spark: SparkSession, input_folder: str, table: str) -> DataFrame:
    """Write page views per one-minute event-time window to `table`."""
    event_times = read_logs(spark, input_folder).select(
        parse_iso_timestamp("event_timestamp").alias("event_time")
    )
    return replace_table(
        aggregate_by_window(event_times, "event_time", 60, page_views=F.count("*")),
        table,
    )


def summarize_outcomes(
    spark: SparkSession, input_pattern: str, method_folder: str
) -> DataFrame:
    """Aggregate line counts and bytes by HTTP method and outcome (`normal` for a status below 400, else `suspect`).

    The line count per method is also written to `method_folder` as CSV.
    """
    requests = read_logs(spark, input_pattern).selectExpr(
        """substring_index(replace(http_request, '"'), ' ', 1) AS method""",
        "IF(http_response < 400, 'normal', 'suspect') AS outcome",
        "num_bytes",
    )
    summary = checkpoint(
        requests.groupBy("method", "outcome").agg(
            F.count("*").alias("total_freq"),
            rounded_ratio(F.sum("num_bytes"), F.count("num_bytes")).alias("mean_bytes"),
            F.sum("num_bytes").alias("total_bytes"),
        )
    )
    export(
        summary.groupBy("method").agg(F.sum("total_freq").alias("lines")),
        method_folder,
        "csv",
    )
    return summary


def user_running_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its user's running request count and cumulative bytes served."""
    logs = extract_valid_logs(
        load_table(spark, data_dir, "web_logs")
        .select("message_id", "payload")
        .distinct(),
        "payload",
    )
    requests = logs.select(
        "message_id",
        "user_id",
        parse_iso_timestamp("event_timestamp").alias("event_time"),
        "num_bytes",
    )
    totals = {"request_no": F.lit(1), "bytes_so_far": "num_bytes"}
    with cached(requests):
        return with_running_aggregate(
            requests, ["user_id"], ["event_time", "message_id"], **totals
        )
