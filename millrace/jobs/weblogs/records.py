"""Parsing and validation of web server log records, with one JSON object per line or message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nested import parse_json_strict
from millrace.functions.times import parse_iso_timestamp
from millrace.plans.shaping import with_column_computed_once
from millrace.sources.files import read_lines

LOG_SCHEMA = """ip string, user_id string, lat double, lng double, timestamp string, http_request string,
    http_response bigint, num_bytes bigint, user_agent string"""


def parse_logs(df: DataFrame, column: str) -> DataFrame:
    """Add the parsed `log` struct and its `event_time`, which is null if and only if the record is invalid.

    A valid record has exactly the keys and types of `LOG_SCHEMA` and a valid timestamp.
    """
    parsed = with_column_computed_once(df, "log", parse_json_strict(column, LOG_SCHEMA))
    return parsed.withColumn("event_time", parse_iso_timestamp("log.timestamp"))


def extract_valid_logs(
    df: DataFrame, column: str = "value", mark: str | None = None
) -> DataFrame:
    """Filter to valid records and replace `column` with its parsed fields, leaving `event_timestamp` as a string.

    If `mark` is set, keep all rows and add a boolean column of that name that is true for valid records.
    """
    parsed = parse_logs(df, column)
    is_valid = F.isnotnull("event_time")
    fields = [*df.drop(column).columns, "log.*"]
    logs = (
        parsed.select(*fields, is_valid.alias(mark))
        if mark
        else parsed.filter(is_valid).select(*fields)
    )
    return logs.withColumnRenamed("timestamp", "event_timestamp")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines log files and return the valid records."""
    return extract_valid_logs(read_lines(spark, path))
