"""Helpers for building test inputs and comparing results against expected rows or DuckDB queries."""

import contextlib
import io
import math
import os
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session
from millrace.streaming.sources import watch_files


def start_spark(temp_dir: Path) -> SparkSession:
    """Start a local Spark session that keeps its files under `temp_dir`."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Tests generate a lot of short-lived code, so they run fastest with only the C1 JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    spark = build_session("millrace-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(name: str) -> str:
    """Return the directory of the sample dataset `name`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_with_sample_schema(name: str, records: list[dict], path: Path) -> None:
    """Write records to Parquet using the schema of the sample table `name`. Missing fields are null."""
    schema = pq.ParquetDataset(
        f"{get_sample_data_dir('sf0.001')}/{name}.parquet"
    ).schema
    pq.write_table(
        pa.Table.from_pylist(
            records, pa.schema([field.with_nullable(True) for field in schema])
        ),
        path,
    )


class InputTableWriter:
    """Callable that writes test records as Parquet input tables and returns their data directory."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __call__(self, **tables: list[dict]) -> str:
        for name, records in tables.items():
            write_with_sample_schema(name, records, self.folder / f"{name}.parquet")
        return str(self.folder)


class StreamingFileSource:
    """Directory-backed streaming source that tests populate one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.deliveries = 0
        folder.mkdir()

    def deliver(self, records: list[dict]) -> DataFrame:
        """Write records to a new file and return a streaming DataFrame for starting or restarting the job."""
        self.deliveries += 1
        staging_path = self.folder / f"_{self.deliveries}"
        write_with_sample_schema(self.name, records, staging_path)
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")
        return self.stream()

    def stream(self) -> DataFrame:
        return watch_files(
            self.spark,
            str(self.folder),
            self.spark.read.parquet(str(self.folder)).schema,
        )


def corrupt_files(paths) -> None:
    """Overwrite files with invalid data so that a test fails if they are read."""
    assert [path.write_bytes(b"spoiled for the test") for path in paths]


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. If `df` has been collected, this is the final adaptive plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each table in `data_dir`."""
    connection = _connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return the rows as sorted tuples."""
    return _to_sorted_rows(duck(data_dir).sql(sql).to_arrow_table())


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query on the tables in `data_dir` and return a pandas DataFrame."""
    return duck(data_dir).sql(sql).df()


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    return math.sqrt(((actual - predicted) ** 2).mean(skipna=False))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = (labels == 1).sum()
    num_negatives = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    return _to_sorted_rows(df.toArrow())


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else sorted(data, key=_row_sort_key)
        for data in (actual, expected)
    )
    first_mismatch = next(
        ((a, e) for a, e in zip(actual, expected) if not _is_close(a, e)), None
    )
    assert first_mismatch is None and len(actual) == len(expected), (
        len(actual),
        len(expected),
        first_mismatch,
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `df` matches the DuckDB query's column names, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = duck(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    assert_rows_equal(
        _to_sorted_rows(_get_unmatched_rows(actual, expected)),
        _to_sorted_rows(_get_unmatched_rows(expected, actual)),
    )
    return actual.num_rows


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect().execute("SET TimeZone = 'UTC'")


def _get_unmatched_rows(table: pa.Table, other: pa.Table) -> pa.Table:
    """Return rows of `table` with no exact match in `other`. Only these need the slower approximate comparison."""
    connection = _connect()
    connection.register("these", table)
    connection.register("those", other)
    return connection.sql("FROM these EXCEPT ALL FROM those").to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {get_type_name(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares exact values first, so floating-point error does not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int | Decimal):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    return a == b
