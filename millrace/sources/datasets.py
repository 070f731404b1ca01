"""Input tables stored as `<name>.parquet` files or directories under a single data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import add_library_to_worker_path, use_utc


def table_path_pattern(data_dir: str, name: str) -> str:
    """Return a glob matching only this table. Streaming reads accept it for both a single file and a directory."""
    return f"{data_dir}/{name}.{{parquet}}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, first setting the session to UTC and adding the library to the worker path."""
    use_utc(spark)
    add_library_to_worker_path(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_sql_reference(data_dir: str, name: str) -> str:
    """Return a path-based table reference for the `FROM` clause of views that must outlive the session."""
    return f"parquet.`{data_dir}/{name}.parquet`"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a local relation from a few rows, such as fitted parameters, so reading it needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
