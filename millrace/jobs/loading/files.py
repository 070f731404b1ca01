"""Load delimited text and CSV files into tables, and export query results to Parquet."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.catalog import append_table, replace_table
from millrace.sources.files import export, infer_csv_schema, read_csv, read_delimited


def load_delimited(
    spark: SparkSession,
    input_files: str,
    delimiter: str,
    fields: Sequence[str],
    load_date: date,
    table: str,
) -> DataFrame:
    """Append delimited records to an existing table as string `fields`, with their `filename` and `load_dt`."""
    records = read_delimited(spark, input_files, delimiter, fields)
    return append_table(records.withColumn("load_dt", F.lit(load_date)), table)


def load_csv(
    spark: SparkSession,
    input_files: str,
    table: str,
    schema: str | None = None,
    null_markers: Sequence[str] = (),
    infer_schema: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Create or replace a table from quoted CSV files with headers, conformed to a DDL `schema` or an inferred one.

    Records with the wrong number of fields go to `<table>_rejects`. Setting `multiline` explicitly saves a scan.
    """
    if infer_schema == (schema is not None):
        raise ValueError("Either declare a schema or ask for it to be inferred")
    target_schema = (
        infer_csv_schema(spark, input_files, null_markers) if infer_schema else schema
    )
    write_rejects = partial(replace_table, table=f"{table}_rejects")
    records = read_csv(
        spark,
        input_files,
        target_schema,
        header=True,
        null_markers=null_markers,
        multiline=multiline,
        rejects=write_rejects,
    )
    return replace_table(records, table)


def export_query(
    spark: SparkSession, query: str, output_folder: str, **tables: DataFrame
) -> DataFrame:
    """Write a SQL query's result as Parquet, and read it back using the schema stored in the files.

    Besides catalog tables, the query can reference the given `tables` through `{name}` placeholders.
    """
    export(spark.sql(query, **tables), output_folder, "parquet")
    return spark.read.parquet(output_folder)
