"""Read, write and inspect tables and views in the session catalog."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import sql_literal
from millrace.operators.ranking import top_k

Result = TypeVar("Result")


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def require_table(spark: SparkSession, table: str) -> None:
    """Raise `MissingTableError` if `table` does not exist."""
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"Table {table} does not exist")


def default_location(spark: SparkSession, table: str) -> str:
    """Return the table's default location under its database directory."""
    database, _, name = table.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name.lower()}"


def create_with_path_fallback(
    spark: SparkSession, table: str, create: Callable[[dict[str, str]], Result]
) -> Result:
    """Call `create({})`, falling back to `create({"path": location})` if the table location already exists.

    Without a persistent catalog, data files outlive the table metadata, and Spark only reuses an existing location
    if the path is explicit. Passing it lets jobs be rerun and streams be resumed from any session.
    """
    try:
        return create({})
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        return create({"path": default_location(spark, table)})


def replace_table(
    df: DataFrame, table: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table and return it, preserving any custom location."""
    spark = df.sparkSession
    location_options = (
        _custom_location_options(spark, table)
        if spark.catalog.tableExists(table)
        else {}
    )
    writer = df.write.format("parquet").mode("overwrite").options(**location_options)
    create_with_path_fallback(
        spark,
        table,
        lambda path_options: writer.saveAsTable(
            table, partitionBy=partition_by, **path_options
        ),
    )
    return spark.table(table)


def append_table(df: DataFrame, table: str, create: bool = False) -> DataFrame:
    """Append `df` by column name and return the table. The table must exist unless `create` is true."""
    if not create:
        require_table(df.sparkSession, table)
    df.write.mode("append").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def create_table(
    spark: SparkSession, table: str, columns_ddl: str, partition_ddl: str
) -> None:
    """Create a partitioned table from DDL column lists if it does not exist."""

    def create(path_options: dict[str, str]) -> None:
        location_clause = (
            f"LOCATION {sql_literal(path_options['path'])}" if path_options else ""
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet PARTITIONED BY ({partition_ddl}) {location_clause}"
        )
        if path_options:
            spark.catalog.recoverPartitions(table)

    if not spark.catalog.tableExists(table):
        create_with_path_fallback(spark, table, create)


def replace_partition(
    df: DataFrame,
    table: str,
    column: str,
    value: str | int,
    subpartition_by: Sequence[str] = (),
) -> None:
    """Overwrite a single partition with `df`, leaving other partitions unchanged.

    If the table does not exist, create it partitioned by `column`, then by the `subpartition_by` columns of `df`.
    """
    spark = df.sparkSession
    dtypes = dict(df.dtypes) | {
        column: "bigint" if isinstance(value, int) else "string"
    }
    partition_ddl = ", ".join(
        f"{name} {dtypes[name]}" for name in (column, *subpartition_by)
    )
    create_table(
        spark,
        table,
        df.drop(*subpartition_by).schema.toNullable().toDDL(),
        partition_ddl,
    )
    partition_spec = (
        ", ".join([f"{column} = {sql_literal(value)}", *subpartition_by])
        .replace("{", "{{")
        .replace("}", "}}")
    )
    select_list = ", ".join(
        f"`{name}`" for name in spark.table(table).drop(column).columns
    )
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_spec}) SELECT {select_list} FROM {{rows}}",
        rows=df,
    )


def replace_partitioned_table(
    df: DataFrame, table: str, partition_by: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table partitioned by `partition_by` and sorted by `cluster_by`.

    Filters on `partition_by` prune partitions, and filters on `cluster_by` skip row groups. Skewed partitions are
    written by multiple tasks.
    """
    if cluster_by:
        # Use the source partition ID as a tiebreaker so rows with identical keys can be spread across tasks.
        range_partitioned_df = df.withColumn(
            "_source", F.spark_partition_id()
        ).repartitionByRange(partition_by, *cluster_by, "_source")
        output_df = range_partitioned_df.drop("_source").sortWithinPartitions(
            partition_by, *cluster_by
        )
    else:
        output_df = df.hint("rebalance", partition_by)
    return replace_table(output_df, table, partition_by=partition_by)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the partition column names of `table`."""
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def read_partitions(
    spark: SparkSession, table: str, first=None, last=None
) -> DataFrame:
    """Read partitions from `first` to `last`, inclusive. At least one bound is required."""
    if first is None and last is None:
        raise ValueError(f"Reading {table} needs a bound on its partition column")
    partition_cols = partition_columns(spark, table)
    if not partition_cols:
        raise ValueError(f"Table {table} is not partitioned")
    df = spark.table(table)
    if first is not None:
        df = df.filter(F.col(partition_cols[0]) >= first)
    return df if last is None else df.filter(F.col(partition_cols[0]) <= last)


def read_wildcard_tables(
    spark: SparkSession, wildcard: str, suffix_filter: Column | str = "true"
) -> DataFrame:
    """Union the tables matching `database.prefix*`, adding the rest of each name as `table_suffix`.

    `suffix_filter` is a predicate on `table_suffix`. It is constant-folded per table, so excluded tables are never
    scanned.
    """
    database, _, prefix = wildcard.removesuffix("*").rpartition(".")
    database = database or spark.catalog.currentDatabase()
    table_dfs = [
        spark.table(f"{database}.{name}").withColumn(
            "table_suffix", F.lit(name[len(prefix) :])
        )
        for name in list_tables(spark, database, f"{prefix}*")
    ]
    if not table_dfs:
        raise MissingTableError(f"No table matches {wildcard}")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    ).filter(suffix_filter)


def list_tables(spark: SparkSession, database: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the tables in `database` that match `pattern`, excluding views."""
    tables = spark.catalog.listTables(database, pattern)
    return sorted(
        table.name for table in tables if table.tableType in ("MANAGED", "EXTERNAL")
    )


def define_view(
    spark: SparkSession, view: str, query: str, description: str
) -> DataFrame:
    """Create or replace a view with `description` as its comment, and return it."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {sql_literal(description)} AS {query}"
    )
    return spark.table(view)


def snapshot_view(
    spark: SparkSession,
    view: str,
    table: str,
    description: str,
    column_descriptions: Mapping[str, str],
) -> DataFrame:
    """Overwrite `table` with a snapshot of `view`, set the table and column comments, and return the table."""
    df = spark.table(view)
    for name, comment in column_descriptions.items():
        df = df.withMetadata(name, {"comment": comment})
    replace_table(df, table)
    spark.sql(f"COMMENT ON TABLE {table} IS {sql_literal(description)}")
    return spark.table(table)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return each table's row count, column count, partition columns and size in bytes, ranked by row count."""

    def get_table_stats(name: str) -> DataFrame:
        table_df = spark.table(f"{database}.{name}")
        partition_cols = ",".join(partition_columns(spark, f"{database}.{name}"))
        file_stats_df = table_df.groupBy(
            "_metadata.file_path", "_metadata.file_size"
        ).count()
        return file_stats_df.agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.lit(len(table_df.columns)).alias("column_count"),
            F.lit(partition_cols or None).cast("string").alias("partition_column"),
            F.zeroifnull(F.sum("file_size")).alias("size_bytes"),
        )

    table_names = list_tables(spark, database)
    if not table_names:
        raise MissingTableError(f"Database {database} has no tables")
    stats_df = reduce(DataFrame.unionByName, map(get_table_stats, table_names))
    return top_k(
        stats_df, [F.desc("row_count"), "table_name"], len(table_names), rank="row_rank"
    )


def _custom_location_options(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the `path` option if the table has a custom location, otherwise an empty dict."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    return (
        {}
        if details.get("Location") in (None, default_location(spark, table))
        else {"path": details["Location"]}
    )
