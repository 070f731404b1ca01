"""Wide-column data in long format, `(row_key, qualifier, family, cell_time, cell_value)`, sorted by row key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.operators.reshape import to_attribute_rows
from millrace.plans.shaping import task_count
from millrace.sources.catalog import replace_partition

CELL_COLUMNS = ["row_key", "qualifier", "family", "cell_time", "cell_value"]
KEY_SEPARATOR = "#"
MAX_BIGINT = 2**63 - 1


def row_key(*parts: ColumnOrName) -> Column:
    """Concatenate `parts` into a composite row key."""
    return F.concat_ws(KEY_SEPARATOR, *parts)


def newest_first(timestamp: ColumnOrName) -> Column:
    """Return a reverse timestamp for use in a row key, so the latest row sorts first."""
    return MAX_BIGINT - F.unix_millis(timestamp).cast("decimal(20,0)")


def to_cells(
    df: DataFrame,
    key: Column,
    family: str,
    time_col: str,
    values: Mapping[str, ColumnOrName],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `values` into one cell per non-null, non-empty value, passing through the `keep` columns."""
    keyed_df = df.withColumns(
        {"row_key": key, "family": F.lit(family), "cell_time": as_column(time_col)}
    )
    cells_df = to_attribute_rows(
        keyed_df,
        ["row_key", "family", "cell_time", *keep],
        values,
        "qualifier",
        "cell_value",
    )
    return cells_df.filter("cell_value != ''").select(*CELL_COLUMNS, *keep)


def range_partition_by_key(
    df: DataFrame, unpivot: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Range-partition and sort by row key so that key-range scans can skip row groups in unrelated files.

    `df` contains either cells or a few wide rows per `row_key`, which `unpivot` converts to cells after the shuffle.
    """
    if unpivot:
        cells_df = unpivot(
            df.repartitionByRange(task_count(df.sparkSession), "row_key")
        )
    else:
        cells_df = df.repartitionByRange("row_key", "qualifier", "cell_time")
    return cells_df.sortWithinPartitions("row_key", "qualifier")


def replace_family(cells_df: DataFrame, table: str, family: str) -> None:
    """Overwrite one column family of `table` with `cells_df`."""
    replace_partition(
        range_partition_by_key(cells_df.drop("family")), table, "family", family
    )


def scan_prefix(spark: SparkSession, table: str, prefix: str) -> DataFrame:
    """Return the cells whose row key starts with `prefix`."""
    return spark.table(table).filter(F.col("row_key").startswith(prefix))
