"""Distributed window operations for groups of any size.

A window function sorts a whole group in one task, which fails when a key is heavily skewed or there is no partition
key. These operators range-partition the rows into partitions of similar size instead. Each partition is scanned
independently, then combined with the same key's totals from the other partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.plans.lineage import checkpoint

# Aggregate name -> (aggregate function, function that merges two nullable partial results).
AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class PrefixScan:
    """An exclusive scan: the "sum", "min" or "max" of `value` over all preceding rows, or all following rows."""

    aggregate: str
    value: ColumnOrName
    following: bool = False


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **scans: PrefixScan,
) -> DataFrame:
    """Add one column per scan, partitioned by `keys`. Excludes the current row; an empty window frame gives null."""
    inputs = {f"_input_{name}": as_column(spec.value) for name, spec in scans.items()}
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), **inputs}
        )
    )

    def build_window_columns(
        prefix: str, partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        columns = {}
        for name, spec in scans.items():
            window = Window.partitionBy(*partition_cols).orderBy(
                F.desc(order_col) if spec.following else order_col
            )
            aggregate = AGGREGATES[spec.aggregate][0](f"_input_{name}")
            columns[prefix + name] = aggregate.over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        return columns

    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *[
            AGGREGATES[spec.aggregate][0](column).alias(column)
            for column, spec in zip(inputs, scans.values())
        ]
    )
    offset_cols = build_window_columns("_outside_", keys, "_slice")
    offsets = partition_totals.withColumns(offset_cols).dropna(
        "all", subset=list(offset_cols)
    )
    offsets = offsets.select(F.struct(*keys, "_slice").alias("_piece"), *offset_cols)

    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    local_scans = partitioned.withColumn("_position", row_number).withColumns(
        build_window_columns("_inside_", [*keys, "_slice"], "_position")
    )
    results = {
        name: AGGREGATES[spec.aggregate][1](
            F.col(f"_outside_{name}"), F.col(f"_inside_{name}")
        )
        for name, spec in scans.items()
    }
    # Only a partition's first and last keys can span partitions, so `offsets` has at most two rows per partition.
    joined = local_scans.join(
        F.broadcast(offsets), F.struct(*keys, "_slice") == F.col("_piece"), "left"
    )
    return joined.select(
        *df.columns, *[value.alias(name) for name, value in results.items()]
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregate: str = "sum",
    **values: ColumnOrName,
) -> DataFrame:
    """Add the running "sum", "min" or "max" of each value, up to and including the current row."""
    scanned = prefix_scan(
        df,
        keys,
        order_by,
        **{name: PrefixScan(aggregate, value) for name, value in values.items()},
    )
    combine = AGGREGATES[aggregate][1]
    return scanned.withColumns(
        {name: combine(F.col(name), as_column(value)) for name, value in values.items()}
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Add a consecutive bigint row number starting at `first`. `order_by` must be unique within each key."""
    scanned = prefix_scan(
        df, keys, order_by, **{output_col: PrefixScan("sum", F.lit(1))}
    )
    return scanned.withColumn(output_col, F.zeroifnull(output_col) + first)


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the lag of `value_col`, or its lead if `following`. `order_by` is ascending and must be unique per key."""
    entry = F.struct(*order_by, F.col(value_col).alias("_value"))
    scanned = prefix_scan(
        df,
        keys,
        order_by,
        **{output_col: PrefixScan("min" if following else "max", entry, following)},
    )
    return scanned.withColumn(output_col, F.col(output_col)["_value"])
