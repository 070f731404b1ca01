"""Conversions between nested, wide and long formats. Only `pivot_elements` shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, all_of, as_column, record


def unnest(df: DataFrame, offsets: bool = False, **arrays: ColumnOrName) -> DataFrame:
    """Explode each array in turn, as in `unnest(visits, hit="hits", product="hit.products")`.

    Rows with a null or empty array are dropped. With `offsets`, `<name>_offset` holds the element's 0-based index.
    """
    for name, array_col in arrays.items():
        element = (
            F.posexplode(array_col).alias(f"{name}_offset", name)
            if offsets
            else F.explode(array_col).alias(name)
        )
        df = df.select("*", element)
    return df


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    projections: Sequence[Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Expand each row into one row per projection, with `id_cols` first. Projections must define the same columns."""
    return df.select(
        *id_cols,
        F.inline(F.array(*[record(**projection) for projection in projections])),
    )


def pivot_elements(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: ColumnOrName,
    columns: Mapping[str, str],
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot long to wide: one row per key with the maximum `value` of each element, plus any `extra_aggs`.

    `columns` maps the element codes in the pivot column `name` to output column names.
    """
    element, value = F.col(name), as_column(value)
    pivot_aggs = {
        column: F.max(F.when(element == code, value))
        for code, column in columns.items()
    }
    return df.groupBy(*keys).agg(
        *[
            aggregate.alias(column)
            for column, aggregate in (pivot_aggs | extra_aggs).items()
        ]
    )


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    name: str,
    groups: Mapping[str, Mapping[str, str]],
    required: Sequence[str],
) -> DataFrame:
    """Unpivot repeated column groups into rows, dropping those with a null or empty string in a `required` field."""
    long_df = stack(
        df,
        id_cols,
        [{name: F.lit(group), **fields} for group, fields in groups.items()],
    )
    dtypes = dict(long_df.dtypes)
    return long_df.filter(
        all_of(
            long_df[f] != "" if dtypes[f] == "string" else long_df[f].isNotNull()
            for f in required
        )
    )


def to_attribute_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    attributes: Mapping[str, ColumnOrName],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot non-null attributes into `(name, value)` rows, casting the values to strings."""
    projections = [
        {name: F.lit(label), value: as_column(column).cast("string")}
        for label, column in attributes.items()
    ]
    return stack(df, id_cols, projections).filter(F.isnotnull(value))


def to_stage_events(
    df: DataFrame,
    stages: Mapping[str, str],
    columns_by_stage: Mapping[str, Sequence[str]],
    name: str,
    time_col: str,
) -> DataFrame:
    """Expand completed records into one point-in-time event per stage.

    `stages` maps event names, in order, to their timestamp columns; a null timestamp produces no event.
    `columns_by_stage` lists the columns that become available at each stage. They are null for earlier stages.
    """
    stage_order = list(stages)
    events_df = stack(
        df,
        df.columns,
        [{name: F.lit(stage), time_col: column} for stage, column in stages.items()],
    )
    masked_cols = {
        column: F.when(
            F.col(name).isin(stage_order[stage_order.index(stage) :]), F.col(column)
        )
        for stage, columns in columns_by_stage.items()
        for column in columns
    }
    return events_df.filter(F.isnotnull(time_col)).withColumns(masked_cols)
