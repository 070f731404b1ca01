"""Type casting, range filters and data quality checks for ingestion."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.columns import Schema, all_of, as_struct_type, record
from millrace.functions.text import split_literal
from millrace.plans.shaping import with_column_computed_once


@dataclass(frozen=True)
class Bounds:
    """A numeric range. `above` and `below` are exclusive; `at_least` and `at_most` are inclusive."""

    above: float | None = None
    at_least: float | None = None
    below: float | None = None
    at_most: float | None = None

    def contain(self, value: Column) -> Column:
        """Return a predicate that is true when `value` is non-null and within the range."""
        limits = [
            (self.above, value.__gt__),
            (self.at_least, value.__ge__),
            (self.below, value.__lt__),
            (self.at_most, value.__le__),
        ]
        return all_of(
            [
                value.isNotNull(),
                *(compare(limit) for limit, compare in limits if limit is not None),
            ]
        )


class UnhealthyDataError(RuntimeError):
    """Raised when a table fails a data quality check."""


def filter_by_bounds(df: DataFrame, column_bounds: Mapping[str, Bounds]) -> DataFrame:
    """Keep the rows whose columns all lie within their bounds."""
    return df.filter(
        all_of(bounds.contain(F.col(name)) for name, bounds in column_bounds.items())
    )


def parse_records(
    df: DataFrame,
    column: str,
    fields: Sequence[str],
    output_col: str,
    delimiter: str = ",",
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse unquoted delimited lines into a struct `output_col` of string `fields`, replacing `column`.

    Drops lines with the wrong field count and lines with a field that does not fully match its regex in `patterns`.
    The regex check is also how header lines are filtered out.
    """
    split = with_column_computed_once(
        df, output_col, split_literal(column, delimiter)
    ).filter(F.size(output_col) == len(fields))
    parsed = split.withColumn(
        output_col,
        record(**{field: F.get(output_col, i) for i, field in enumerate(fields)}),
    )
    checks = [
        F.col(output_col)[field].rlike(rf"\A(?:{pattern})\z")
        for field, pattern in (patterns or {}).items()
    ]
    return parsed.filter(all_of(checks)).drop(column)


def cast_to_schema(
    df: DataFrame, schema: Schema, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to `schema`. Null markers and invalid values become null; a year-only date parses as 1 January."""

    def cast_field(field) -> Column:
        value = df[field.name]
        if null_markers and df.schema[field.name].dataType == StringType():
            value = F.when(~value.isin(*null_markers), value)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, as_struct_type(schema)))


def assert_healthy(df: DataFrame, checks: Mapping[str, Bounds]) -> None:
    """Raise `UnhealthyDataError` unless every SQL aggregate, such as `count(*)`, is within bounds. Scans `df` once."""
    results = df.agg(
        *[
            F.struct(F.expr(metric), bounds.contain(F.expr(metric)))
            for metric, bounds in checks.items()
        ]
    ).first()
    failures = [
        f"{metric} is {value}"
        for metric, (value, passed) in zip(checks, results)
        if not passed
    ]
    if failures:
        raise UnhealthyDataError("Health check failed: " + ", ".join(failures))
