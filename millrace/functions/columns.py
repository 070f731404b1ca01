"""Conversions between column names, Python values and Column objects."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def sql_literal(value: str | int) -> str:
    """Format `value` as an escaped SQL literal, for DDL clauses that do not support parameter binding."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
