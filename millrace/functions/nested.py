"""Column expressions for JSON strings, arrays and arrays of structs."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, Schema, as_column, as_struct_type

# Matches a single JSON object with no nested objects or trailing content.
FLAT_JSON_OBJECT_PATTERN = r'\A\s*+\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}[ \t\r\n]*+\z'

# Maps each field type to a regex of the compatible types that Spark infers for JSON values.
JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it multiple times."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def parse_json_strict(text: ColumnOrName, schema: Schema) -> Column:
    """Parse a flat JSON object into a struct, returning null unless its keys and types match the schema exactly.

    `from_json` would accept missing keys, extra keys and numbers in string fields. JSON nulls are allowed.
    """
    schema = as_struct_type(schema)
    unsupported = [
        field.name
        for field in schema
        if field.dataType.simpleString() not in JSON_TYPES
    ]
    if unsupported:
        raise ValueError(
            f"Fields {unsupported} are not of a type among {list(JSON_TYPES)}"
        )
    fields_pattern = ", ".join(
        f"`?{re.escape(field.name)}`?: (?:VOID|{JSON_TYPES[field.dataType.simpleString()]})"
        for field in sorted(schema, key=lambda field: field.name)
    )

    def validate_and_cast(variant: Column) -> Column:
        return F.when(
            F.schema_of_variant(variant).rlike(rf"\AOBJECT<{fields_pattern}>\z"),
            variant.try_cast(schema),
        )

    # The parser ignores trailing content, so check for it here. There is none if the first `}` ends the string.
    is_single_object = (F.instr(text, "}") == F.length(text)) | as_column(text).rlike(
        FLAT_JSON_OBJECT_PATTERN
    )
    return F.when(is_single_object, let(F.try_parse_json(text), validate_and_cast))


def array_length(values: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def array_sum(values: ColumnOrName, dtype: str = "double") -> Column:
    """Sum the non-null elements, returning null if there are none."""
    return F.aggregate(
        values, F.lit(None).cast(dtype), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two arrays, ignoring extra elements in the longer one."""
    return F.coalesce(
        array_sum(F.zip_with(left, right, lambda a, b: a * b)), F.lit(0.0)
    )


def select_array_fields(array_col: str, *fields: str) -> Column:
    """Select `fields` from an array of structs. Unlike a lambda, this allows nested column pruning."""
    return F.arrays_zip(*[F.col(array_col)[field].alias(field) for field in fields])


def sorted_percentile(sorted_values: ColumnOrName, length: int, percent: int) -> Column:
    """Compute the linearly interpolated percentile of an array of known `length`, sorted in ascending order."""
    index, remainder = divmod((length - 1) * percent, 100)
    lower = F.get(sorted_values, index)
    upper = F.get(sorted_values, min(index + 1, length - 1))
    return lower + (upper - lower) * (remainder / 100)


def max_value_for_index(
    entries: ColumnOrName, index_field: str, index: int, value_field: str
) -> Column:
    """Return the maximum `value_field` among the array's structs whose `index_field` equals `index`."""
    return F.array_max(
        F.filter(entries, lambda entry: entry[index_field] == index)[value_field]
    )
