"""Arithmetic, rounding and binning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column


def label_ranges(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence
) -> Column:
    """Return the label of the first edge strictly greater than `value`, or else the last label. Nulls are preserved."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    value = as_column(value)
    case_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def bucketize(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index of `value`. Each bucket includes its lower edge."""
    return label_ranges(value, edges, range(len(edges) + 1))


def range_bucket(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_buckets: int
) -> Column:
    """Bin `value` into equal-width buckets from `low` to `high`, numbered from 1. `high` maps to an overflow bucket."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    return 1 + F.floor(
        num_buckets
        * F.when(high == low, value * 0).otherwise((value - low) / (high - low))
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range `[low, high]`. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def logistic(value: Column) -> Column:
    """Convert log-odds to a probability using the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-value))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers, rounding half away from zero. Return null for a zero denominator.

    Rounding uses integer arithmetic because floating-point error can push an exact tie in either direction.
    """
    dividend = as_column(numerator).cast("decimal(30,0)") * 10**places
    divisor = F.nullif(as_column(denominator).cast("decimal(20,0)"), F.lit(0))
    remainder = dividend % divisor
    carry = F.when(
        2 * F.abs(remainder) >= F.abs(divisor), F.signum(dividend) * F.signum(divisor)
    ).otherwise(0)
    return ((dividend - remainder) / divisor + carry) / 10**places


def format_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest fixed-point string with at least one decimal place, such as `7.0`."""
    text = as_column(value).cast("string")
    fixed_point = F.format_string("%.20f", as_column(value))
    return F.when(
        text.contains("E"), F.regexp_replace(fixed_point, r"(\.\d+?)0*$", "$1")
    ).otherwise(text)
