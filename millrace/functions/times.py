"""Date and timestamp parsing, arithmetic and time zone conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)\z"
)
HHMM_PATTERN = r"\A\d{4}\z"

# CSV and JSON options that preserve microseconds; Spark's default formats truncate to milliseconds.
MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset, returning null for other formats or invalid times."""
    text = as_column(text)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a `yyyyMMdd` date, returning null for invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A\d{8}\z"),
        F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )


def floor_time(timestamp: ColumnOrName, seconds: float) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(round(seconds * 1_000_000)))
    )


def add_seconds(timestamp: ColumnOrName, seconds: float) -> Column:
    """Add a fixed number of seconds to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + round(seconds * 1_000_000))


def week_ending_sunday(day: ColumnOrName) -> Column:
    """Return the last date of the Monday-to-Sunday week containing `day`."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def is_hhmm(text: ColumnOrName) -> Column:
    """Check whether `text` has the `hhmm` format of exactly four digits."""
    return as_column(text).rlike(HHMM_PATTERN)


def hhmm_to_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour from an `hhmm` string, mapping `2400` to 0. Return null for other formats."""
    return F.when(is_hhmm(hhmm), F.substring(hhmm, 1, 2).try_cast("int") % 24)


def utc_offset_at_midnight(day: ColumnOrName, tz: ColumnOrName) -> Column:
    """Return the UTC offset of time zone `tz`, in seconds, at local midnight at the start of `day`."""
    midnight = _utc_midnight_seconds(day)
    return (
        midnight
        - F.unix_seconds(
            F.to_utc_timestamp(F.timestamp_seconds(midnight), as_column(tz))
        )
    ).cast("int")


def hhmm_to_utc(
    day: ColumnOrName, hhmm: ColumnOrName, utc_offset_seconds: ColumnOrName
) -> Column:
    """Convert a local `hhmm` time on `day` to a UTC timestamp using the given offset. Return null for other formats."""
    hours = F.substring(hhmm, 1, 2).try_cast("int")
    minutes = F.substring(hhmm, 3, 2).try_cast("int")
    epoch_seconds = (
        _utc_midnight_seconds(day)
        + hours * 3600
        + minutes * 60
        - as_column(utc_offset_seconds)
    )
    return F.when(is_hhmm(hhmm), F.timestamp_seconds(epoch_seconds))


def next_day_if_before(timestamp: ColumnOrName, start: ColumnOrName) -> Column:
    """Add 24 hours to `timestamp` if it is before `start`, to handle midnight rollover."""
    timestamp = as_column(timestamp)
    return F.when(
        timestamp < as_column(start), add_seconds(timestamp, SECONDS_PER_DAY)
    ).otherwise(timestamp)


def _utc_midnight_seconds(day: ColumnOrName) -> Column:
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
