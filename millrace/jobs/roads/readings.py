"""Parsing of road sensor messages, which contain one unquoted CSV line per lane and reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.cleaning import parse_records

FIELDS = ["timestamp", "latitude", "longitude", "highway", "direction", "lane", "speed"]
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
FIELD_PATTERNS = {
    "timestamp": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d",
    "latitude": DECIMAL_PATTERN,
    "longitude": DECIMAL_PATTERN,
    "lane": r"[+-]?\d+",
    "speed": DECIMAL_PATTERN,
}


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into typed columns and drop invalid messages.

    The `sent` struct holds the raw field strings. `location_key` combines the coordinates, highway and direction, and
    `sensor_id` identifies one lane at that location.
    """
    readings = parse_records(
        messages, "payload", FIELDS, "sent", patterns=FIELD_PATTERNS
    ).selectExpr(
        "*",
        "concat_ws(',', sent.latitude, sent.longitude, sent.highway, sent.direction) AS location_key",
        "concat_ws(',', location_key, sent.lane) AS sensor_id",
        "try_cast(sent.timestamp AS timestamp) AS reading_time",
        "try_cast(sent.latitude AS double) AS latitude",
        "try_cast(sent.longitude AS double) AS longitude",
        "sent.highway",
        "sent.direction",
        "try_cast(sent.lane AS int) AS lane",
        "try_cast(sent.speed AS double) AS speed",
    )
    return readings.filter(F.isnotnull("reading_time") & F.isnotnull("lane"))
