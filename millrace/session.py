"""Spark session setup and the settings that the jobs expect."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"

# Spark's default INT96 encoding has no time zone metadata for other readers and no statistics for predicate pushdown.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    ADAPTIVE_EXECUTION: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `SETTINGS`. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    add_library_to_worker_path(spark)
    return spark


def add_library_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add this library's location to `PYTHONPATH` so that Python workers can import it."""
    sc = spark.sparkContext
    library_root = str(Path(__file__).resolve().parents[1])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and library_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, library_root])
        )


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC. Every source calls this, so results are consistent across sessions."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the session's previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only the `settings` that are not already set on the session."""
    return changed_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )
