"""Exponential smoothing forecasts and anomaly detection on per-station temperature sequences."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.weather.temperatures import load_daily_series
from millrace.ml.anomalies import ReconstructionModel
from millrace.operators.custom import grouped_apply
from millrace.plans.lineage import stored
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace

SMOOTHING_ALPHAS = np.arange(1, 10) / 10
SMOOTHED_SCHEMA = "station_id string, obs_date date, observed double, alpha double, forecast double, smoothed_level double"


def smooth_exponentially(days: pd.DataFrame) -> pd.DataFrame:
    """Compute one station's smoothed levels and one-step forecasts.

    Uses the alpha that minimizes the squared forecast error, choosing the smallest alpha on ties.
    """
    days = days.sort_values("obs_date").rename(columns={"obs_value": "observed"})
    values = days["observed"].to_numpy()
    levels = np.full((len(values), len(SMOOTHING_ALPHAS)), values[0])
    for day in range(1, len(values)):
        levels[day] = levels[day - 1] + SMOOTHING_ALPHAS * (
            values[day] - levels[day - 1]
        )
    best_index = ((values[1:, None] - levels[:-1]) ** 2).sum(axis=0).round(4).argmin()
    forecasts = np.append(np.nan, levels[:-1, best_index])
    return days.assign(
        alpha=SMOOTHING_ALPHAS[best_index],
        forecast=forecasts,
        smoothed_level=levels[:, best_index],
    )


def station_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    fit_fn: Callable[[pd.DataFrame], pd.DataFrame] = smooth_exponentially,
    schema: str = SMOOTHED_SCHEMA,
) -> DataFrame:
    """Apply `fit_fn` (exponential smoothing by default) to each station's full series of daily maxima.

    A series has at most one row per day, so it always fits in a single task.
    """
    return grouped_apply(
        load_daily_series(spark, data_dir).rows,
        ["station_id"],
        fit_fn,
        schema,
        max_group_rows=None,
    )


def temperature_sequences(readings: DataFrame, length: int) -> DataFrame:
    """Split each station's daily maxima into non-overlapping `temperatures` arrays of size `length`.

    Readings with a quality flag are included. A sequence is marked `is_normal` if none of its readings are flagged.
    """
    by_station_day = readings.where(
        "element_code = 'TMAX' AND obs_value IS NOT NULL"
    ).groupBy("station_id", "obs_date")
    daily_maxima = by_station_day.agg(
        F.max("obs_value").alias("value"), F.expr("count(qflag) = 0 AS is_normal")
    )
    sequence_index = F.expr(
        f"(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) - 1) div {length}"
    )
    sequences = (
        daily_maxima.withColumn("number", sequence_index)
        .groupBy("station_id", "number")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.bool_and("is_normal").alias("is_normal"),
            F.expr("sort_array(collect_list((obs_date, value))).value AS temperatures"),
        )
    )
    return sequences.where(F.size("temperatures") == length).drop("number")


def station_sequence_anomalies(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    length: int = 10,
    num_components: int = 3,
    threshold_factor: float = 2.0,
) -> DataFrame:
    """Fit and save a model of normal temperature sequences, then flag sequences with high reconstruction error."""
    out = out or Workspace.fresh(spark)
    sequences = stored(
        temperature_sequences(load_table(spark, data_dir, "station_readings"), length)
    )
    model = ReconstructionModel.fit(
        sequences.where("is_normal"),
        "temperatures",
        length,
        num_components,
        threshold_factor,
    )
    if model is None:
        null_score_exprs = [
            "double(NULL) AS distance",
            "double(NULL) AS threshold",
            "boolean(NULL) AS is_anomaly",
        ]
        return sequences.drop("temperatures").selectExpr("*", *null_score_exprs)
    model.save(spark, out.folder("models/temperature_sequences"))
    return model.score(sequences, "temperatures").drop("temperatures")
