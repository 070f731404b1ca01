"""Time-series analysis of every station's daily readings."""

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.scoring import pipeline_scorer
from millrace.ml.training import SEED, fit_on_expressions, save_model
from millrace.operators.aggregates import exact_quantiles
from millrace.operators.series import (
    TimeSeries,
    autocorrelation,
    cox_oakes,
    dickey_fuller,
    forecast_autoregression,
    count_holidays,
    build_rolling_examples,
    seasonal_decompose,
)
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace

HOLIDAYS = ("01-01", "07-04", "11-11", "12-25")
FORECAST_FEATURES = ["hist_mean", "hist_std", "doy"]


def load_daily_series(
    spark: SparkSession, data_dir: str, element: str = "TMAX"
) -> TimeSeries:
    """Load each station's highest unflagged reading of `element` per day. Defaults to maximum temperature."""
    readings = load_table(spark, data_dir, "station_readings")
    valid_readings = readings.filter(
        (F.col("element_code") == element) & F.isnull("qflag")
    )
    return TimeSeries.of_daily_maxima(
        valid_readings, "station_id", "obs_date", "obs_value"
    )


def rolling_forecast_examples(
    spark: SparkSession,
    data_dir: str,
    window_size: int = 14,
    offset: int = 2,
    labels: int = 2,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Build forecasting examples with a rolling history window, its statistics, calendar features and labels."""
    return build_rolling_examples(
        load_daily_series(spark, data_dir), window_size, offset, labels
    ).withColumns(
        {
            "doy": F.dayofyear("pred_date"),
            "dom": F.dayofmonth("pred_date"),
            "pred_month": F.month("pred_date"),
            "pred_year": F.year("pred_date"),
            "n_holidays": count_holidays("pred_date", 7, holidays),
        }
    )


def temperature_forecast_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train and save one random forest on the earliest 80% of all stations' examples, and forecast the latest 20%.

    `naive_forecast`, the last known value, is included as a baseline.
    """
    out = out or Workspace.fresh(spark)
    examples = rolling_forecast_examples(spark, data_dir, labels=1).selectExpr(
        "station_id",
        "pred_date",
        "label_0 AS observed",
        "element_at(history, -1) AS naive_forecast",
        *FORECAST_FEATURES
    )
    examples = checkpoint(
        examples.withColumn("departure", F.expr("observed - hist_mean"))
    )
    date_quintiles = exact_quantiles(examples, [], "pred_date", 5)
    is_train = F.col("pred_date") <= F.lit(
        date_quintiles.filter("boundary = 4").agg(F.min("pred_date")).first()[0]
    )
    # Trees cannot extrapolate, so predict the deviation from the recent mean, which is similar across climates.
    regressor = RandomForestRegressor(
        labelCol="departure", numTrees=10, featureSubsetStrategy="all", seed=SEED
    )
    model = fit_on_expressions(
        examples.filter(is_train),
        ["naive_forecast - hist_mean", *FORECAST_FEATURES],
        regressor,
    )
    save_model(model, out.folder("models/temperature_forecast"))
    return pipeline_scorer(model)(examples.filter(~is_train), "expected").selectExpr(
        "station_id",
        "pred_date",
        "observed",
        "hist_mean + expected AS forecast",
        "naive_forecast",
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = 10
) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each station's temperatures."""
    return autocorrelation(
        load_daily_series(spark, data_dir), lags, least_values=2 * (lags + 1)
    )


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, period: int = 365
) -> DataFrame:
    """Decompose each temperature series of at least two periods into trend, seasonal and residual components."""
    return seasonal_decompose(load_daily_series(spark, data_dir), period)


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Dickey-Fuller statistic of each station's temperatures. Strongly negative means stationary."""
    return dickey_fuller(load_daily_series(spark, data_dir), least_values=10)


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, order: int = 3, steps: int = 2
) -> DataFrame:
    """Fit an autoregressive model to each station's temperatures and forecast the next `steps` values."""
    return forecast_autoregression(
        load_daily_series(spark, data_dir),
        order,
        steps,
        least_values=max(10, order + 1),
    )


def rainfall_exponentiality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Cox-Oakes statistic to test whether each station's wet-day rainfall is exponentially distributed."""
    station_stats = cox_oakes(
        load_daily_series(spark, data_dir, "PRCP").rows, ["station_id"], "obs_value"
    )
    return station_stats.withColumnRenamed("values", "wet_days").filter("wet_days >= 2")
