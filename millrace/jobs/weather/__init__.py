"""Jobs on daily station readings: tables, record highs and lows, and time-series analysis."""

from millrace.jobs.weather.sequences import (
    station_sequence_anomalies,
    station_smoothing_forecast,
)
from millrace.jobs.weather.stations import nearest_stations, running_totals_to_daily
from millrace.jobs.weather.temperatures import (
    autoregressive_forecast,
    rainfall_exponentiality,
    rolling_forecast_examples,
    seasonal_decomposition,
    series_autocorrelation,
    series_stationarity,
    temperature_forecast_model,
)

__all__ = [
    "autoregressive_forecast",
    "nearest_stations",
    "rainfall_exponentiality",
    "rolling_forecast_examples",
    "running_totals_to_daily",
    "seasonal_decomposition",
    "series_autocorrelation",
    "series_stationarity",
    "station_sequence_anomalies",
    "station_smoothing_forecast",
    "temperature_forecast_model",
]
