"""Taxi trip jobs: fare features, fare models and real-time traffic."""

from millrace.jobs.taxi.features import (
    taxi_fare_features,
    taxi_feature_crosses,
    taxi_fitted_transform,
)
from millrace.jobs.taxi.models import (
    disputed_fare_weighted_model,
    taxi_baseline_metrics,
    taxi_fare_boosted_model,
    taxi_fare_tuning,
)
from millrace.jobs.taxi.traffic import (
    stream_early_results,
    stream_pickups_late_data,
    stream_trips_last_5min,
    taxi_latest_traffic,
)
from millrace.jobs.taxi.trips import (
    delivery_latency,
    taxi_hash_sample_split,
    typed_parquet_export,
)

__all__ = [
    "delivery_latency",
    "disputed_fare_weighted_model",
    "stream_early_results",
    "stream_pickups_late_data",
    "stream_trips_last_5min",
    "taxi_baseline_metrics",
    "taxi_fare_boosted_model",
    "taxi_fare_features",
    "taxi_fare_tuning",
    "taxi_feature_crosses",
    "taxi_fitted_transform",
    "taxi_hash_sample_split",
    "taxi_latest_traffic",
    "typed_parquet_export",
]
