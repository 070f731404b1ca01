"""Flight on-time records: time zones, delay analysis, models and streams."""

from millrace.jobs.flights.analysis import (
    airport_ratio_correlations,
    arrival_delay_deciles,
    arrival_delay_distribution,
    cancel_decision_table,
    delay_contingency,
    delay_slope_rmse,
    delays_at_top_airports,
    equal_frequency_bins,
    ontime_posterior,
)
from millrace.jobs.flights.covariances import carrier_delay_covariances
from millrace.jobs.flights.enrichment import stream_flight_enrichment
from millrace.jobs.flights.evaluation import (
    ontime_explanations,
    ontime_model_evaluation,
    ontime_response_curves,
    ontime_roc_calibration,
    ontime_sliced_metrics,
)
from millrace.jobs.flights.models import (
    arrival_delay_linear_model,
    flight_training_set,
    ontime_airport_model,
    ontime_feature_ablation,
    ontime_logistic_model,
    ontime_neural_model,
    ontime_tree_models,
)
from millrace.jobs.flights.promotion import ontime_model_promotion
from millrace.jobs.flights.quality import (
    airport_coverage,
    flight_column_profile,
    flight_schema_anomalies,
)
from millrace.jobs.flights.records import (
    flight_movements_unpivot,
    flight_random_sample,
    flight_train_days,
)
from millrace.jobs.flights.streams import (
    stream_airport_board,
    stream_airport_delays,
    stream_daily_late_share,
    stream_ontime_scoring,
)
from millrace.jobs.flights.timeline import (
    flight_attribute_records,
    flight_lifecycle_events,
)

__all__ = [
    "airport_coverage",
    "airport_ratio_correlations",
    "arrival_delay_deciles",
    "arrival_delay_distribution",
    "arrival_delay_linear_model",
    "cancel_decision_table",
    "carrier_delay_covariances",
    "delay_contingency",
    "delay_slope_rmse",
    "delays_at_top_airports",
    "equal_frequency_bins",
    "flight_attribute_records",
    "flight_column_profile",
    "flight_lifecycle_events",
    "flight_movements_unpivot",
    "flight_random_sample",
    "flight_schema_anomalies",
    "flight_train_days",
    "flight_training_set",
    "ontime_airport_model",
    "ontime_explanations",
    "ontime_feature_ablation",
    "ontime_logistic_model",
    "ontime_model_evaluation",
    "ontime_model_promotion",
    "ontime_neural_model",
    "ontime_posterior",
    "ontime_response_curves",
    "ontime_roc_calibration",
    "ontime_sliced_metrics",
    "ontime_tree_models",
    "stream_airport_board",
    "stream_airport_delays",
    "stream_daily_late_share",
    "stream_flight_enrichment",
    "stream_ontime_scoring",
]
