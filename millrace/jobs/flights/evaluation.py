"""Evaluation and explanation of any model that predicts the probability of an on-time arrival."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.flights.records import (
    CANCEL_THRESHOLD,
    DECISIONS,
    TAKEOFF_FEATURES,
    label_completed_flights,
)
from millrace.ml.explain import explain_by_baseline, partial_dependence
from millrace.ml.metrics import (
    group_by_slices,
    calibration_curve,
    classification_report,
    decision_metrics,
    r_squared,
)
from millrace.ml.scoring import LinearScorer, Scorer
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

# Default models, baseline feature values and partial dependence grids.
DEFAULT_ONTIME_MODEL = LinearScorer(
    6.0, {"dep_delay": -0.19, "taxi_out": -0.2, "distance": 0.0006}, log_odds=True
)
DEFAULT_DELAY_MODEL = LinearScorer(-20.0, {"dep_delay": 1.0, "taxi_out": 1.0})
BASELINE_FEATURE_VALUES = {"dep_delay": 13.3, "taxi_out": 16.0, "distance": 500.0}
FEATURE_SWEEP_RANGES = {"dep_delay": range(-20, 60), "distance": range(10, 2000, 10)}


def ontime_explanations(
    spark: SparkSession,
    data_dir: str,
    model: Scorer = DEFAULT_ONTIME_MODEL,
    baseline: Mapping[str, float] = BASELINE_FEATURE_VALUES,
    min_impact: float = 0.3,
) -> DataFrame:
    """Attribute each flight's score to the feature that changes it most when replaced with its baseline value."""
    flights = load_table(spark, data_dir, "flights").dropna(subset=TAKEOFF_FEATURES)
    explanations = explain_by_baseline(
        flights, model, baseline, min_impact, "probability"
    )
    return explanations.select("flight_id", "probability", "max_impact", "reason")


def ontime_response_curves(
    spark: SparkSession,
    data_dir: str,
    model: Scorer = DEFAULT_ONTIME_MODEL,
    grids: Mapping[str, Sequence[int]] = FEATURE_SWEEP_RANGES,
    feature_cols: Sequence[str] = TAKEOFF_FEATURES,
) -> DataFrame:
    """Compute partial dependence curves: vary one feature at a time over its grid and average all flights' scores."""
    flights = load_table(spark, data_dir, "flights").select(*feature_cols).dropna()
    return partial_dependence(flights, model, grids, "mean_probability")


def ontime_sliced_metrics(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    model: Scorer = DEFAULT_ONTIME_MODEL,
) -> DataFrame:
    """Export cancel decision metrics, overall and sliced by carrier, origin and destination."""
    out = out or Workspace.fresh(spark)
    scored = model(
        label_completed_flights(load_table(spark, data_dir, "flights")), "probability"
    )
    metric_exprs = decision_metrics(
        "ontime", "probability", CANCEL_THRESHOLD, DECISIONS
    )
    metrics = checkpoint(
        group_by_slices(scored, ["carrier", "origin", "dest"]).agg(*metric_exprs)
    )
    export(metrics, out.folder("ontime_sliced_metrics"), "json")
    return metrics


def ontime_roc_calibration(
    spark: SparkSession, data_dir: str, model: Scorer = DEFAULT_ONTIME_MODEL
) -> DataFrame:
    """Return outcome counts per 1% bin of predicted probability, with the ROC curve, its AUC and a grade."""
    scored = model(
        label_completed_flights(load_table(spark, data_dir, "flights")), "probability"
    )
    curve = calibration_curve(
        scored, "ontime", "probability", mistake_means=["dep_delay"]
    )
    return curve.withColumnsRenamed(
        {"positives": "num_ontime", "negatives": "num_late"}
    )


def ontime_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    model: Scorer = DEFAULT_ONTIME_MODEL,
    delay_model: Scorer = DEFAULT_DELAY_MODEL,
    threshold: float = CANCEL_THRESHOLD,
) -> DataFrame:
    """Report confusion matrix, precision, recall, F1, accuracy and log loss for `model`, and R2 for `delay_model`."""
    scored = delay_model(
        model(
            label_completed_flights(load_table(spark, data_dir, "flights")), "chance"
        ),
        "predicted_delay",
    )
    delay_r2 = r_squared("arr_delay", "predicted_delay")
    return classification_report(
        scored, "ontime", "chance", threshold, ["late", "ontime"], delay_r2=delay_r2
    )
