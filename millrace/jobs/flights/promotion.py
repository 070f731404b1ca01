"""Weekly retraining of the on-time model, with validation before a new version is promoted to serving."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.flights.records import TAKEOFF_FEATURES, label_completed_flights
from millrace.ml.scoring import pipeline_scorer
from millrace.ml.training import fit_logistic, save_model, fit_in_parallel
from millrace.plans.lineage import cached
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import literal_table, load_table
from millrace.workspace import Workspace

PROMOTION_DECISION_SCHEMA = """week_start date, train_flights bigint, eval_flights bigint, candidate_accuracy double,
    baseline_week date, baseline_accuracy double, promoted boolean"""


def ontime_model_promotion(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    min_accuracy: float = 0.8,
) -> DataFrame:
    """Train a candidate for each week on all earlier weeks, and promote it if it passes validation on that week.

    A candidate must reach `min_accuracy` and be at least as accurate as the serving model. All candidates are saved
    under `models/ontime_candidates` and the promotion decisions are written to a table. A promoted candidate is also
    saved under `serving/ontime`, versioned by week.
    """
    out = out or Workspace.fresh(spark)
    flights = label_completed_flights(load_table(spark, data_dir, "flights"))
    flights = flights.select(
        F.trunc("fl_date", "week").alias("week"), "ontime", *TAKEOFF_FEATURES
    )

    def compute_accuracy(model: PipelineModel, week: date) -> float:
        scored = pipeline_scorer(model)(flights.filter(F.col("week") == week), "chance")
        return scored.agg(F.expr("avg(int((chance > 0.5) = (ontime = 1)))")).first()[0]

    def train_candidate(week: date) -> tuple[PipelineModel, float]:
        model = fit_logistic(
            flights.filter(F.col("week") < week), "ontime", TAKEOFF_FEATURES
        )
        save_model(model, out.folder(f"models/ontime_candidates/{week}"))
        return model, compute_accuracy(model, week)

    def get_serving_dir(week: date) -> str:
        return out.folder(f"serving/ontime/{week}")

    decisions, baseline_week = [], None
    with cached(flights):
        weekly_counts = dict(flights.groupBy("week").count().collect())
        weeks = sorted(weekly_counts)[1:]
        for week, (model, candidate_accuracy) in zip(
            weeks, fit_in_parallel(flights, train_candidate, weeks) if weeks else []
        ):
            baseline_accuracy = baseline_week and compute_accuracy(
                PipelineModel.load(get_serving_dir(baseline_week)), week
            )
            promoted = candidate_accuracy >= max(min_accuracy, baseline_accuracy or 0)
            train_count = sum(
                count
                for train_week, count in weekly_counts.items()
                if train_week < week
            )
            decisions.append(
                (
                    week,
                    train_count,
                    weekly_counts[week],
                    candidate_accuracy,
                    baseline_week,
                    baseline_accuracy,
                    promoted,
                )
            )
            if promoted:
                save_model(model, get_serving_dir(week))
                baseline_week = week
    return replace_table(
        literal_table(spark, decisions, PROMOTION_DECISION_SCHEMA),
        out.table("ontime_model_verdicts"),
    )
