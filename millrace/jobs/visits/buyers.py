"""Predict whether a first-time visitor will buy on a return visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.metrics import roc_auc
from millrace.ml.scoring import pipeline_scorer
from millrace.ml.training import fit_logistic, save_model
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import checkpoint
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace

# Inclusive visit date range of each split. All other dates go to the "predict" split.
SPLIT_DATES = {"train": ("20160801", "20170430"), "eval": ("20170501", "20170630")}
FEATURES = ["bounces", "time_on_site"]
LABEL = "will_buy_on_return_visit"


def return_visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features for each first visit and label it by whether the visitor bought on any return visit."""
    visits = load_table(spark, data_dir, "web_sessions")
    buyers = (
        visits.filter("totals.transactions > 0 AND totals.new_visits IS NULL")
        .select("full_visitor_id")
        .distinct()
    )
    first_visits = visits.filter("totals.new_visits = 1").select(
        "full_visitor_id",
        "visit_id",
        "visit_date",
        *[F.zeroifnull(f"totals.{name}").alias(name) for name in FEATURES],
    )
    labelled = lookup_join(
        first_visits,
        buyers.withColumn(LABEL, F.lit(1)),
        ["full_visitor_id"],
        {LABEL: 0},
    )
    split_exprs = [
        F.when(F.col("visit_date").between(*date_range), name)
        for name, date_range in SPLIT_DATES.items()
    ]
    return labelled.withColumn("data_split", F.coalesce(*split_exprs, F.lit("predict")))


def return_buyer_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train, save and evaluate a logistic regression for return-visit purchases, and return the scored eval split."""
    out = out or Workspace.fresh(spark)
    examples = checkpoint(
        return_visit_labels(spark, data_dir).withColumnRenamed(LABEL, "will_buy")
    )
    model = fit_logistic(examples.filter("data_split = 'train'"), "will_buy", FEATURES)
    save_model(model, out.folder("models/return_buyer"))
    eval_examples = examples.filter("data_split = 'eval'").drop(
        "data_split", "visit_date"
    )
    scored = pipeline_scorer(model)(eval_examples, "probability")
    replace_table(
        roc_auc(scored, "will_buy", "probability"), out.table("return_buyer_grade")
    )
    return scored
