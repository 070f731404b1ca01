"""Birth weight prediction: random forest training and streaming inference."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.births.examples import load_valid_births
from millrace.ml.metrics import regression_metrics
from millrace.ml.scoring import LinearScorer, Scorer, pipeline_scorer
from millrace.ml.training import SEED, fit_on_expressions, save_model
from millrace.sources.catalog import replace_table
from millrace.streaming.deliveries import (
    bucket_by_id_range,
    for_each_deduplicated_batch,
)
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import BATCH_ID, read_sink, write_batch
from millrace.streaming.sources import stream_table
from millrace.workspace import Workspace

FOREST_FEATURES = ["is_male", "mother_age", "plurality", "gestation_weeks"]

# Baseline used when the caller does not provide a model. Predictions are in pounds.
DEFAULT_WEIGHT_MODEL = LinearScorer(
    -4.205,
    {
        "gestation_weeks": 0.29,
        "mother_age": 0.01,
        "plurality - 1": -0.5,
        "is_male": 0.25,
        "coalesce(cigarette_use, false)": -0.35,
    },
)


def score_births(
    births: DataFrame, model: Scorer, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append one timestamped prediction per `source_id` to `table`, dropping duplicates however late they arrive."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model(batch_df, "estimated_weight").withColumn(
            "scored_at", F.current_timestamp()
        )
        write_batch(
            scored_df.select(
                "source_id", "weight_pounds", "estimated_weight", "scored_at"
            ),
            table,
            batch_id,
        )

    return for_each_deduplicated_batch(
        births, "source_id", score_batch, options, bucket_by_id_range("source_id")
    )


def stream_birth_weight_scoring(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    model: Scorer = DEFAULT_WEIGHT_MODEL,
) -> DataFrame:
    """Score a stream of birth records and return one prediction per record."""
    out = out or Workspace.fresh(spark)
    births = stream_table(spark, data_dir, "births")
    table = out.table("weight_estimates")
    score_births(
        births, model, table, out.stream("weight_estimates")
    ).awaitTermination()
    return read_sink(spark, table).drop("scored_at", BATCH_ID)


def birth_weight_forest_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train and save a random forest for birth weight, then score the held-out months with the reloaded model."""
    out = out or Workspace.fresh(spark)
    births = load_valid_births(spark, data_dir).select(
        "source_id", "data_split", "weight_pounds", *FOREST_FEATURES
    )
    regressor = RandomForestRegressor(
        labelCol="weight_pounds",
        numTrees=100,
        maxDepth=5,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    model_dir = out.folder("models/birth_weight")
    save_model(
        fit_on_expressions(
            births.filter("data_split = 'train'"), FOREST_FEATURES, regressor
        ),
        model_dir,
    )
    scored_df = pipeline_scorer(PipelineModel.load(model_dir))(
        births.filter("data_split = 'eval'"), "predicted_weight"
    )
    replace_table(
        regression_metrics(scored_df, "weight_pounds", "predicted_weight"),
        out.table("birth_weight_metrics"),
    )
    return scored_df.select("source_id", "weight_pounds", "predicted_weight")
