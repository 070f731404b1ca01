"""Model-agnostic explanations based on perturbing input features."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.scoring import Scorer


def explain_by_baseline(
    df: DataFrame,
    model: Scorer,
    baselines: Mapping[str, float],
    min_impact: float,
    name: str,
) -> DataFrame:
    """Add each row's score and the feature that changes it most when replaced by its value in `baselines`.

    `max_impact` is the absolute change in score. If it exceeds `min_impact`, `reason` is the feature name (the first
    one on a tie); otherwise it is "typical". Perturbed scores are computed as extra columns, which avoids a shuffle.
    """
    scored = model(df, name)
    for feature, value in baselines.items():
        ablated = model(
            scored.withColumns({"_actual": F.col(feature), feature: F.lit(value)}),
            f"_without_{feature}",
        )
        scored = ablated.withColumn(feature, F.col("_actual"))
    impacts = {
        feature: F.abs(F.col(f"_without_{feature}") - F.col(name))
        for feature in baselines
    }
    largest = F.col("max_impact")
    reasons = [
        F.when((impact == largest) & (largest > min_impact), feature)
        for feature, impact in impacts.items()
    ]
    explained = scored.withColumn("max_impact", F.array_max(F.array(*impacts.values())))
    return explained.select(
        *df.columns,
        name,
        "max_impact",
        F.coalesce(*reasons, F.lit("typical")).alias("reason"),
    )


def partial_dependence(
    df: DataFrame, model: Scorer, grids: Mapping[str, Sequence], name: str
) -> DataFrame:
    """Return the mean score with each `feature` set to each `grid_value`, leaving the other features unchanged.

    `df` should contain only the model's features, because rows are deduplicated on the other columns before scoring.
    """

    def compute_curve(feature: str) -> DataFrame:
        counts = (
            df.groupBy(*df.drop(feature).columns)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 0")
        )
        scored = model(
            counts.withColumn(feature, F.explode(F.lit(list(grids[feature])))), "_score"
        )
        means = scored.groupBy(feature).agg(
            F.expr("sum(_score * _rows) / sum(_rows)").alias(name)
        )
        return means.select(
            F.lit(feature).alias("feature"), F.col(feature).alias("grid_value"), name
        )

    return reduce(DataFrame.unionByName, map(compute_curve, grids))
