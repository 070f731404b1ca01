"""Model scoring for batch and streaming DataFrames.

Jobs accept a model as a `Scorer`: any callable that takes a DataFrame and a column name, and adds that score column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.nested import array_sum
from millrace.functions.numeric import logistic
from millrace.operators.custom import map_values
from millrace.operators.features import standardize
from millrace.operators.joins import lookup_join, with_totals
from millrace.operators.reshape import pivot_elements

Scorer = Callable[[DataFrame, str], DataFrame]

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearScorer:
    """A linear scorer with fixed weights for SQL expressions. With `log_odds`, it converts the sum to a probability."""

    intercept: float
    weights: Mapping[str, float]
    log_odds: bool = False

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        terms = (
            weight * F.expr(f"double({expression})")
            for expression, weight in self.weights.items()
        )
        total = sum(terms, F.lit(self.intercept))
        return df.withColumn(name, logistic(total) if self.log_odds else total)


class WeightTables(NamedTuple):
    """An exported linear model.

    `numeric` holds `(feature, weight, mean, deviation)`, with the intercept as the feature `INTERCEPT`.
    `categories` holds `(feature, category, weight)`.
    """

    numeric: DataFrame
    categories: DataFrame


def pipeline_scorer(model: PipelineModel) -> Scorer:
    """Wrap a fitted pipeline as a scorer that adds a classifier's class 1 probability or a regressor's prediction."""

    def score(df: DataFrame, name: str) -> DataFrame:
        # Preserve the input columns in a struct, since their names may collide with the pipeline's output columns.
        scored = model.transform(
            df.withColumn("_row", F.struct(*df.columns)).drop(
                "prediction", "probability"
            )
        )
        value = (
            vector_to_array(F.col("probability"))[1]
            if "probability" in scored.columns
            else F.col("prediction")
        )
        return scored.select("_row.*", value.alias(name))

    return score


def score_from_weights(
    df: DataFrame,
    tables: WeightTables,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Score rows with an exported linear model. Unseen categories add 0 and are counted in `unknown_categories`."""
    weight_cols = {
        feature: f"_weight_{i}"
        for i, feature in enumerate([INTERCEPT, *numeric_cols, *categorical_cols])
    }
    numeric_weight_cols = {
        feature: weight_cols[feature] for feature in [INTERCEPT, *numeric_cols]
    }
    scored = standardize(
        df, tables.numeric, {feature: f"_z_{feature}" for feature in numeric_cols}
    )
    scored = with_totals(
        scored,
        pivot_elements(tables.numeric, [], "feature", "weight", numeric_weight_cols),
    )
    for feature in categorical_cols:
        weights = tables.categories.where(F.col("feature") == feature).select(
            "category", "weight"
        )
        scored = lookup_join(
            scored, weights.toDF(feature, weight_cols[feature]), [feature]
        )
    terms = [
        weight_cols[INTERCEPT],
        *[f"{weight_cols[feature]} * _z_{feature}" for feature in numeric_cols],
        *[f"coalesce({weight_cols[feature]}, 0)" for feature in categorical_cols],
    ]
    unknown = [
        "0",
        *[f"int({weight_cols[feature]} IS NULL)" for feature in categorical_cols],
    ]
    return scored.select(
        *df.columns,
        F.expr(" + ".join(terms)).alias(name),
        F.expr(" + ".join(unknown)).alias("unknown_categories"),
    )


def predict_class(
    df: DataFrame, vector: str, model: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add `predicted_class` and its softmax `probability`. Both are null for empty or non-finite vectors.

    `model` maps a matrix with one vector per row to a matrix with one score per class. Ties are broken by lowest class.
    """

    def score_batch(vectors: pd.Series) -> pd.Series:
        scores = [None] * len(vectors)
        valid_vectors = vectors.reset_index(drop=True).dropna()
        for _, group in valid_vectors.groupby(valid_vectors.map(len)):
            for position, row in zip(
                group.index, model(np.stack(group.to_numpy()).astype(np.float64))
            ):
                scores[position] = row
        return pd.Series(scores, dtype=object)

    is_valid = F.expr(
        f"size({vector}) > 0 AND forall({vector}, x -> abs(x) < double('infinity'))"
    )
    scored = df.withColumn(
        "_scores",
        map_values(score_batch, "array<double>", F.when(is_valid, F.col(vector))),
    )
    return scored.withColumn("_best", F.array_max("_scores")).select(
        *df.columns,
        F.expr("int(array_position(_scores, _best) - 1) AS predicted_class"),
        (
            1 / array_sum(F.expr("transform(_scores, score -> exp(score - _best))"))
        ).alias("probability"),
    )
