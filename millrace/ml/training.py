"""ML pipelines that bundle feature engineering stages with the estimator, so a saved model can score raw rows.

Regressors add a `prediction` column. Use `pipeline_scorer` to get a classifier's probability as a scalar.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import sql_literal
from millrace.ml.metrics import rmse
from millrace.ml.scoring import INTERCEPT, WeightTables
from millrace.plans.lineage import cached, ensure_checkpoint_dir
from millrace.plans.shaping import limit_partition_rows
from millrace.sources.datasets import literal_table

SEED = 20
PARALLEL_FITS = 6

# MLlib uses hundreds of bytes of JVM objects per row, so partitions sized by Parquet bytes hold far too many rows.
ROWS_PER_TASK = 400_000

# Prior strength: each category is shrunk towards the mean as if it had this many additional average examples.
CATEGORY_PRIOR = 20


class Trial(NamedTuple):
    """The result of one parameter combination in a hyperparameter search."""

    parameters: Mapping
    model: PipelineModel
    rmse: float


def derive_features(features: Mapping[str, str]) -> SQLTransformer:
    """Return a pipeline stage that adds each SQL expression as a named column."""
    projections = "".join(
        f", {expression} AS {name}" for name, expression in features.items()
    )
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def one_hot(column: str, levels: Sequence[str]) -> list[str]:
    """Return SQL expressions that one-hot encode known `levels`, dropping the last as the reference level."""
    return [f"{column} = {sql_literal(level)}" for level in levels[:-1]]


def repartition_for_training(train: DataFrame) -> DataFrame:
    """Limit rows per partition to fit in memory. Every fit does this; call it first to share the result across fits."""
    return limit_partition_rows(train, ROWS_PER_TASK)


def fit_on_expressions(
    train: DataFrame, features: Sequence[str], learner: Estimator
) -> PipelineModel:
    """Fit any MLlib estimator, such as a random forest or gradient-boosted trees, on numeric SQL expressions."""
    inputs = {
        f"_input_{i}": f"double({expression})" for i, expression in enumerate(features)
    }
    return _fit(train, [derive_features(inputs), _assemble(list(inputs)), learner])


def fit_logistic(
    train: DataFrame, label: str, features: Sequence[str], weight: str | None = None
) -> PipelineModel:
    """Fit an unregularized logistic regression with an intercept on numeric SQL expressions."""
    estimator = LogisticRegression(
        labelCol=label, family="binomial", maxIter=100, tol=1e-6
    )
    return fit_on_expressions(
        train, features, estimator.setWeightCol(weight) if weight else estimator
    )


def fit_network(
    train: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    hidden: Sequence[int],
    iterations: int = 30,
) -> PipelineModel:
    """Fit a multilayer perceptron classifier for a 0/1 `label`.

    Categorical columns are target-encoded as their smoothed positive rate. Using one input per column instead of one
    per value keeps the network small at any cardinality, and maps unseen values to the overall positive rate.
    """
    prefixer, indexer = _index(categories)
    encoded_cols = [f"_{name}_share" for name in categories]
    encoder = TargetEncoder(
        inputCols=indexer.getOutputCols(),
        outputCols=encoded_cols,
        labelCol=label,
        handleInvalid="keep",
        smoothing=200.0,
    )
    scaler = StandardScaler(inputCol="_unscaled", outputCol="features", withMean=True)
    layers = [len(numbers) + len(categories), *hidden, 2]
    network = MultilayerPerceptronClassifier(
        labelCol=label, layers=layers, maxIter=iterations, seed=SEED
    )
    return _fit(
        train,
        [
            prefixer,
            indexer,
            encoder,
            _assemble([*numbers, *encoded_cols], "_unscaled"),
            scaler,
            network,
        ],
    )


def fit_categorical_logistic(
    train: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    penalty: float = CATEGORY_PRIOR,
) -> PipelineModel:
    """Fit a logistic regression on numeric and one-hot encoded features. Unseen categories contribute zero.

    `penalty` is the L2 strength: it scales half the sum of squared weights against the total log loss, so it mainly
    shrinks the weights of rare categories.
    """
    reg_param = penalty / max(train.count(), 1)
    estimator = LogisticRegression(
        labelCol=label, family="binomial", regParam=reg_param, standardization=False
    )
    return _fit(train, [*_one_hot_feature_stages(numbers, categories), estimator])


def fit_linear(
    train: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    penalty: float = CATEGORY_PRIOR,
) -> PipelineModel:
    """Fit a linear regression on numeric and one-hot encoded features. Unseen categories contribute zero.

    `penalty` is the L2 strength relative to the total squared error. Pass 0 for ordinary least squares.
    """
    if penalty:
        num_rows, label_stddev = train.agg(F.count("*"), F.stddev_pop(label)).first()
        # MLlib divides regParam by the label's standard deviation and applies it to the mean error, not the total.
        penalty *= (label_stddev or 1.0) / max(num_rows, 1)
    estimator = LinearRegression(
        labelCol=label, regParam=penalty, standardization=False
    )
    return _fit(train, [*_one_hot_feature_stages(numbers, categories), estimator])


def extract_linear_weights(spark: SparkSession, model: PipelineModel) -> WeightTables:
    """Extract the weights of a `fit_linear` model as tables, for scoring rows without the model."""
    *encoding_stages, assembler, regression = model.stages
    category_levels = encoding_stages[1].labelsArray if encoding_stages else []
    inputs = assembler.getInputCols()
    weights = iter(regression.coefficients.toArray().tolist())
    numeric_weights = [
        (name, next(weights), 0.0, 1.0)
        for name in inputs[: len(inputs) - len(category_levels)]
    ]
    category_weights = [
        (*level.split("=", 1), next(weights))
        for levels in category_levels
        for level in levels
    ]
    return WeightTables(
        literal_table(
            spark,
            [(INTERCEPT, regression.intercept, None, None), *numeric_weights],
            "feature string, weight double, mean double, deviation double",
        ),
        literal_table(
            spark, category_weights, "feature string, category string, weight double"
        ),
    )


def training_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the `loss` after each `iteration`. The model must have been fitted in this session."""
    summary = model.stages[-1].summary
    losses = (summary() if callable(summary) else summary).objectiveHistory
    return literal_table(spark, enumerate(losses), "iteration int, loss double")


def save_model(model: PipelineModel, folder: str) -> None:
    """Save a model with its feature stages, overwriting any existing model in `folder`."""
    model.write().overwrite().save(folder)


def fit_in_parallel(train: DataFrame, fit: Callable, variants: Iterable) -> list:
    """Run `fit(variant)` for each variant concurrently, because a single fit's small jobs underutilize the cluster."""
    with cached(train), ThreadPoolExecutor(PARALLEL_FITS) as pool:
        if not train.count():
            raise ValueError("There are no training rows")
        futures = [
            pool.submit(inheritable_thread_target(train.sparkSession)(fit), variant)
            for variant in variants
        ]
        return [future.result() for future in futures]


def tune(
    train: DataFrame,
    validation: DataFrame,
    label: str,
    build_pipeline: Callable[..., Pipeline],
    grid: Sequence[Mapping],
) -> list[Trial]:
    """Grid search over `build_pipeline(**parameters)`. Return trials by ascending RMSE, with ties in `grid` order."""
    train = repartition_for_training(train)

    def run_trial(parameters: Mapping) -> Trial:
        model = build_pipeline(**parameters).fit(train)
        return Trial(
            parameters,
            model,
            model.transform(validation).agg(rmse(label, "prediction")).first()[0],
        )

    with cached(validation):
        if not validation.count():
            raise ValueError("There are no validation rows")
        return sorted(
            fit_in_parallel(train, run_trial, grid), key=lambda trial: trial.rmse
        )


def _fit(train: DataFrame, stages: list) -> PipelineModel:
    ensure_checkpoint_dir(train.sparkSession)
    with cached(train):
        if train.isEmpty():
            raise ValueError("There are no training rows")
        with cached(repartition_for_training(train)) as repartitioned:
            return Pipeline(stages=stages).fit(repartitioned)


def _assemble(columns: Sequence[str], name: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=name)


def _one_hot_feature_stages(numbers: Sequence[str], categories: Sequence[str]) -> list:
    """Return stages that assemble numeric columns and one-hot encoded categories into the feature vector."""
    if not categories:
        return [_assemble(numbers)]
    prefixer, indexer = _index(categories)
    encoded_cols = [f"_{name}_indicators" for name in categories]
    encoder = OneHotEncoder(
        inputCols=indexer.getOutputCols(), outputCols=encoded_cols, dropLast=True
    )
    return [prefixer, indexer, encoder, _assemble([*numbers, *encoded_cols])]


def _index(categories: Sequence[str]) -> tuple[SQLTransformer, StringIndexer]:
    """Return stages that index categorical values, formatted as `column=value` because MLlib rejects empty strings."""
    levels = {f"_{name}_level": f"concat('{name}=', {name})" for name in categories}
    index_cols = [f"_{name}_index" for name in categories]
    return derive_features(levels), StringIndexer(
        inputCols=list(levels), outputCols=index_cols, handleInvalid="keep"
    )
