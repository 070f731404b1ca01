"""Anomaly detection based on PCA reconstruction error, with the components fitted on normal data."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.shaping import with_column_computed_once
from millrace.sources.datasets import literal_table
from millrace.sources.files import export

MODEL_SCHEMA = """mean array<double>, components array<array<double>>, error_mean array<double>,
    error_covariance array<array<double>>, threshold double"""

# In any direction, error variance below this fraction of the total input variance is treated as rounding noise.
EPSILON = 1e-13


class ReconstructionModel(NamedTuple):
    """PCA model of normal vectors, with statistics of their absolute reconstruction errors and an anomaly threshold."""

    mean: list[float]
    components: list[list[float]]
    error_mean: list[float] | None = None
    error_covariance: list[list[float]] | None = None
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        normal_df: DataFrame,
        vector_col: str,
        length: int,
        n_components: int,
        n_stddevs: float,
        min_rows: int = 20,
    ) -> ReconstructionModel | None:
        """Fit in three passes. The threshold is `n_stddevs` standard deviations above the mean training distance.

        Returns None if there are fewer than `min_rows` vectors or the error covariance is singular.
        """
        n_rows, mean, covariance = _compute_moments(normal_df, vector_col, length)
        if n_rows < min_rows:
            return None
        model = cls(
            mean.tolist(), np.linalg.eigh(covariance)[1].T[::-1][:n_components].tolist()
        )
        _, error_mean, error_covariance = _compute_moments(
            model._with_errors(normal_df, vector_col), "_errors", length
        )
        if np.linalg.eigvalsh(error_covariance)[0] <= EPSILON * covariance.trace():
            return None
        model = model._replace(
            error_mean=error_mean.tolist(), error_covariance=error_covariance.tolist()
        )
        (threshold,) = (
            model.score(normal_df, vector_col)
            .agg(F.avg("distance") + n_stddevs * F.stddev_samp("distance"))
            .first()
        )
        return model._replace(threshold=threshold)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ReconstructionModel:
        """Load a model written by `save`."""
        return cls(*spark.read.parquet(folder).first())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as one Parquet row."""
        export(literal_table(spark, [self], MODEL_SCHEMA), folder, "parquet")

    def score(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add the Mahalanobis `distance` of each vector's errors, the `threshold`, and an `is_anomaly` flag."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.error_covariance))
        sum_squares = " + ".join(
            f"pow({term}, 2)"
            for term in _matvec_sql(whitening, "_errors", self.error_mean)
        )
        scored = with_column_computed_once(
            self._with_errors(df, vector_col),
            "distance",
            F.expr(f"sqrt({sum_squares})"),
        ).drop("_errors")
        threshold = F.lit(self.threshold).cast("double")
        return scored.withColumns(
            {"threshold": threshold, "is_anomaly": F.col("distance") > threshold}
        )

    def _with_errors(self, df: DataFrame, vector_col: str) -> DataFrame:
        basis = np.reshape(self.components, (-1, len(self.mean)))
        residuals = _matvec_sql(
            np.eye(len(self.mean)) - basis.T @ basis, vector_col, self.mean
        )
        return with_column_computed_once(
            df,
            "_errors",
            F.array(*[F.expr(f"abs({residual})") for residual in residuals]),
        )


def _matvec_sql(matrix: np.ndarray, vector_col: str, origin: list[float]) -> list[str]:
    """Build a SQL expression for each element of `matrix @ (vector_col - origin)`."""
    centered = [
        f"({vector_col}[{axis}] - {value:.17e})" for axis, value in enumerate(origin)
    ]
    return [
        " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(row, centered))
        for row in matrix
    ]


def _compute_moments(
    df: DataFrame, vector_col: str, length: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and sample covariance of the vectors."""
    covariances = [
        F.expr(f"covar_samp(col, {vector_col}[{axis}])") for axis in range(length)
    ]
    per_axis = (
        df.select(vector_col, F.posexplode(vector_col))
        .groupBy("pos")
        .agg(F.count("*"), F.avg("col"), *covariances)
    )
    stats = np.array(sorted(per_axis.collect()), float).reshape(-1, length + 3)
    return int(stats[:, 1].max(initial=0)), stats[:, 2], stats[:, 3:]
