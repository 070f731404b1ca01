"""Per-carrier covariances of the delay measures, as an example of a user-defined mergeable aggregate."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.custom import (
    MergeableAggregate,
    PandasAggregate,
    combine_by_key,
)
from millrace.sources.datasets import load_table

MEASURES = ["arr_delay", "dep_delay", "distance", "taxi_out"]
COVARIANCE_SCHEMA = "column_a string, column_b string, num_flights bigint, mean_a double, mean_b double, covariance double"


class Moments(NamedTuple):
    """Row count, means and co-moments (summed products of deviations), which are numerically stable under offsets."""

    rows: int = 0
    means: np.ndarray | float = 0.0
    products: np.ndarray | float = 0.0


def add_rows(moments: Moments, rows: pd.DataFrame) -> Moments:
    """Return the moments updated with a batch of rows."""
    values = rows.to_numpy()
    deviations = values - values.mean(axis=0)
    return merge_moments(
        moments, Moments(len(values), values.mean(axis=0), deviations.T @ deviations)
    )


def merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge the moments of two partial aggregates (Chan, Golub and LeVeque, 1979)."""
    delta = b.means - a.means
    weight_b = b.rows / max(a.rows + b.rows, 1)
    products = a.products + b.products + np.outer(delta, delta) * a.rows * weight_b
    return Moments(a.rows + b.rows, a.means + delta * weight_b, products)


def measure_pairs(moments: Moments) -> list[dict]:
    """Return a `COVARIANCE_SCHEMA` record per measure pair, including self-pairs. Covariance is null for one flight."""
    return [
        {
            "column_a": MEASURES[a],
            "column_b": MEASURES[b],
            "num_flights": moments.rows,
            "mean_a": moments.means[a],
            "mean_b": moments.means[b],
            "covariance": (
                moments.products[a, b] / (moments.rows - 1)
                if moments.rows > 1
                else None
            ),
        }
        for a, b in combinations_with_replacement(range(len(MEASURES)), 2)
    ]


COVARIANCE_AGGREGATE = PandasAggregate.accumulating(
    MEASURES,
    Moments,
    add_rows,
    merge_moments,
    measure_pairs,
    f"array<struct<{COVARIANCE_SCHEMA}>>",
)


def carrier_delay_covariances(
    spark: SparkSession,
    data_dir: str,
    aggregate: MergeableAggregate = COVARIANCE_AGGREGATE,
) -> DataFrame:
    """Apply `aggregate` (sample covariances by default) to each carrier's delay measures and explode the result."""
    flights = load_table(spark, data_dir, "flights").dropna(subset=MEASURES)
    return combine_by_key(flights, ["carrier"], aggregate, "pairs").select(
        "carrier", F.inline("pairs")
    )
