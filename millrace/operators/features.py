"""Stateful feature transforms. Each `fit_` function returns its state as a table to persist and apply to any data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column, record
from millrace.operators.joins import lookup_join, with_totals
from millrace.operators.ordered import number_rows


def fit_moments(
    train: DataFrame, columns: Sequence[str], sample: bool = False
) -> DataFrame:
    """Compute the `mean` and the population or sample standard `deviation` of each `feature`."""
    stddev = F.stddev_samp if sample else F.stddev_pop
    moments = [
        record(feature=F.lit(name), mean=F.avg(name), deviation=stddev(name))
        for name in columns
    ]
    return train.agg(F.array(*moments).alias("moments")).select(F.inline("moments"))


def standardize(
    df: DataFrame, moments: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add the z-score of each input column under its output name. A zero or undefined standard deviation gives 0."""
    stats = moments.agg(
        *[
            F.max(
                F.when(F.col("feature") == name, F.struct("mean", "deviation"))
            ).alias(f"_{name}")
            for name in output_cols
        ]
    )
    z_scores = {}
    for name, output_col in output_cols.items():
        value = F.col(name)
        mean = F.col(f"_{name}.mean")
        stddev = F.col(f"_{name}.deviation")
        z_scores[output_col] = F.when(stddev > 0, (value - mean) / stddev).when(
            value.isNotNull(), 0.0
        )
    return with_totals(df, stats).withColumns(z_scores).drop(*stats.columns)


def fit_vocabulary(
    train: DataFrame, token: ColumnOrName, first: int = 0, by_frequency: bool = True
) -> DataFrame:
    """Return each distinct `token` with its `occurrences` and a sequential `code` starting at `first`.

    Codes follow descending frequency with ties in code point order, or code point order if `by_frequency` is False.
    """
    counts = (
        train.select(as_column(token).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    return number_rows(
        counts,
        [F.desc("occurrences"), "token"] if by_frequency else ["token"],
        "code",
        first=first,
    )


def encode(
    df: DataFrame, column: str, vocabulary: DataFrame, output_col: str
) -> DataFrame:
    """Add each value's vocabulary code. Out-of-vocabulary values map to the maximum code plus one."""
    codes = vocabulary.select(
        F.col("token").alias(column), F.col("code").alias(output_col)
    )
    oov_code = vocabulary.selectExpr("coalesce(max(code) + 1, 0)").scalar()
    return lookup_join(df, codes, [column]).withColumn(
        output_col, F.coalesce(output_col, oov_code)
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return each class's row count (`examples`), `percent` of the total and balanced class `weight`."""
    counts = df.groupBy(label).agg(F.count("*").alias("examples"))
    totals = counts.selectExpr("sum(examples) AS all_examples", "count(*) AS classes")
    return with_totals(counts, totals).selectExpr(
        label,
        "examples",
        "100 * examples / all_examples AS percent",
        "all_examples / classes / examples AS weight",
    )
