"""Spectral embeddings for the rows of a large, sparse, symmetric matrix.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011): multiply the matrix by a few random columns,
orthonormalise the result, and repeat. Each multiplication is a join followed by a sum, so even a fully dense row is
aggregated across many tasks. The matrix is not reshuffled between iterations. A bounded number of vectors, those of the
densest columns, are broadcast, and the rest are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.lineage import cached, checkpoint
from millrace.plans.shaping import BROADCAST_ROW_LIMIT

# Components with less than this fraction of the largest variance are treated as rounding noise.
NEGLIGIBLE = 1e-12

ENTRIES_PER_TASK = 2_000_000


def compute_spectral_embedding(
    entries: DataFrame, row: str, column: str, value: str, rank: int, iterations: int
) -> DataFrame:
    """Return each `row` id with its `rank`-dimensional embedding `vector` in the matrix's dominant subspace.

    `entries` is read for every multiplication, so pass a stored table, ideally partitioned by `row`.
    """
    axes = [f"_axis_{i}" for i in range(rank)]
    sums = [F.expr(f"sum({value} * {axis}) AS {axis}") for axis in axes]
    random_init = [
        f"hash({column}, {i}) / 2e9 AS {axis}" for i, axis in enumerate(axes)
    ]
    product = checkpoint(
        entries.selectExpr("*", *random_init)
        .groupBy(row)
        .agg(*sums, F.count("*").alias("_entries"))
    )
    basis, size = _whiten(product.drop("_entries"), axes)
    with _column_vector_joiner(
        entries, column, product.select(F.col(row).alias(column), "_entries"), size
    ) as join_vectors:
        for _ in range(iterations):
            product = checkpoint(
                join_vectors(basis.withColumnRenamed(row, column))
                .groupBy(row)
                .agg(*sums)
            )
            basis, _ = _whiten(product, axes)
    return basis.select(row, F.array(*axes).alias("vector"))


@contextmanager
def _column_vector_joiner(
    entries: DataFrame, column: str, columns: DataFrame, size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each entry to its column's vector.

    `columns` holds the entry count (`_entries`) of all `size` columns. Entries whose vectors do not fit in the
    broadcast are repartitioned by column once and stay cached until the context exits.
    """
    if size <= BROADCAST_ROW_LIMIT:
        yield lambda vectors: entries.join(F.broadcast(vectors), column)
        return
    threshold = columns.agg(
        F.percentile_approx("_entries", 1 - BROADCAST_ROW_LIMIT / size)
    ).first()[0]
    hot_keys = F.broadcast(
        checkpoint(columns.filter(F.col("_entries") > threshold).select(column))
    )
    num_cold_entries = (
        columns.filter(F.col("_entries") <= threshold).agg(F.sum("_entries")).first()[0]
    )
    num_tasks = max(
        ceil(num_cold_entries / ENTRIES_PER_TASK),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    with cached(
        entries.join(hot_keys, column, "anti").repartition(num_tasks, column),
        keep_partitioning=True,
    ) as cold_df:

        def join_vectors(vectors: DataFrame) -> DataFrame:
            hot_joined = entries.join(
                F.broadcast(vectors.join(hot_keys, column, "semi")), column
            )
            return hot_joined.unionByName(cold_df.join(vectors.hint("merge"), column))

        yield join_vectors


def _whiten(vectors: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, int]:
    """Transform `axes` into orthogonal components with a mean square of 1, ordered by descending eigenvalue.

    Returns the whitened DataFrame and its row count.
    """
    by_axis = vectors.select(*axes, F.posexplode(F.array(*axes))).groupBy("pos")
    size, gram = 0, np.zeros((len(axes), len(axes)))
    for position, size, *moments in by_axis.agg(
        F.count("*"), *[F.expr(f"avg(col * {a})") for a in axes]
    ).collect():
        gram[position] = moments
    eigvals, eigvecs = np.linalg.eigh(gram)
    scales = np.sqrt(np.where(eigvals > NEGLIGIBLE * eigvals[-1], eigvals, np.inf))
    exprs = [
        " + ".join(f"{w:.17e} * {axis}" for w, axis in zip(coefs, axes))
        for coefs in (eigvecs / scales).T[::-1]
    ]
    return (
        vectors.withColumns({axis: F.expr(expr) for axis, expr in zip(axes, exprs)}),
        size,
    )
