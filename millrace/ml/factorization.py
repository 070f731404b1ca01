"""Matrix factorisation by alternating least squares (ALS), with support for any id type and for skewed data.

Each side's entries are partitioned into blocks once and never reshuffled. A half step sends the fixed side's vectors
only to the blocks that need them, where each id's normal equations are accumulated and solved. Hot ids are salted into
shards across blocks, and their partial sums are merged before solving, so salting affects only floating-point rounding.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.nested import dot
from millrace.ml.training import SEED
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import cached, checkpoint, stored

# Entries per block: smaller blocks are dominated by task overhead, and larger ones cause memory pressure.
LEAST_BLOCK_ENTRIES = 20_000
MOST_BLOCK_ENTRIES = 1_000_000
SOLVE_BATCH_SIZE = 4096
CHECKPOINT_INTERVAL = 8


class Factors(NamedTuple):
    """Row and column factors, each with its original id column and a `vector` of doubles."""

    rows: DataFrame
    columns: DataFrame

    def predict(self, pairs: DataFrame, name: str) -> DataFrame:
        """Add the dot product of the factor vectors for each pair of ids, or null if either id is unknown."""
        for alias, factors in (("_row", self.rows), ("_column", self.columns)):
            pairs = lookup_join(
                pairs, factors.withColumnRenamed("vector", alias), [factors.columns[0]]
            )
        prediction = F.when(
            F.isnotnull("_row") & F.isnotnull("_column"), dot("_row", "_column")
        )
        return pairs.withColumn(name, prediction).drop("_row", "_column")


def factorize(
    entries: DataFrame,
    row: str,
    column: str,
    value: str,
    *,
    rank: int,
    iterations: int,
    penalty: float,
    implicit: bool = False,
    most_entries: int = MOST_BLOCK_ENTRIES // 10,
) -> Factors:
    """Factorise a sparse matrix with one entry per pair of `row` and `column` ids.

    The L2 `penalty` is scaled by each id's entry count. With `implicit`, values are confidence weights for implicit
    feedback and missing entries are weak negatives. `entries` is read several times, so pass a stored or checkpointed
    table. Hot ids are salted into shards of up to roughly `most_entries` entries.
    """
    num_entries = entries.count()
    cores = entries.sparkSession.sparkContext.defaultParallelism
    if num_entries == 0:
        null_vector = F.lit(None).cast("array<double>").alias("vector")
        return Factors(
            entries.select(row, null_vector), entries.select(column, null_vector)
        )
    num_blocks = max(
        min(cores, math.ceil(num_entries / LEAST_BLOCK_ENTRIES)),
        math.ceil(num_entries / MOST_BLOCK_ENTRIES),
    )
    with cached(
        _partition_entries(
            entries.select(row, column, value).toDF("a", "b", "value"),
            num_blocks,
            most_entries,
        )
    ) as salted:
        has_hot_ids = not salted.filter("a_shares > 1 OR b_shares > 1").isEmpty()
        shards = [
            checkpoint(_shares(salted, side, other, num_blocks))
            for side, other in ("ab", "ba")
        ]

    init = f"transform(sequence(1, {rank}), i -> pmod(xxhash64(id, i, {SEED}), 1000) / 1000 / sqrt({rank})) AS vector"
    factors = [shards[0].filter("share = 0").selectExpr("id", "needed_by", init), None]
    for step in range(1, 2 * iterations + 1):
        fixed = factors[1 - step % 2]
        solver = _LeastSquaresSolver(
            rank, penalty, _gram_matrix(fixed, rank) if implicit else None
        )
        solved = _als_half_step(
            shards[step % 2], fixed, solver, num_blocks, has_hot_ids
        )
        is_read_twice = implicit or step >= 2 * iterations - 1
        factors[step % 2] = (
            stored(solved)
            if is_read_twice or step % CHECKPOINT_INTERVAL == 0
            else solved
        )
    return Factors(
        *[
            side.select("id", "vector").toDF(name, "vector")
            for side, name in zip(factors, (row, column))
        ]
    )


def _partition_entries(
    entries: DataFrame, num_blocks: int, most_entries: int
) -> DataFrame:
    """Add each entry's shard count, shard index and block for both id columns, `a` and `b`."""
    salted = entries
    for side, other in ("ab", "ba"):
        shard_counts = entries.groupBy(side).agg(
            F.ceil(F.count("*") / most_entries).alias(f"{side}_shares")
        )
        salted = lookup_join(
            salted,
            shard_counts.filter(f"{side}_shares > 1"),
            [side],
            {f"{side}_shares": 1},
        ).selectExpr(
            "*",
            f"pmod(xxhash64({other}), {side}_shares) AS {side}_share",
            f"pmod(hash({side}) + {side}_share, {num_blocks}) AS {side}_block",
        )
    return salted


def _shares(salted: DataFrame, side: str, other: str, num_blocks: int) -> DataFrame:
    """Return one row per shard of an `id`, with its `entries`, partitioned by `block`.

    On shard 0, `needed_by` lists the other side's blocks that need the id's vector.
    """
    routes = salted.groupBy(F.col(side).alias("id")).agg(
        F.collect_set(f"{other}_block").alias("needed_by")
    )
    shard_cols = [
        F.col(f"{side}_{name}").alias(name) for name in ("share", "shares", "block")
    ]
    entries = F.expr(
        f"sort_array(collect_list(struct({other} AS other, double(value) AS value))) AS entries"
    )
    shards = salted.groupBy(F.col(side).alias("id"), *shard_cols).agg(entries)
    return shards.join(
        routes.withColumn("share", F.lit(0)), ["id", "share"], "left"
    ).repartition(num_blocks, "block")


class _LeastSquaresSolver(NamedTuple):
    """Solver for each id's normal equations: the sum of [weight * v v^T | target * v] over its entries' vectors v."""

    rank: int
    penalty: float
    background: np.ndarray | None

    def solve_block(self, shards: pa.Table, fixed: pa.Table) -> pa.Table:
        """Solve for each unsalted id's `vector`. For shards of salted ids, `vector` holds flattened partial sums."""
        fixed_matrix = (
            fixed["vector"].combine_chunks().flatten().to_numpy().reshape(-1, self.rank)
        )
        results = []
        entries = shards["entries"].combine_chunks()
        other_ids, values = entries.flatten().flatten()
        indices = pc.index_in(other_ids, fixed["other"]).to_numpy()
        values = values.to_numpy()
        weights, targets = (
            (np.ones(len(values)), values)
            if self.background is None
            else (values, 1 + values)
        )
        offsets = np.append(0, entries.value_lengths().to_numpy().cumsum())
        unsalted = shards["shares"].to_numpy() == 1
        for i in range(0, len(unsalted), SOLVE_BATCH_SIZE):
            bounds, batch_unsalted = (
                offsets[i : i + SOLVE_BATCH_SIZE + 1],
                unsalted[i : i + SOLVE_BATCH_SIZE],
            )
            batch, splits = slice(bounds[0], bounds[-1]), (bounds - bounds[0]).tolist()
            vectors = fixed_matrix[indices[batch]]
            terms = np.column_stack([vectors * weights[batch, None], targets[batch]])
            sums = np.array(
                [
                    vectors[start:stop].T.dot(terms[start:stop])
                    for start, stop in zip(splits, splits[1:])
                ]
            )
            sums[:, range(self.rank), range(self.rank)] += (
                self.penalty * np.diff(bounds)[:, None]
            )
            solutions = iter(self._solutions(sums[batch_unsalted]))
            results += [
                next(solutions) if solved else partial.flatten()
                for partial, solved in zip(sums, batch_unsalted)
            ]
        routes = shards["needed_by"].cast(pa.list_(pa.int64()))
        return pa.table(
            {
                "id": shards["id"],
                "needed_by": routes,
                "vector": pa.array(results, pa.list_(pa.float64())),
            }
        )

    def solve_cut(self, rows: pa.Table) -> pa.Table:
        """Merge and solve the partial sums of each salted id. Ids that are already solved pass through unchanged."""
        is_solved = pc.equal(pc.list_value_length(rows["vector"]), self.rank)
        partials = rows.filter(pc.invert(is_solved))
        tables = [rows.filter(is_solved)]
        for hot_id in partials["id"].unique():
            shards = partials.filter(pc.equal(partials["id"], hot_id))
            sums = np.sum(shards["vector"].to_numpy(), axis=0).reshape(
                1, self.rank, self.rank + 1
            )
            vector = pa.array(list(self._solutions(sums)), rows["vector"].type)
            tables.append(
                shards.drop_null().set_column(2, rows.field("vector"), vector)
            )
        return pa.concat_tables(tables)

    def _solutions(self, sums: np.ndarray) -> np.ndarray:
        lhs = sums[..., : self.rank] + (
            0 if self.background is None else self.background
        )
        return np.linalg.solve(lhs, sums[..., self.rank :])[..., 0]


def _als_half_step(
    shards: DataFrame,
    fixed: DataFrame,
    solver: _LeastSquaresSolver,
    num_blocks: int,
    has_hot_ids: bool,
) -> DataFrame:
    schema = shards.selectExpr(
        "id", "needed_by", "CAST(NULL AS array<double>) AS vector"
    ).schema.toNullable()
    routed = fixed.selectExpr(
        "id AS other", "vector", "explode(needed_by) AS block"
    ).repartition(num_blocks, "block")
    cogrouped = shards.groupBy("block").cogroup(routed.groupBy("block"))
    solved = cogrouped.applyInArrow(
        lambda left, right: solver.solve_block(left, right), schema
    )
    if has_hot_ids:
        return solved.groupBy(F.pmod(F.hash("id"), F.lit(num_blocks))).applyInArrow(
            lambda rows: solver.solve_cut(rows), schema
        )
    return solved


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    by_dim = vectors.select("vector", F.posexplode("vector")).groupBy("pos")
    sums = by_dim.agg(
        *[F.expr(f"sum(col * vector[{dim}])") for dim in range(rank)]
    ).collect()
    return np.array([row[1:] for row in sorted(sums)])
