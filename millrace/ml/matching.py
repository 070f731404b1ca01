"""Exact top-k maximum inner product search (MIPS) of query vectors against a large set of item vectors.

Items are partitioned into blocks of bounded size: the highest-norm vectors first, then the rest by direction and norm.
Each task scores one tile (a block and a bounded batch of queries) and emits only the top k per query. Each block is
enclosed in a cone that gives an upper bound on its scores, so blocks that cannot improve a query's current top k are
pruned. The full cross join is never materialised or shuffled.
"""

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StructField, StructType

from millrace.functions.nested import dot
from millrace.operators.custom import map_values
from millrace.operators.joins import lookup_join, with_totals
from millrace.operators.ordered import number_rows
from millrace.operators.ranking import top_k_per_group
from millrace.plans.lineage import checkpoint, stored

QUERIES_PER_TILE = 10_000
MOST_TASKS = 100_000

# Growth factor of the searched block range from one pass to the next, and the maximum number of blocks per pass.
GROWTH, MOST_BLOCKS_PER_PASS = 4, 65_536

# Maximum number of centroids, and the sample size used to fit them. Centroids affect only pruning, never the result.
MOST_DIRECTIONS, DIRECTION_SAMPLE = 64, 16_384

# Upper bound on a query's score within a `cone`, with a tolerance for rounding errors in the angles and scores.
BOUND = "length * cone.longest * (greatest(cos(greatest(angles[cone.direction] - cone.spread, 0)), 0) + 1e-6)"


def top_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top `k` items per query as `(query id, item id, score, rank)`, breaking ties by lowest item id.

    `queries` and `items` are `(id, vector)` with differently named id columns. Vectors must be both arrays or both
    maps from feature to weight. `excluded` lists id pairs that must not be returned.
    """
    query, item = queries.columns[0], items.columns[0]
    queries = _with_norm(queries)
    items = _with_norm(items)
    num_items = items.count()

    def search_blocks(
        requests: DataFrame, block_items: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        candidates = _best_per_block(
            requests.select(query, "vector", "block"), block_items, excluded, k
        )
        candidates = (
            candidates
            if previous is None
            else candidates.unionByName(previous.drop("rank"))
        )
        return top_k_per_group(candidates, [query], [F.desc("score"), item], k)

    first_block = (
        items
        if num_items <= block_size
        else checkpoint(items.orderBy(F.desc("length"), item).limit(block_size))
    )
    top_k = search_blocks(
        queries.withColumn("block", F.lit(0)), first_block.withColumn("block", F.lit(0))
    )
    if num_items <= block_size:
        return top_k

    remaining = items.join(first_block, item, "left_anti")
    angles = _angles_to_centroids(
        remaining, min(num_items // block_size // 2 + 1, MOST_DIRECTIONS)
    )
    remaining, cones = _partition_into_cones(
        remaining.withColumn("angles", angles), block_size
    )
    queries = stored(queries.withColumn("angles", angles))
    start = 1
    num_blocks = cones.count()
    while start <= num_blocks:
        end = min(start * GROWTH, start + MOST_BLOCKS_PER_PASS)
        in_pass = F.col("block").between(start, end - 1)
        top_k = stored(top_k)
        thresholds = lookup_join(
            queries, top_k.where(F.col("rank") == k).select(query, "score"), [query]
        )
        candidate_block = F.explode(
            F.expr(f"filter(cones, cone -> score IS NULL OR {BOUND} >= score).block")
        )
        requests = with_totals(
            thresholds,
            cones.where(in_pass).selectExpr("collect_list(struct(*)) AS cones"),
        )
        top_k = search_blocks(
            requests.withColumn("block", candidate_block),
            remaining.where(in_pass),
            top_k,
        )
        start = end
    return top_k


def _angles_to_centroids(items: DataFrame, count: int, steps: int = 10) -> Column:
    """Return each vector's angles to `count` spherical k-means centroids of `items`, or `[0.0]` for map vectors."""
    if isinstance(items.schema["vector"].dataType, MapType):
        return F.array(F.lit(0.0))

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )

    sample = (
        items.orderBy(F.xxhash64(items.columns[0]))
        .select("vector")
        .take(DIRECTION_SAMPLE)
    )
    sample = normalize(np.array([row.vector for row in sample]))
    centroids = sample[:count]
    for _ in range(steps):
        centroids = normalize(
            np.eye(len(centroids))[:, (sample @ centroids.T).argmax(axis=1)] @ sample
        )

    def compute_angles(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                np.arccos(
                    (normalize(np.stack(vectors.to_numpy())) @ centroids.T).clip(-1, 1)
                )
            )
        )

    return map_values(compute_angles, "array<double>", "vector")


def _partition_into_cones(
    items: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items with an assigned `block`, and the bounding cone of each block.

    A cone has a centroid index (`direction`), a maximum angle (`spread`) and a maximum norm (`longest`). Blocks are
    numbered from 1 in descending order of maximum norm.
    """
    item = items.columns[0]
    cone_keys = ["direction", "part"]
    nearest = [
        "array_min(angles) AS angle",
        "int(array_position(angles, array_min(angles))) - 1 AS direction",
    ]
    clustered = stored(items.selectExpr("* EXCEPT (angles)", *nearest))
    bucketed = number_rows(
        clustered, [F.desc("length"), item], "part", ["direction"], first=0
    )
    bucketed = stored(bucketed.withColumn("part", F.expr(f"part div {block_size}")))
    cones = bucketed.groupBy(*cone_keys).agg(
        F.max("angle").alias("spread"), F.max("length").alias("longest")
    )
    cones = stored(number_rows(cones, [F.desc("longest"), *cone_keys], "block"))
    return (
        stored(bucketed.join(cones, cone_keys).select(item, "vector", "block")),
        cones,
    )


def _with_norm(vectors: DataFrame) -> DataFrame:
    weights = (
        F.map_values("vector")
        if isinstance(vectors.schema["vector"].dataType, MapType)
        else F.col("vector")
    )
    return vectors.withColumn("length", F.sqrt(dot(weights, weights)))


def _best_per_block(
    requests: DataFrame, items: DataFrame, excluded: DataFrame | None, k: int
) -> DataFrame:
    """Return the top `k` items for each query and `block` in `requests`."""
    query = requests.columns[0]
    item = items.columns[0]
    query_counts = dict(requests.groupBy("block").count().collect())
    blocks = range(min(query_counts, default=0), max(query_counts, default=0) + 1)
    tile_offsets = [
        0,
        *accumulate(
            -(-query_counts.get(block, 0) // QUERIES_PER_TILE) for block in blocks
        ),
    ]
    start, end = (
        f"get(array({', '.join(map(str, tile_offsets))}), int(block - {blocks[0] - i}))"
        for i in (0, 1)
    )
    if excluded is not None:
        exclusions = lookup_join(
            excluded.select(query, item),
            items.select(item, "block"),
            [item],
            how="inner",
        )
        # Each list is bounded by the block size, no matter how many items a query excludes.
        exclusion_lists = exclusions.groupBy(query, "block").agg(
            F.collect_set(item).alias("barred")
        )
        requests = lookup_join(requests, exclusion_lists, [query, "block"])
    requests = requests.withColumn(
        "tile", F.expr(f"{start} + pmod(hash({query}), {end} - {start})")
    )
    tile_items = items.where(f"{start} < {end}").selectExpr(
        item, "vector AS item_vector", f"explode(sequence({start}, {end} - 1)) AS tile"
    )
    # Tiles are compute-heavy for their size in bytes, so give each its own task instead of letting AQE coalesce them.
    num_tasks = min(max(tile_offsets[-1], 1), MOST_TASKS)
    left, right = (
        side.repartitionById(num_tasks, "tile").groupBy("tile")
        for side in (requests, tile_items)
    )
    schema = StructType(
        [requests.schema[query], items.schema[item], StructField("score", DoubleType())]
    )
    return left.cogroup(right).applyInArrow(
        _make_tile_search(query, item, k), schema.toNullable()
    )


def _make_tile_search(query: str, item: str, k: int, batch_size: int = 1024):
    def search_tile(requests, tile_items):
        def flatten_entries(column):
            """Return the row index and value of every entry in a list or map column."""
            lists = column.combine_chunks()
            if pa.types.is_map(lists.type):
                lists = pa.ListArray.from_arrays(lists.offsets, lists.values)
            return (
                np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0)),
                lists.flatten(),
            )

        def to_dense_matrix(column):
            rows, values = flatten_entries(column)
            if features is None:
                return values.to_numpy().astype(np.float64).reshape(len(column), -1)
            dense = np.zeros((len(column), len(features) + 1))
            dense[
                rows, pc.index_in(values.field(0), features).fill_null(len(features))
            ] = values.field(1)
            return dense[:, :-1]

        tile_items = tile_items.sort_by(item)
        ids = tile_items[item].combine_chunks()
        vectors = tile_items["item_vector"]
        results = [
            pa.table(
                {
                    query: requests[query][:0],
                    item: ids[:0],
                    "score": pa.array([], pa.float64()),
                }
            )
        ]
        if not requests.num_rows or not tile_items.num_rows:
            return results[0]
        features = (
            flatten_entries(vectors)[1].field(0).unique()
            if pa.types.is_map(vectors.type)
            else None
        )
        item_matrix = to_dense_matrix(vectors).T
        for start in range(0, requests.num_rows, batch_size):
            batch = requests.slice(start, batch_size)
            scores = to_dense_matrix(batch["vector"]) @ item_matrix
            if "barred" in batch.column_names:
                rows, excluded_ids = flatten_entries(batch["barred"])
                scores[rows, pc.index_in(excluded_ids, ids).to_numpy()] = -np.inf
            for _ in range(k):
                best_idx = (np.arange(batch.num_rows), scores.argmax(axis=1))
                matches = pa.table(
                    {
                        query: batch[query],
                        item: ids.take(best_idx[1]),
                        "score": scores[best_idx],
                    }
                )
                results.append(matches.filter(scores[best_idx] > -np.inf))
                scores[best_idx] = -np.inf
        return pa.concat_tables(results)

    return search_tile
