"""Sharding by proportional stratified interleaving, so each shard preserves the corpus's source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import deduplicate_by_id, select_texts
from millrace.operators.ordered import number_rows
from millrace.plans.lineage import scratch_tables, stored


def assign_shards(
    docs: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each document a zero-based `shard` and a zero-based, contiguous `slot` within that shard.

    Each source's documents are ordered by a seeded hash of their IDs, and the i-th of n gets the fractional rank
    (i + 1/2) / n. Sorting the corpus by that rank distributes every source evenly, so any contiguous range, such as a
    shard or a training batch, matches the source distribution. Shard sizes differ by at most one row.

    Both rankings are distributed across tasks, so a source can be any size. Null sources form their own stratum, and
    ties are broken by hash, then by ID. Text content does not affect the assignment. See `documents` for how IDs,
    extra columns and empty tables are handled.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    doc_keys = select_texts(docs, source=source_col).select(
        "doc_id",
        F.struct("source").alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    with scratch_tables(docs.sparkSession) as store:
        stratum_sizes = store(
            doc_keys.groupBy("stratum").agg(F.count("*").alias("size"))
        )
        n_docs = stratum_sizes.agg(F.sum("size")).first()[0] or 1
        ranked = number_rows(
            doc_keys, ["draw", "doc_id"], "rank", keys=["stratum"], first=0
        )
        fraction_expr = "(rank + 0.5D) / size AS fraction"
        fractional_ranks = store(
            ranked.join(stratum_sizes, "stratum").selectExpr(
                "doc_id", "draw", fraction_expr
            )
        )
        positions = number_rows(
            fractional_ranks, ["fraction", "draw", "doc_id"], "position", first=0
        )
        sharded = positions.withColumn(
            "shard", F.expr(f"int(position * {n_shards} div {n_docs})")
        )
        shard_start_expr = f"(shard * {n_docs}L + {n_shards - 1}) div {n_shards}"
        return stored(
            sharded.selectExpr(
                "doc_id", "shard", f"position - {shard_start_expr} AS slot"
            )
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    source_col: str = "source",
    seed: int = 0,
) -> None:
    """Write documents to a new folder as Parquet partitioned by shard, replacing any `shard` and `slot` columns.

    A shard may be written by multiple tasks. Reading its files in filename order returns its rows in slot order.
    """
    sharded = (
        deduplicate_by_id(docs)
        .drop("shard", "slot")
        .join(assign_shards(docs, n_shards, source_col, seed), "doc_id")
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
