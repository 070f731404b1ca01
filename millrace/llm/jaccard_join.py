"""Near-duplicate document clustering, using an exact Jaccard self-join on parity sketches.

1. Exact duplicates are removed, keeping the lowest `doc_id` for each text.
2. Pigeonhole join: sketches are split into blocks per size band, and matching texts must agree on at least one block.
   Each text drops as many of its most frequent keys as it safely can (prefix filtering), which prunes boilerplate and
   chance collisions without losing a true match.
3. Texts that share a key form a *candidate group* (the `circle` column), identified by the lowest `doc_id` with that
   key, so the many keys shared by one cluster of near duplicates produce a single group.
4. Each group is searched in tiles of bounded size, where pairs are filtered on folded sketches and then verified on the
   shingles themselves. Only edges that connect separate components are emitted, never all pairs.

A group too large for one tile is first hash-partitioned into chunks, with its most representative member (the `hub`)
replicated to each. That connects a cluster of near duplicates in linear work; only members left outside the hub's
component are compared with the other chunks.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.batches import slice_text_batches
from millrace.llm.components import connected_components
from millrace.llm.documents import (
    WORD_CHARACTER_PATTERN,
    deduplicate_by_id,
    compute_text_digests,
    select_texts,
    with_min_doc_id,
)
from millrace.llm.parity_sketches import Similarity
from millrace.llm.shared_keys import find_repeated_keys
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import Store, scratch_tables, stored
from millrace.plans.shaping import task_count

TEXT_BYTES_PER_KEY = 12
# Per-member overhead added to the text size when sizing chunks. Bounds the pair count in a tile of very short texts.
MEMBER_BYTES = 512


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), chunk_bytes: int = 1 << 20
) -> DataFrame:
    """Return each `doc_id` that directly or transitively matches a lower one, with the lowest as `component_id`.

    No match is missed, and `chunk_bytes` affects only performance. Null, empty and blank texts match nothing, not even
    each other. Ids, other columns and empty tables follow the rules in `documents`.
    """
    texts = select_texts(docs).filter(F.col("text").rlike(WORD_CHARACTER_PATTERN))
    with scratch_tables(docs.sparkSession) as store:
        digests = store(compute_text_digests(texts))
        exact_dups = store(
            with_min_doc_id(digests, "digest")
            .filter("doc_id > first_id")
            .select("doc_id", "first_id")
        )
        expected_keys = (
            digests.agg(F.sum("n_bytes")).first()[0] or 0
        ) // TEXT_BYTES_PER_KEY
        unique_texts = texts.join(exact_dups, "doc_id", "left_anti")
        keys = find_repeated_keys(
            unique_texts, similarity.block_keys, ["band", "spare"], expected_keys
        )
        weights = digests.selectExpr("doc_id", f"n_bytes + {MEMBER_BYTES} AS weight")
        members = store(_build_candidate_groups(keys, store).join(weights, "doc_id"))
        candidates = store(
            texts.join(
                store(members.select("doc_id").distinct()), "doc_id", "left_semi"
            )
        )

        groups = members.groupBy("circle").agg(
            F.max_by("doc_id", F.struct("typical", "doc_id")).alias("hub"),
            F.ceil(F.sum("weight") / chunk_bytes).alias("chunks"),
        )
        groups = store(groups)
        edges = _search_tiles(_build_hub_tiles(members, groups), candidates, similarity)
        components = connected_components(edges, store)
        large_groups = groups.filter("chunks > 1")
        if not large_groups.isEmpty():
            tiles = _build_unmatched_tiles(
                members, large_groups, components, chunk_bytes, store
            )
            components = connected_components(
                components.union(_search_tiles(tiles, candidates, similarity)), store
            )

        dup_components = lookup_join(
            exact_dups, components.withColumnRenamed("doc_id", "first_id"), ["first_id"]
        )
        return stored(
            components.union(
                dup_components.select("doc_id", F.coalesce("component_id", "first_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each cluster. All columns are preserved."""
    return deduplicate_by_id(docs).join(
        find_near_duplicates(docs, similarity).select("doc_id"), "doc_id", "left_anti"
    )


def count_shingles(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return the number of distinct shingles in each document as `n_shingles`."""

    def count_partition(batches):
        for batch in slice_text_batches(batches):
            counts = [len(shingles) for shingles in similarity.sets(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": counts})

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_shingles long"
    )


def _build_candidate_groups(keys: DataFrame, store: Store) -> DataFrame:
    """Return the members of each candidate group (`circle`).

    `typical` scores how representative a text is: its number of shared keys minus the number it may drop (`spare`).
    """
    sketch_window = Window.partitionBy("doc_id", "band")
    keys = store(
        keys.withColumn(
            "typical", F.count("*").over(sketch_window) - F.col("spare")
        ).filter("typical > 0")
    )
    with_counts = lookup_join(
        keys,
        keys.groupBy("key").agg(F.count("*").alias("holders")),
        ["key"],
        how="inner",
    )
    ranked = with_counts.withColumn(
        "rarity", F.row_number().over(sketch_window.orderBy("holders", "key"))
    )
    rarest_keys = store(
        ranked.filter("rarity <= typical AND holders > 1").select(
            "key", "doc_id", "typical"
        )
    )
    key_groups = rarest_keys.groupBy("key").agg(
        F.min("doc_id").alias("circle"), F.count("*").alias("holders")
    )
    members = lookup_join(
        rarest_keys, key_groups.filter("holders > 1"), ["key"], how="inner"
    )
    return members.groupBy("circle", "doc_id").agg(F.max("typical").alias("typical"))


def _chunk_id(n_chunks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _build_hub_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    all_chunk_ids = F.sequence(F.lit(0), F.col("chunks") - 1)
    chunk_ids = F.when(F.col("doc_id") == F.col("hub"), all_chunk_ids).otherwise(
        F.array(_chunk_id("chunks"))
    )
    joined = lookup_join(members, groups, ["circle"], how="inner")
    return joined.select(
        "doc_id",
        F.col("doc_id").alias("component_id"),
        "circle",
        F.explode(chunk_ids).alias("tile"),
    )


def _build_unmatched_tiles(
    members: DataFrame,
    groups: DataFrame,
    components: DataFrame,
    chunk_bytes: int,
    store: Store,
) -> DataFrame:
    """Pair each chunk of members outside the hub's component with every other chunk in the same candidate group."""

    def with_component_id(df: DataFrame, id_col: str, out_col: str) -> DataFrame:
        return lookup_join(df, components.toDF(id_col, out_col), [id_col]).withColumn(
            out_col, F.coalesce(out_col, id_col)
        )

    members = lookup_join(
        members, with_component_id(groups, "hub", "core"), ["circle"], how="inner"
    )
    members = store(
        with_component_id(members, "doc_id", "component_id").withColumn(
            "outside", F.expr("component_id != core")
        )
    )
    chunk_counts = members.groupBy("circle").agg(
        F.expr(f"ceil(sum(weight) FILTER (WHERE outside) / {chunk_bytes}) AS n_outer"),
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE NOT outside) / {chunk_bytes}) AS n_inner"
        ),
    )
    members = lookup_join(
        members, chunk_counts.filter("n_outer > 0"), ["circle"], how="inner"
    )
    chunk_id = F.when(F.col("outside"), _chunk_id("n_outer")).otherwise(
        F.col("n_outer") + _chunk_id("n_inner")
    )
    chunk_pairs = members.withColumn("own", chunk_id).withColumn(
        "other", F.expr("explode(sequence(0, n_outer - 1 + if(outside, n_inner, 0)))")
    )
    tile_expr = "least(own, other) * (n_outer + n_inner) + greatest(own, other) AS tile"
    return chunk_pairs.filter("own != other").selectExpr(
        "doc_id", "component_id", "circle", tile_expr
    )


def _search_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        pairs = list(
            similarity.links(
                tile["text"].combine_chunks(), tile["component_id"].to_numpy()
            )
        )
        ids = tile["doc_id"].to_numpy()
        return pa.table(
            {"a": ids[[a for a, _ in pairs]], "b": ids[[b for _, b in pairs]]}
        )

    tiles_with_text = tiles.join(texts, "doc_id").repartition(
        task_count(tiles.sparkSession), "circle", "tile"
    )
    return tiles_with_text.groupBy("circle", "tile").applyInArrow(
        find_edges, "a long, b long"
    )
