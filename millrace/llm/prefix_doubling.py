"""Distributed suffix array and longest common prefix (LCP) construction for sequences of any length. DataFrames only.

A suffix's rank is the number of suffixes known to sort before it. Suffixes with the same first h symbols share a
rank, and each iteration splits these groups by the rank h symbols ahead, which doubles h (Manber and Myers, 1993).
Sequences whose suffixes are all resolved are excluded from later iterations (Dementiev et al., 2008).
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.plans.lineage import Store

SEQUENCE = ["doc_id", "stop"]
SUFFIX = ["doc_id", "position", "stop", "symbol_before", "rank", "peers", "agreed"]

# Skew threshold: a group with more suffixes than this is never sorted in a single task.
HOT_GROUP = 10_000


def build_suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Sort the suffixes of all sequences in `symbols`, which has columns `doc_id`, `position`, `stop` and `symbol`.

    A sequence is a run of consecutive positions in a document that ends at `stop`; no suffix extends past it. Symbols
    are binary hashes. Returns `doc_id`, `position`, the suffix's zero-based `rank` without ties or gaps, and `common`,
    the length of its LCP with the previous suffix in rank order.
    """
    num_symbols = symbols.count()
    num_buckets = math.isqrt(num_symbols) + 1
    sequence_window = Window.partitionBy(*SEQUENCE).orderBy("position")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_length = F.col("stop") - F.col("position")
    depth = 1
    resolved_dfs = []

    unranked = symbols.selectExpr(
        "*", "0L AS rank", f"{num_symbols}L AS peers", "0 AS agreed"
    )
    ranked = _split_groups(
        unranked,
        num_symbols,
        F.substring("symbol", 1, 2),
        F.col("symbol"),
        F.lit(0),
        store,
    )
    ranked = ranked.withColumn("symbol_before", F.lag("symbol").over(sequence_window))
    while True:
        is_tied = (F.col("peers") > 1) & (suffix_length >= depth)
        window_cols = {
            "follower": F.lead("rank", depth, -1).over(sequence_window),
            "unsettled": F.max(is_tied).over(full_window),
        }
        state = store(ranked.select(*SUFFIX).withColumns(window_cols))
        resolved_dfs.append(state.filter("NOT unsettled").select(*SUFFIX))
        if not (max_group_size := _max_group_size(state.filter(is_tied))):
            break
        bucket = F.expr(f"follower div {num_buckets}")
        reranked = _split_groups(
            state.filter(is_tied),
            max_group_size,
            bucket,
            F.col("follower"),
            F.lit(depth),
            store,
        )
        ranked = reranked.unionByName(state.filter(F.col("unsettled") & ~is_tied))
        depth = 2 * depth

    # Break ties between identical suffixes as if each sequence ended with a unique sentinel.
    suffixes = store(reduce(DataFrame.union, resolved_dfs))
    bucket = F.pmod(F.xxhash64(*SEQUENCE), F.lit(num_buckets))
    suffixes = _split_groups(
        suffixes,
        _max_group_size(suffixes),
        bucket,
        F.struct(*SEQUENCE),
        suffix_length,
        store,
    )
    return store(_with_lcp(store(suffixes), symbols, store))


def _max_group_size(suffixes: DataFrame) -> int:
    return sum(
        row.peers for row in suffixes.select("peers").orderBy(F.desc("peers")).take(1)
    )


def _split_groups(
    suffixes: DataFrame,
    max_group_size: int,
    coarse: Column,
    fine: Column,
    agreed: Column,
    store: Store,
) -> DataFrame:
    """Re-rank each group of equal `rank` by `coarse`, then `fine`, and set `peers` to the size of each new group.

    A suffix whose rank changes records `agreed`, the prefix length it is now known to share with the previous rank.
    """
    keyed = suffixes.withColumns({"coarse": coarse, "fine": fine})
    with_offsets = keyed.filter(F.col("peers") <= HOT_GROUP).selectExpr(
        "* EXCEPT (peers)",
        "rank() OVER (PARTITION BY rank ORDER BY coarse, fine) - 1L AS move",
        "count(*) OVER (PARTITION BY rank ORDER BY coarse, fine) - move AS peers",
    )
    if max_group_size > HOT_GROUP:
        with_offsets = with_offsets.unionByName(
            _split_skewed_groups(
                keyed.filter(F.col("peers") > HOT_GROUP).drop("peers"), store
            )
        )
    updates = {
        "rank": F.expr("rank + move"),
        "agreed": F.when(F.col("move") > 0, agreed).otherwise(F.col("agreed")),
    }
    return with_offsets.withColumns(updates).drop("coarse", "fine", "move")


def _split_skewed_groups(keyed: DataFrame, store: Store) -> DataFrame:
    """Compute rank offsets with a two-level prefix sum of subgroup sizes: within and across `coarse` buckets."""
    subgroups = keyed.groupBy("rank", "coarse", "fine").agg(F.count("*").alias("peers"))
    subgroups = store(
        subgroups.selectExpr(
            "*",
            "sum(peers) OVER (PARTITION BY rank, coarse ORDER BY fine) - peers AS inside",
        )
    )
    buckets = subgroups.groupBy("rank", "coarse").agg(F.sum("peers").alias("size"))
    buckets = buckets.selectExpr(
        "rank",
        "coarse",
        "sum(size) OVER (PARTITION BY rank ORDER BY coarse) - size AS outside",
    )
    rank_offsets = subgroups.join(buckets, ["rank", "coarse"]).selectExpr(
        "* EXCEPT (outside, inside)", "outside + inside AS move"
    )
    return lookup_join(keyed, rank_offsets, ["rank", "coarse", "fine"], how="inner")


def _with_lcp(suffixes: DataFrame, symbols: DataFrame, store: Store) -> DataFrame:
    """Compute `common`, the length of each suffix's LCP with the previous suffix in rank order.

    Adjacent suffixes that were split at depth h share h to 2h - 1 symbols, so only that range is compared. If the same
    symbol precedes both, their LCP is one less than that of the pair one position earlier and needs no comparison.
    Only pairs that start a maximal repeat remain, and their LCPs sum to O(n log n) (Kärkkäinen et al., 2009).
    """
    pairs = suffixes.alias("a").join(suffixes.alias("b"), F.expr("a.rank = b.rank + 1"))
    pairs = pairs.filter(
        "(a.symbol_before = b.symbol_before) IS NOT TRUE AND a.agreed > 0"
    ).selectExpr(
        "a.doc_id",
        "a.position",
        "b.doc_id AS other_id",
        "b.position AS other_position",
        "a.agreed AS low",
        "least(2 * a.agreed - 1, a.stop - a.position, b.stop - b.position) AS high",
    )
    pairs = store(pairs)
    probes = (
        pairs.filter("low < high")
        .withColumn("shift", F.expr("explode(sequence(low, high - 1))"))
        .alias("p")
    )
    mismatches = (
        probes.join(
            symbols.alias("x"),
            F.expr("x.doc_id = p.doc_id AND x.position = p.position + shift"),
        )
        .join(
            symbols.alias("y"),
            F.expr("y.doc_id = other_id AND y.position = other_position + shift"),
        )
        .filter("x.symbol != y.symbol")
    )
    upper_bounds = pairs.select("doc_id", "position", "high").union(
        mismatches.select("p.doc_id", "p.position", "shift")
    )
    irreducible_lcps = upper_bounds.groupBy("doc_id", "position").agg(
        F.min("high").alias("measured")
    )
    match_end = F.max(F.col("position") + F.zeroifnull("measured")).over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    joined = suffixes.join(irreducible_lcps, ["doc_id", "position"], "left")
    return joined.select(
        "doc_id", "position", "rank", (match_end - F.col("position")).alias("common")
    )
