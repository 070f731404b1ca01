"""Corpus-wide text operations. Any data collected in memory is a single document or bounded in size."""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.hashing import row_digest
from millrace.operators.features import encode
from millrace.operators.joins import lookup_join
from millrace.sources.datasets import literal_table

PADDING = 0

# Target number of token pair occurrences per map-side batch and per reduce task.
PAIRS_PER_PORTION = 8_000_000
PAIRS_PER_TASK = 4_000_000

# Tokens that reach this many pair occurrences are salted, which spreads their neighbours across tasks.
PAIRS_PER_SHARE = 500_000

# Number of most frequent tokens that are encoded as a two-byte rank for the shuffle.
RANKED_TOKENS = 2**15


def count_tokens(df: DataFrame, tokens_col: ColumnOrName, name: str) -> DataFrame:
    """Count the `occurrences` of each distinct token in the array column `tokens_col`."""
    return (
        df.select(F.explode(tokens_col).alias(name))
        .groupBy(name)
        .agg(F.count("*").alias("occurrences"))
    )


def count_cooccurrences(
    df: DataFrame,
    tokens_col: ColumnOrName,
    max_distance: int,
    token_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Count, as `together`, how often each `neighbour` is within `max_distance` positions of each `token` in an array.

    Pairs are pre-aggregated into neighbour lists and shuffled once. A token's rows land in a single partition unless
    it is frequent enough to be salted. Partitioning is based on the `occurrences` of each `token`; passing those as
    `token_counts_df` saves a scan of `df`.
    """
    spark = df.sparkSession
    documents_df = df.select(as_column(tokens_col).alias("tokens"))
    token_type = documents_df.schema["tokens"].dataType.elementType.simpleString()
    token_counts_df = (
        count_tokens(documents_df, "tokens", "token")
        if token_counts_df is None
        else token_counts_df
    ).dropna(subset="token")
    pair_estimates_df = token_counts_df.select(
        "token", (2 * max_distance * F.col("occurrences")).alias("pairs")
    )
    total_pairs = pair_estimates_df.agg(F.sum("pairs")).first()[0] or 0
    num_partitions = max(
        ceil(total_pairs / PAIRS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    top_tokens = pair_estimates_df.orderBy(F.desc("pairs"), "token").take(RANKED_TOKENS)
    salt_buckets = {
        token: num_pairs // PAIRS_PER_SHARE + 1 for token, num_pairs in top_tokens
    }
    batch_size = PAIRS_PER_PORTION // (2 * max_distance)
    neighbour_lists_df = documents_df.mapInArrow(
        lambda batches: (
            _build_neighbour_lists(arrays, max_distance, salt_buckets)
            for arrays in _batch_token_arrays(batches, batch_size)
        ),
        f"token {token_type}, share int, ranks array<smallint>, unranked array<{token_type}>, counts array<int>",
    )
    zip_expr = (
        "arrays_zip(ranks, concat(array_repeat(NULL, size(ranks)), unranked), counts)"
    )
    pairs_df = neighbour_lists_df.repartition(
        num_partitions, "token", "share"
    ).selectExpr("token", "share", f"inline({zip_expr}) AS (rank, unranked, together)")
    rank_lookup_df = literal_table(
        spark, enumerate(salt_buckets), f"rank smallint, ranked {token_type}"
    )
    decoded_df = pairs_df.join(F.broadcast(rank_lookup_df), "rank", "left").withColumn(
        "neighbour", F.coalesce("ranked", "unranked")
    )
    return (
        decoded_df.groupBy("token", "share", "neighbour")
        .agg(F.sum("together").alias("together"))
        .drop("share")
    )


def encode_sequences(
    df: DataFrame, tokens_col: str, vocabulary_df: DataFrame, name: str, min_length: int
) -> DataFrame:
    """Add the vocabulary codes of `tokens_col`, right-padded to `min_length`. Longer arrays are not truncated."""
    encoded_df = encode(
        _entries(df, tokens_col), "_entry", vocabulary_df, "_translation"
    )
    padding = F.array_repeat(F.lit(PADDING).cast("bigint"), min_length - F.size(name))
    return _reassemble_sequences(df, tokens_col, encoded_df, name).withColumn(
        name, F.concat(name, padding)
    )


def decode_sequences(
    df: DataFrame,
    codes_col: str,
    vocabulary_df: DataFrame,
    name: str,
    unknown_token: str = "<unk>",
) -> DataFrame:
    """Decode the array `codes_col` into a space-separated string of tokens in the column `name`, dropping padding."""
    entries_df = _entries(df, codes_col).where(F.col("_entry") != PADDING)
    token_lookup_df = vocabulary_df.selectExpr(
        "code AS _entry", "token AS _translation"
    )
    decoded_df = lookup_join(
        entries_df, token_lookup_df, ["_entry"], {"_translation": unknown_token}
    )
    return _reassemble_sequences(df, codes_col, decoded_df, name).withColumn(
        name, F.array_join(name, " ")
    )


def span_text(
    text: ColumnOrName, span: ColumnOrName, trim_chars: Sequence[str] = " \t\r"
) -> Column:
    """Extract the trimmed text of a `(start, end)` span. Offsets are 0-based code points and `end` is exclusive."""
    span = as_column(span)
    return F.btrim(
        F.substring(text, span["start"] + 1, span["end"] - span["start"]),
        F.lit("".join(trim_chars)),
    )


def _batch_token_arrays(
    batches: Iterable[pa.RecordBatch], size: int, rows_per_slice: int = 64
) -> Iterator[pa.ListArray]:
    """Rebatch the `tokens` arrays into batches of about `size` tokens, buffering `rows_per_slice` rows at a time."""
    buffer, buffered_size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch["tokens"].slice(start, rows_per_slice).drop_null())
            buffered_size += len(buffer[-1]) + len(buffer[-1].flatten())
            if buffered_size >= size:
                yield pa.concat_arrays(buffer)
                buffer, buffered_size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _build_neighbour_lists(
    arrays: pa.ListArray, max_distance: int, salt_buckets: dict
) -> pa.RecordBatch:
    """Count the neighbours of each token per salt bucket. `counts` aligns with `ranks` followed by `unranked`.

    `salt_buckets` maps each ranked token, in rank order, to the number of buckets that its neighbours are hashed into.
    """
    flat_tokens = arrays.flatten()
    # Dictionary codes are assigned in order of first appearance, so a ranked token's code equals its rank.
    encoded = pa.concat_arrays(
        [pa.array(list(salt_buckets), flat_tokens.type), flat_tokens]
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices[len(salt_buckets) :].fill_null(-1).to_numpy()
    hashes = pd.util.hash_array(
        vocabulary.to_numpy(zero_copy_only=False), categorize=False
    ).astype(np.uint32)
    num_buckets = np.ones(len(vocabulary), np.uint32)
    num_buckets[: len(salt_buckets)] = list(salt_buckets.values())
    bucket_offsets = np.cumsum(num_buckets, dtype=np.int64) - num_buckets
    doc_ids = np.repeat(
        np.arange(len(arrays), dtype=np.int32), arrays.value_lengths().to_numpy()
    )

    pair_keys = np.empty(2 * max_distance * len(codes), np.int64)
    num_pairs = 0
    for distance in range(1, max_distance + 1):
        is_valid_pair = (
            (doc_ids[:-distance] == doc_ids[distance:])
            & (codes[:-distance] >= 0)
            & (codes[distance:] >= 0)
        )
        left = codes[:-distance][is_valid_pair]
        right = codes[distance:][is_valid_pair]
        for target, context in (left, right), (right, left):
            pair_keys[num_pairs : num_pairs + len(target)] = (
                bucket_offsets[target] + hashes[context] % num_buckets[target]
            ) << 32 | context
            num_pairs += len(target)
    pair_keys[:num_pairs].sort()
    pair_keys, run_offsets = _runs(pair_keys[:num_pairs])
    counts = np.diff(run_offsets)
    neighbours = pair_keys.astype(np.int32)
    bucket_ids, offsets = _runs(pair_keys >> 32)

    token_codes = np.searchsorted(bucket_offsets, bucket_ids, "right") - 1
    is_ranked = neighbours < len(salt_buckets)
    rank_offsets = np.append(np.int32(0), np.cumsum(is_ranked, dtype=np.int32))[offsets]
    return pa.record_batch(
        {
            "token": vocabulary.take(token_codes),
            "share": (bucket_ids - bucket_offsets[token_codes]).astype(np.int32),
            "ranks": pa.ListArray.from_arrays(
                rank_offsets, neighbours[is_ranked].astype(np.int16)
            ),
            "unranked": pa.ListArray.from_arrays(
                offsets - rank_offsets, vocabulary.take(neighbours[~is_ranked])
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their run boundaries."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_boundary[:-1]], np.flatnonzero(is_boundary).astype(np.int32)


def _entries(df: DataFrame, array_col: str) -> DataFrame:
    """Deduplicate the arrays and explode them with positions, so that duplicate sequences are looked up only once."""
    distinct_df = df.select(
        row_digest(array_col).alias("_sequence"), array_col
    ).distinct()
    return distinct_df.select(
        "_sequence", F.posexplode(array_col).alias("_position", "_entry")
    )


def _reassemble_sequences(
    df: DataFrame, array_col: str, mapped_df: DataFrame, name: str
) -> DataFrame:
    ordered_values = F.sort_array(
        F.collect_list(F.struct("_position", "_translation"))
    )["_translation"]
    sequences_df = mapped_df.groupBy("_sequence").agg(ordered_values.alias(name))
    return lookup_join(
        df.withColumn("_sequence", row_digest(array_col)),
        sequences_df,
        ["_sequence"],
        {name: []},
    ).drop("_sequence")
