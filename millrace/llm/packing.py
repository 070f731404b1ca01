"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from the length histogram, whose row count is at most
the sequence length. The plan is therefore global and independent of how the corpus is partitioned. Each piece is
then assigned to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import binary_array, lengths_to_offsets, concat_ranges
from millrace.llm.documents import select_texts
from millrace.llm.tokens import tokenize, resolve_tokenizer_path
from millrace.operators.ordered import number_rows
from millrace.plans.lineage import stored
from millrace.plans.shaping import broadcast_if_small
from millrace.sources.datasets import literal_table

SEQUENCE_TOKENS = 2048

# Each row assigns the pieces of one `length` within a rank range to consecutive sequences, `per_bin` per sequence.
SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens, with any partial piece first.

    Every document ends with `eos_token_id`, so a null or empty text yields a one-token piece. See `documents` for how
    IDs, extra columns and empty tables are handled. Returns `doc_id`, `piece`, `start` (the token offset within the
    document), `length` and `ids`.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer_path)

    def tokenize_and_split(batches):
        for doc_ids, token_ids, doc_offsets in tokenize(
            batches, tokenizer_path, eos_token_id
        ):
            n_full, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_indices = np.repeat(np.arange(len(doc_ids)), n_full + 1)
            piece_indices = concat_ranges(0, n_full + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "ids": binary_array(token_ids, piece_offsets),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a zero-based `sequence_id` and an `offset` within that sequence.

    Pieces of equal length are assigned in (`doc_id`, `piece`) order. Existing `sequence_id` and `offset` columns are
    replaced and all others are preserved. Raises `ValueError` if a length is not between 1 and `capacity`.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    piece_lengths = pieces.select("doc_id", "piece", "length")
    histogram = dict(
        piece_lengths.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plan = list(_plan_slots(histogram, capacity))
    slots = broadcast_if_small(
        literal_table(pieces.sparkSession, plan, SLOT_SCHEMA), len(plan)
    )
    ranked = number_rows(
        piece_lengths, ["doc_id", "piece"], "rank", keys=["length"], first=0
    )
    assignments = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = assignments.selectExpr(
        "doc_id",
        "piece",
        "first_sequence + (rank - first_rank) div per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_tokens: F.concat(acc, piece_tokens)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Fill bins greedily, yielding each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin starts with the longest remaining piece, so hard-to-fit pieces do not accumulate at the end, then takes
    the combination of other pieces that minimizes slack. A pattern stays optimal until one of its lengths has too few
    pieces, so all its bins are allocated at once and the iteration count depends on `capacity`, not the piece count.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the counts by length with the largest total not exceeding `capacity`, preferring lengths listed first.

    `reachable` is a bitset in which bit `s` is set if some combination sums to `s`. Each length's count is split into
    groups of 1, 2, 4 and so on (binary splitting), which can be combined to form any count up to the original.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
