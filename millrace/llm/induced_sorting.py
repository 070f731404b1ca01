"""Suffix array and longest common prefix (LCP) construction for one shard, by induced sorting in external memory.

A suffix is *S-type* if it sorts before the suffix one position later, and *L-type* otherwise. An S-type suffix that
follows an L-type one is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, an ascending pass through a priority
queue sorts the L-type suffixes, because popping a suffix enqueues its predecessor behind all others with the same first
symbol. A descending pass then does the same for the S-type suffixes. The LMS suffixes are sorted by assigning
lexicographic names to the segments between them and recursing on the reduced text of names (Nong, Zhang and Chan,
2009; Bingmann, Fischer and Osipov, 2013).

The text is only read sequentially, so each suffix is represented by a tuple that includes a few preceding symbols. To
bound the tuple size, the text is split at each LMS position and every `MAX_SEGMENT_LENGTH` symbols after it. A tuple
that reaches a split point reloads its preceding symbols, or *context*, from that split point's tuple. All split points
are ranked together with the LMS suffixes, so the contexts can be read sequentially from a tape.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.batches import find_run_starts
from millrace.llm.external_memory import (
    Blocks,
    BlockStore,
    PriorityQueue,
    BlockReader,
    Tape,
    external_sort,
)

MAX_SEGMENT_LENGTH = 3
BYTE_ALPHABET_SIZE = 257
# Recursion stops once the memory budget allows this many bytes per name, about twice what in-memory ranking needs.
MEMORY_BYTES_PER_NAME = 128

# Field offsets in a suffix tuple. KEY is twice the first symbol, negated in a descending pass, plus one if the tuple
# is an input to the pass rather than induced by it. COMMON is the LCP with the previous tuple, RUN is the length of the
# leading run of equal symbols, and STEPS is the distance to the next split point. The fields from BEFORE onward hold
# the keys of the preceding suffixes.
KEY, POSITION, COMMON, RUN, STEPS, BEFORE = range(6)
TUPLE_WIDTH = BEFORE + MAX_SEGMENT_LENGTH + 1


def build_suffix_array(text: Tape, depth: int) -> Iterator[np.ndarray]:
    """Yield blocks of `(position, lcp)` rows for the suffixes of a byte tape, in descending lexicographic order.

    `lcp` is the number of leading bytes shared with the suffix in the previous row, capped at `depth`.
    """
    if not text.length:
        return
    dtype = np.int32 if text.length < 1 << 29 else np.int64
    symbols = chain(
        (block.astype(np.int16) + 1 for block in text.forward()),
        [np.zeros(1, np.int16)],
    )
    for tuples in _sort_suffixes(
        Tape(text.store, symbols), BYTE_ALPHABET_SIZE, depth, dtype
    ):
        yield tuples[:, POSITION : COMMON + 1]


def find_first_occurrences(text: Tape, length: int) -> Iterator[np.ndarray]:
    """For each position in text order, yield the first position where the same `length`-byte substring occurs."""
    store = text.store

    def assign_interval_ids() -> Iterator[np.ndarray]:
        last_interval_id = 0
        for block in filter(len, build_suffix_array(text, length)):
            interval_ids = last_interval_id + np.cumsum(
                block[:, 1] < length, dtype=block.dtype
            )
            last_interval_id = interval_ids[-1]
            yield np.column_stack([block[:, 0], block[:, 0], interval_ids])

    def propagate_min_position(blocks: Blocks) -> Iterator[np.ndarray]:
        min_position, last_interval_id = 0, 0
        for block in blocks:
            if block[0, 2] == last_interval_id:
                block[0, 1] = min(block[0, 1], min_position)
            starts = find_run_starts(block[:, 2])
            block[:, 1] = np.minimum.reduceat(block[:, 1], starts).repeat(
                np.diff(starts, append=len(block))
            )
            _, min_position, last_interval_id = block[-1]
            yield block

    # An LCP interval may span any number of blocks, so propagate its minimum position forward and then backward.
    resolved = propagate_min_position(
        Tape(store, propagate_min_position(assign_interval_ids())).backward()
    )
    return (
        block[:, 1]
        for block in external_sort(
            store, (block[:, :2] for block in resolved), _first_field
        )
    )


def _sort_suffixes(
    text: Tape, alphabet_size: int, depth: int, dtype: type
) -> Iterator[np.ndarray]:
    """Return suffix tuples in descending order. The text must end in a unique 0 sentinel, whose suffix is omitted."""
    store = text.store
    segments, split_points = _split_segments(text, depth, dtype)
    ranks = BlockReader(_rank_split_points(segments, alphabet_size, dtype))
    ranked = (
        np.column_stack([ranks.read(len(block)), block])
        for block in split_points.forward()
    )
    lms_suffixes = Tape(store)
    l_type_contexts = Tape(store)
    s_type_contexts = Tape(store)
    for block in external_sort(store, ranked, _first_field):
        tuples = block[:, 1:]
        is_s_type = tuples[:, KEY] & 1 == 1
        lms_suffixes.append(
            tuples.compress(is_s_type & (tuples[:, BEFORE] > tuples[:, KEY]), axis=0)
        )
        l_type_contexts.append(
            tuples[:, STEPS:TUPLE_WIDTH].compress(~is_s_type, axis=0)
        )
        tuples[:, BEFORE:TUPLE_WIDTH] *= -1
        s_type_contexts.append(tuples[:, STEPS:TUPLE_WIDTH].compress(is_s_type, axis=0))

    seeds = (
        _compute_seed_lcp(lms_suffixes.forward(), text.length - 1, depth)
        if depth
        else lms_suffixes.forward()
    )
    l_type_suffixes = Tape(store)
    for tuples in _induce(store, seeds, l_type_contexts.forward(), depth):
        l_type_suffixes.append(tuples.compress(tuples[:, KEY] & 1 == 0, axis=0))
    return _induce(
        store,
        _reverse_induced_tuples(l_type_suffixes),
        s_type_contexts.backward(),
        depth,
    )


def _classify_suffixes(text: Tape, dtype: type) -> Iterator[np.ndarray]:
    """Encode each symbol as twice its value, plus one if its suffix is S-type.

    The text is scanned backward because a suffix's type depends on the symbols that follow.
    """
    encoded, next_code = Tape(text.store), 1
    for symbols in text.backward():
        deltas = np.diff(symbols, prepend=next_code >> 1)
        last_change = np.maximum.accumulate(
            np.where(deltas != 0, np.arange(1, len(deltas) + 1), 0)
        )
        codes = (
            2 * symbols + np.append(next_code & 1, deltas < 0)[last_change]
        ).astype(dtype)
        next_code = codes[-1]
        encoded.append(codes)
    return encoded.backward()


def _split_segments(text: Tape, depth: int, dtype: type) -> tuple[Tape, Tape]:
    """Split the text into segments and return two tapes, each with one row per split point.

    The first holds the segment up to the next split point, followed by its id. The second holds the split point's
    suffix tuple, followed by `depth` bytes of text.
    """
    lookback = MAX_SEGMENT_LENGTH + 1
    prefix_bytes = -(-depth // 8) * 8
    lookahead = max(MAX_SEGMENT_LENGTH, prefix_bytes)
    segments = Tape(text.store)
    split_points = Tape(text.store)
    codes = np.full(lookback, -1, dtype)
    offset = 0
    last_lms = 0
    last_split = -1
    for block in chain(
        _classify_suffixes(text, dtype), [np.full(lookahead, -1, dtype)]
    ):
        codes = np.concatenate([codes, block])
        n_rows = len(codes) - lookback - lookahead
        if n_rows <= 0:
            continue
        is_lms = np.diff(codes & 1, prepend=1) == 1
        positions = np.arange(offset, offset + n_rows)
        lms_pos = np.maximum.accumulate(
            np.where(is_lms[lookback:-lookahead], positions, last_lms)
        )
        split_idx = np.flatnonzero((positions - lms_pos) % MAX_SEGMENT_LENGTH == 0)
        windows = sliding_window_view(codes, lookback + MAX_SEGMENT_LENGTH + 1)[
            split_idx
        ]

        past_end = np.logical_or.accumulate(
            sliding_window_view(is_lms, MAX_SEGMENT_LENGTH - 1)[
                split_idx + lookback + 1
            ],
            axis=1,
        )
        windows[:, lookback + 2 :][past_end] = 0
        segment_ids = np.arange(
            split_points.length, split_points.length + len(split_idx), dtype=dtype
        )
        segments.append(np.column_stack([windows[:, lookback:].clip(0), segment_ids]))

        tuples = np.zeros((len(split_idx), TUPLE_WIDTH), dtype)
        tuples[:, KEY], tuples[:, POSITION] = windows[:, lookback], positions[split_idx]
        tuples[:, STEPS], tuples[:, BEFORE:] = (
            np.diff(positions[split_idx], prepend=last_split),
            windows[:, MAX_SEGMENT_LENGTH::-1] & ~1,
        )
        prefixes = sliding_window_view(
            ((codes >> 1) - 1).astype(np.uint8), prefix_bytes
        )[split_idx + lookback]
        split_points.append(np.hstack([tuples, prefixes.view(dtype)]))
        codes = codes[n_rows:]
        offset = offset + n_rows
        last_lms = lms_pos[-1]
        last_split = positions[split_idx].max(initial=last_split)
    return segments, split_points


def _rank_split_points(
    segments: Tape, alphabet_size: int, dtype: type
) -> Iterator[np.ndarray]:
    """Return a rank for each split point, in text order. The ranks sort in the same order as the suffixes."""
    store = segments.store
    code_bits = (2 * alphabet_size).bit_length()
    blocks = segments.forward()
    for stop in range(MAX_SEGMENT_LENGTH + 1, 0, -(63 // code_bits)):
        fields = slice(max(stop - 63 // code_bits, 0), stop)
        blocks = external_sort(
            store, blocks, partial(_pack_sort_key, fields=fields, bits=code_bits)
        )
    segment_names = Tape(store)
    n_names = 0
    last_segment = np.full((1, MAX_SEGMENT_LENGTH + 1), -1, dtype)
    for block in blocks:
        is_new = np.diff(block[:, :-1], axis=0, prepend=last_segment).any(axis=1)
        segment_names.append(
            np.column_stack(
                [block[:, -1], n_names - 1 + np.cumsum(is_new, dtype=dtype)]
            )
        )
        n_names = n_names + int(is_new.sum())
        last_segment = block[-1:, :-1]
    reduced_text = (
        block[:, 1]
        for block in external_sort(store, segment_names.forward(), _first_field)
    )
    if n_names == segments.length:
        return reduced_text
    if segments.length * MEMORY_BYTES_PER_NAME <= store.memory_bytes:
        return iter([_rank_in_memory(np.concatenate(list(reduced_text)))])

    sentinel_position = segments.length - 1
    ranked = Tape(store, [np.array([[sentinel_position, -segments.length]], dtype)])
    for tuples in _sort_suffixes(Tape(store, reduced_text), n_names, 0, dtype):
        descending_ranks = -np.arange(
            ranked.length, ranked.length + len(tuples), dtype=dtype
        )
        ranked.append(np.column_stack([tuples[:, POSITION], descending_ranks]))
    return (
        block[:, 1] for block in external_sort(store, ranked.forward(), _first_field)
    )


def _rank_in_memory(reduced_text: np.ndarray) -> np.ndarray:
    """Rank the suffixes of a short reduced text by prefix doubling. This is the base case of the recursion."""
    ranks = reduced_text.astype(np.int64)
    prefix_length = 1
    while ranks.max() + 1 < len(ranks):
        rank_pairs = ranks * len(ranks)
        rank_pairs[:-prefix_length] += ranks[prefix_length:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    return ranks.astype(reduced_text.dtype)


def _compute_seed_lcp(
    seeds: Blocks, text_length: int, depth: int
) -> Iterator[np.ndarray]:
    """Compute COMMON and RUN for the sorted LMS seed tuples from their prefix bytes, then drop those bytes."""
    previous = None
    for block in seeds:
        with_previous = np.concatenate(
            [block[:1] if previous is None else previous, block]
        )
        prefixes = np.ascontiguousarray(with_previous[:, TUPLE_WIDTH:]).view(np.uint8)[
            :, :depth
        ]
        lengths = text_length - with_previous[:, POSITION]
        block[:, COMMON] = np.minimum(
            _count_leading_matches(prefixes[1:] == prefixes[:-1]),
            np.minimum(lengths[1:], lengths[:-1]),
        )
        block[:, RUN] = _count_leading_matches(prefixes[1:] == prefixes[1:, :1])
        previous = with_previous[-1:]
        yield block[:, :TUPLE_WIDTH]


def _reverse_induced_tuples(l_type_suffixes: Tape) -> Iterator[np.ndarray]:
    """Convert the tuples induced by the ascending pass into input for the descending pass."""
    previous_lcp = 0
    for block in l_type_suffixes.backward():
        tuples = -block
        tuples[:, KEY] += 1
        tuples[:, POSITION:BEFORE] = block[:, POSITION:BEFORE]
        tuples[:, COMMON], previous_lcp = (
            np.append(previous_lcp, block[:-1, COMMON]),
            block[-1, COMMON],
        )
        yield tuples


def _induce(
    store: BlockStore, seeds: Blocks, contexts: Blocks, depth: int
) -> Iterator[np.ndarray]:
    """Run one induced sorting pass, yielding `seeds` and all the tuples they induce in sorted order."""
    queue = PriorityQueue(store, _first_field, seeds)
    contexts = BlockReader(contexts)
    lcp_tracker = _LcpTracker(depth)
    while len(front := queue.front()):
        keys = front[:, KEY]
        predecessor_keys = front[:, BEFORE]
        can_induce = (predecessor_keys >= keys) & (front[:, POSITION] > 0)
        # Pop the largest batch in which no tuple induces a key that sorts before a later tuple of the batch.
        n_rows = np.count_nonzero(
            keys
            <= np.minimum.accumulate(np.where(can_induce, predecessor_keys, keys[-1]))
        )
        popped = queue.pop(n_rows)
        parent_idx = np.flatnonzero(can_induce[:n_rows])
        if len(split_idx := np.flatnonzero(popped[:, STEPS] == 0)):
            popped[split_idx, STEPS:] = contexts.read(len(split_idx))
        induced = popped.take(parent_idx, axis=0)
        if depth:
            lcp_tracker.pass_on(popped, parent_idx, induced)
        induced[:, KEY] = induced[:, BEFORE]
        induced[:, BEFORE:-1] = induced[:, BEFORE + 1 :]
        induced[:, POSITION] -= 1
        induced[:, STEPS] -= 1
        queue.push(induced)
        yield popped


class _LcpTracker:
    """Maintains LCP values (the COMMON field) during an induced sorting pass.

    The LCP of two suffixes induced consecutively into the same symbol bucket is one plus the LCP of their parents,
    which is the minimum COMMON popped between the parents. At the boundary between a bucket's induced and seed tuples,
    the LCP is the length of the shorter leading run of that symbol.
    """

    def __init__(self, depth: int):
        self._depth = depth
        self._last_key = 2 * BYTE_ALPHABET_SIZE
        self._last_run = 0
        self._least_since = np.zeros(BYTE_ALPHABET_SIZE, np.int64)

    def pass_on(
        self, popped: np.ndarray, parent_idx: np.ndarray, induced: np.ndarray
    ) -> None:
        """Finalize COMMON in `popped`, then set COMMON and RUN in `induced`, the parent row copies to be enqueued."""
        keys = np.append(self._last_key, popped[:, KEY])
        runs = np.append(self._last_run, popped[:, RUN])
        self._last_key, self._last_run = keys[-1], runs[-1]
        bounds = np.flatnonzero(np.diff(keys))
        popped[bounds, COMMON] = (
            keys[bounds] >> 1 == keys[bounds + 1] >> 1
        ) * np.minimum(runs[bounds], runs[bounds + 1])
        lcp = np.append(popped[:, COMMON], self._depth).astype(
            np.min_scalar_type(self._depth + 1)
        )

        symbols = (np.abs(induced[:, BEFORE]) >> 1).astype(np.int16)
        order = symbols.argsort(kind="stable")
        symbols = symbols[order]
        stops = parent_idx[order] + 1
        bucket_starts = find_run_starts(symbols)
        starts = np.roll(stops, 1)
        starts[bucket_starts] = 0
        min_lcp = np.minimum.reduceat(lcp, np.column_stack([starts, stops]).ravel())[
            ::2
        ]
        min_lcp[bucket_starts] = np.minimum(
            min_lcp[bucket_starts], self._least_since[symbols[bucket_starts]]
        )
        induced[order, COMMON] = np.minimum(min_lcp + 1, self._depth)
        induced[:, RUN] = np.minimum(
            induced[:, RUN] * (induced[:, BEFORE] == induced[:, KEY]) + 1, self._depth
        )

        trailing_min_lcp = np.minimum.accumulate(lcp[::-1])[::-1]
        self._least_since = np.minimum(self._least_since, trailing_min_lcp[0])
        self._least_since[symbols[bucket_starts]] = trailing_min_lcp[
            stops[np.roll(bucket_starts, -1) - 1]
        ]


def _first_field(records: np.ndarray) -> np.ndarray:
    return records[:, 0]


def _pack_sort_key(records: np.ndarray, fields: slice, bits: int) -> np.ndarray:
    return reduce(
        lambda key, field: key << bits | field, records[:, fields].T.astype(np.int64)
    )


def _count_leading_matches(matches: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row."""
    return np.where(matches.all(axis=1), matches.shape[1], matches.argmin(axis=1))
