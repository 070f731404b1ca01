"""Array views of the Arrow batches that tasks receive, so that no Python runs per word or per byte."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

# What a row costs beside its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 64

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of about `size` bytes of `text`, which bounds the working arrays."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        for start, stop in pairwise([*find_run_starts(ends // size), batch.num_rows]):
            yield batch.slice(start, stop - start)


def batch_by_weight(
    items: Iterable[Item], weight: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Gather consecutive items into lists, each closed as soon as it weighs `limit`."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += weight(item)
        if total >= limit:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the `len(texts) + 1` offsets between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each range of `values` between two offsets."""
    borders = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets between consecutive ranges of the given lengths, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `[start, start + length)`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and the places of all but one occurrence of each."""
    order = keys.argsort()
    twins = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[twins]] = repeated[order[twins + 1]] = True
    return repeated, order[twins + 1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes in which every bit depends on all of theirs."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed
