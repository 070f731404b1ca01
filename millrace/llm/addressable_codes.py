"""Directly addressable codes (DACs): a variable-length integer encoding that supports random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more, and so on. A level's
bitmap flags the values that continue, and a value's rank (the number of set bits before it) is its index in the next
level. A rank directory limits each rank query to scanning at most 512 bits (Brisaboa, Ladra and Navarro, 2013).

Layout, all little-endian: the number of levels, then each level's chunk width and value count, as 64-bit integers;
then for each level its packed chunks and, except on the last, its bitmap and its directory of 64-bit counts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.batches import lengths_to_offsets

ReadAt = Callable[[int, int], bytes]

COUNT_TYPE = np.dtype("<i8")
RANK_BITS = 512
CONTINUATION_COST = 1 + 8 * COUNT_TYPE.itemsize / RANK_BITS
PACK_BATCH_SIZE = 1 << 16


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of `values`."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts_by_bit[low]
                * (high - low + CONTINUATION_COST * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit `values` as a directly addressable code."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections += _pack_bits(values, width)
        if level < len(widths):
            continuation_mask = values >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            popcounts = np.add.reduceat(
                np.bitwise_count(bitmap),
                np.arange(0, len(bitmap), RANK_BITS // 8),
                dtype=np.int64,
            )
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype(COUNT_TYPE)]
            values = values[continuation_mask] >> width
    return b"".join([np.array(header, COUNT_TYPE), *sections])


class _Level(NamedTuple):
    """A level's chunk width and the byte offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class AddressableCode:
    """Random-access reader for a DAC starting at `offset` in a file, accessed through `read_at(size, offset)`."""

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        n_levels = int(read_counts(read_at, offset, 1)[0])
        level_headers = (
            read_counts(read_at, offset + COUNT_TYPE.itemsize, 2 * n_levels)
            .reshape(-1, 2)
            .tolist()
        )
        offset += COUNT_TYPE.itemsize * (1 + 2 * n_levels)
        self._levels = []
        for width, count in level_headers:
            bitmap_offset = offset + _ceil_div(count * width, 8)
            directory_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + COUNT_TYPE.itemsize * _ceil_div(
                count, RANK_BITS
            )

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, index + 1)[0])

    def read(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the values in `[start, stop)`, fetching only the chunks for that range."""
        level = self._levels[depth]
        values = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels) and start < stop:
            block, bit_offset = divmod(start, RANK_BITS)
            n_bits = bit_offset + stop - start
            bitmap = self._read_at(
                _ceil_div(n_bits, 8), level.bitmap + block * RANK_BITS // 8
            )
            mask = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=n_bits, bitorder="little"
            ).view(bool)
            block_rank = read_counts(
                self._read_at, level.directory + COUNT_TYPE.itemsize * block, 1
            )[0]
            rank = int(block_rank + np.count_nonzero(mask[:bit_offset]))
            indices = np.flatnonzero(mask[bit_offset:])
            if len(indices):
                values[indices] |= (
                    self.read(rank, rank + len(indices), depth + 1) << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        end_bit = first_bit + (stop - start) * level.width
        data = self._read_at(_ceil_div(end_bit, 8), level.chunks + first_byte) + bytes(
            8
        )
        word_at_byte = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        bit_offsets = np.arange(first_bit, end_bit, level.width)
        return (
            word_at_byte.take(bit_offsets >> 3) >> (bit_offsets & 7)
            & (1 << level.width) - 1
        ).astype("<u4")


def read_counts(read_at: ReadAt, offset: int, count: int) -> np.ndarray:
    """Read `count` 64-bit integers starting at byte `offset`."""
    return np.frombuffer(read_at(COUNT_TYPE.itemsize * count, offset), COUNT_TYPE)


def _pack_bits(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for start in range(0, len(values), PACK_BATCH_SIZE):
        as_bytes = (
            values[start : start + PACK_BATCH_SIZE]
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        yield np.packbits(
            np.unpackbits(as_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
