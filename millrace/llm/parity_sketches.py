"""Parity sketches of shingle sets, and the filtering bounds for an exact Jaccard similarity join.

Each shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are XORed, so their Hamming
distance is a lower bound on the size of the sets' symmetric difference. The full sketch has one bit per 64-bit hash
and is stored sparsely. Splitting it into blocks produces join keys, since sketches within distance d differ in at
most d blocks. XOR-folding it to a few bits per shingle gives a cheap prefilter for candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from millrace.llm.words import WordBatch

BAND_GROWTH = 1.6
BLOCKS_PER_DIFFERENCE = 1.4
MIN_BLOCKS = 32
SKETCH_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words forms a single shingle. A text with
    no words has an empty set and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array, hashed: bool = False) -> list[np.ndarray]:
        """Return each text's sorted shingle set as exact batch-local IDs or, if `hashed`, as globally stable hashes."""
        words = WordBatch(pc.ascii_lower(texts))
        shingles = (words.shingle_hashes if hashed else words.shingle_ids)(
            self.shingle_words
        )
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in pairwise(
                lengths_to_offsets(words.shingle_counts(self.shingle_words))
            )
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]

    def max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two matching sets, given the size of the smaller one."""
        return smaller_size * (100 - self.percent) // self.percent

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The inclusive upper bound on set size for each size band."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(int(upper_bounds[-1] * BAND_GROWTH) + 1)
        return np.array(upper_bounds)

    def block_keys(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Generate a join `key` per non-empty block of each text's sketch, in every size band that may hold a match.

        A pair belongs to the band of its smaller set. If a text has f non-empty blocks and can differ from a match in
        at most d, any d + 1 of its keys include a shared one, so the other f - d - 1 are redundant (`spare`). Matching
        texts can lack a shared non-empty block only if neither has more than d, so such texts also get a fallback key.
        """
        shingle_sets = self.sets(batch["text"], hashed=True)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_bands = self.band_tops.searchsorted(-(-sizes * self.percent // 100))
        n_bands = np.where(
            sizes > 0, self.band_tops.searchsorted(sizes) - min_bands + 1, 0
        )
        rows = np.arange(len(shingle_sets)).repeat(n_bands)
        bands = concat_ranges(min_bands, n_bands)
        upper_bounds = self.band_tops[bands]
        n_blocks = np.maximum(
            BLOCKS_PER_DIFFERENCE * (self.max_difference(upper_bounds) + 1), MIN_BLOCKS
        ).astype(np.uint64)

        sketch_ids = np.arange(len(rows)).repeat(sizes[rows])
        hashes = np.concatenate(shingle_sets)[
            concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])
        ]
        block_starts = find_run_starts(
            sketch_ids,
            (hashes >> np.uint64(32)) * n_blocks[sketch_ids] >> np.uint64(32),
        )
        n_nonempty = np.bincount(sketch_ids[block_starts], minlength=len(rows))
        n_redundant = (
            n_nonempty - self.max_difference(np.minimum(sizes[rows], upper_bounds)) - 1
        )

        sparse_ids = np.flatnonzero(n_redundant < 0)
        key_sketch_ids = np.concatenate([sketch_ids[block_starts], sparse_ids])
        block_hashes = np.concatenate(
            [
                np.bitwise_xor.reduceat(splitmix64(hashes), block_starts),
                np.zeros(len(sparse_ids), np.uint64),
            ]
        )
        return {
            "key": (block_hashes ^ splitmix64(bands)[key_sketch_ids]).view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[rows][key_sketch_ids],
            "band": bands[key_sketch_ids],
            "spare": n_redundant[key_sketch_ids],
        }

    def links(
        self, texts: pa.Array, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough matching row pairs to complete the connected components, starting from the known `components`.

        Rows already in the same component are skipped, so a near-duplicate cluster needs one comparison per member.
        """
        shingle_sets = self.sets(texts)
        components = components.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = _build_parity_sketches(
            shingle_sets, int(sizes.mean()) * SKETCH_BITS_PER_SHINGLE // 64 + 1
        )
        for row, shingles in enumerate(shingle_sets):
            candidates = (
                row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            for candidate in candidates[
                self._within(distances, sizes[candidates] + sizes[row])
            ]:
                if components[candidate] == components[row]:
                    continue
                if self._within(
                    len(
                        np.setxor1d(
                            shingles, shingle_sets[candidate], assume_unique=True
                        )
                    ),
                    sizes[candidate] + sizes[row],
                ):
                    components[components == components[candidate]] = components[row]
                    yield row, candidate

    def _within(
        self, difference: np.ndarray | int, total_size: np.ndarray
    ) -> np.ndarray:
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)


def _build_parity_sketches(shingle_sets: list[np.ndarray], n_words: int) -> np.ndarray:
    """Build one sketch of `n_words` uint64 words per set by flipping one bit for each shingle."""
    sketches = np.zeros(len(shingle_sets) * n_words, np.int64)
    bit_indices = (
        splitmix64(np.concatenate(shingle_sets)) % np.uint64(64 * n_words)
    ).astype(np.int64)
    rows = np.arange(len(shingle_sets)).repeat(
        [len(shingles) for shingles in shingle_sets]
    )
    np.bitwise_xor.at(
        sketches, rows * n_words + (bit_indices >> 6), 1 << (bit_indices & 63)
    )
    return sketches.view(np.uint64).reshape(-1, n_words)
