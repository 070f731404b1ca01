"""Encode the words in a batch of texts as integer arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)


class WordBatch:
    """Dictionary-encoded words in text order: `ids` into `vocabulary`, row indices (`owners`) and `counts` per row."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.owners = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def shingle_counts(self, size: int) -> np.ndarray:
        """Count the `size`-word shingles in each row. A row with 1 to `size - 1` words has one short shingle."""
        return np.maximum(self.counts - size + 1, self.counts > 0)

    def shingle_ids(self, size: int) -> np.ndarray:
        """Return a collision-free id for each shingle. Ids are only comparable within this batch."""
        ids = np.int64(0)
        for column in self._window_columns(self.ids + 1, size):
            if (int(ids.max(initial=0)) + 1) * (len(self.vocabulary) + 1) >= 1 << 63:
                ids = pd.factorize(ids)[0]
            ids = ids * (len(self.vocabulary) + 1) + column
        return ids

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        data, offsets = utf8_bytes(self.vocabulary)
        word_hashes = np.add.reduceat(
            splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets[:-1]
        )
        hashes = np.uint64(0)
        for column in self._window_columns(splitmix64(word_hashes)[self.ids], size):
            hashes = hashes * GOLDEN_GAMMA + column
        return splitmix64(hashes)

    def _window_columns(self, values: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Yield `size` arrays, where array i holds the value of each shingle's i-th word, or 0 past the end of a text."""
        padded = np.zeros(len(values) + size * len(self.counts), values.dtype)
        padded[np.arange(len(values)) + size * self.owners] = values
        starts = concat_ranges(
            lengths_to_offsets(self.counts + size)[:-1], self.shingle_counts(size)
        )
        return (padded[shift:][starts] for shift in range(size))
