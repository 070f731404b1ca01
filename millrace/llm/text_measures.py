"""Per-document text metrics and the baseline quality check that uses them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
    utf8_bytes,
)
from millrace.llm.words import WordBatch

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MEASURES_SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure_texts(
    texts: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Compute quality metrics for each row returned by `select_texts`. All counts are 0 for a text with no words.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of characters that are in `SYMBOLS`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by word trigrams that occur more than once in the text
    - `base_failed`: whether the text has fewer than `min_words` words or more than `max_repeat_percent` repeated words
    """
    metrics = texts.select("doc_id", "text").mapInArrow(
        _measure_batches, MEASURES_SCHEMA
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def _measure_batches(batches):
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in slice_text_batches(batches):
        words, (data, offsets) = WordBatch(batch["text"]), utf8_bytes(batch["text"])
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": np.diff(
                    lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
                ),
                "n_symbols": np.diff(
                    np.flatnonzero(is_symbol[data]).searchsorted(offsets)
                ),
                "n_dup_lines": [
                    _count_duplicate_lines(text)
                    for text in batch["text"].cast(pa.large_binary()).to_pylist()
                ],
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    shingles = words.shingle_ids(REPEAT_WINDOW)
    order = shingles.argsort(kind="stable")
    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], words.shingle_counts(REPEAT_WINDOW)
    )[order]
    duplicates = np.flatnonzero(
        (np.diff(shingles[order]) == 0) & (np.diff(words.owners[starts]) == 0)
    )
    covered = np.zeros(len(words.ids), bool)
    covered[
        np.add.outer(
            starts[np.concatenate([duplicates, duplicates + 1])],
            np.arange(REPEAT_WINDOW),
        )
    ] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))
