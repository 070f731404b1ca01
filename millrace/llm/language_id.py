"""Language identification with bit-sliced Bloom filters of character n-grams.

All language filters use the same size and hash functions, and are stored together with one bit per language in each
slot. The bitwise AND of an n-gram's slots therefore gives a bitmask of all languages that contain it.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import GOLDEN_GAMMA, splitmix64, slice_text_batches
from millrace.llm.documents import select_texts
from millrace.plans.lineage import scratch_tables
from millrace.sources.datasets import literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512
NUM_HASHES = 3

# Row `b` holds the eight bits of the byte `b`.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending amount of training text.

    Bit `i % 8` of `masks[i // 8, slot]` belongs to `languages[i]`.
    """

    languages: Sequence[str]
    orders: Sequence[int]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the probability that each language's filter matches an unseen n-gram."""
        set_bit_counts = np.concatenate(
            [np.bincount(plane, minlength=256) @ BYTE_BITS for plane in self.masks]
        )
        return (
            set_bit_counts[: len(self.languages)] / self.masks.shape[1]
        ) ** NUM_HASHES

    def hit_shares(self, texts: list[str]) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        histograms = np.zeros((len(self.masks), len(texts) * 256))
        for row_idx, ngrams in _extract_ngrams(texts, self.orders):
            slots = _hash_to_slots(ngrams, self.masks.shape[1])
            for histogram, plane in zip(histograms, self.masks):
                hit_masks = reduce(np.bitwise_and, map(plane.take, slots))
                histogram += np.bincount(
                    row_idx * 256 + hit_masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(-1, len(texts), 256)
        hits = np.hstack(histograms @ BYTE_BITS)[:, : len(self.languages)]
        return hits / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)


def fit_language_filters(
    docs: DataFrame,
    label_col: str = "lang",
    orders: Sequence[int] = (2, 4),
    min_rate: float = 1e-5,
    min_relative_rate: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit Bloom filters with `2 ** slot_bits` slots on the full text of all documents with a non-null `label_col`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least `min_rate`, and at
    least `min_relative_rate` times its highest rate in any language. The first threshold bounds a filter's load at any
    corpus size; the second excludes quotations and boilerplate in other languages. The model uses one bit per slot and
    language, and more than `MAX_LANGUAGES` labels raise an error, so it is safe to collect and broadcast.
    """
    if not 1 <= slot_bits <= 64 // NUM_HASHES:
        raise ValueError(f"slot_bits must be from 1 to {64 // NUM_HASHES}")
    spark = docs.sparkSession
    examples = (
        select_texts(docs, lang=label_col)
        .filter("lang IS NOT NULL")
        .selectExpr("text", "string(lang) AS lang")
    )

    def count_ngrams(batches):
        for batch in slice_text_batches(batches, 1 << 21):
            for language in batch["lang"].unique():
                for _, ngrams in _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist(),
                    orders,
                ):
                    ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        bits[np.concatenate(_hash_to_slots(ngrams["gram"].to_numpy(), len(bits)))] = (
            True
        )
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    with scratch_tables(spark) as store:
        counts = examples.mapInArrow(count_ngrams, "lang string, gram long, n long")
        counts = store(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
        rates = counts.join(
            F.broadcast(literal_table(spark, totals, "lang string, total long")), "lang"
        )
        rates = rates.withColumn("rate", F.col("n") / F.col("total")).filter(
            F.col("rate") >= min_rate
        )
        rates = rates.withColumn(
            "top_rate", F.expr("max(rate) OVER (PARTITION BY gram)")
        )
        vocabulary = rates.filter(
            F.col("rate") >= min_relative_rate * F.col("top_rate")
        ).select("lang", "gram")
        filters = dict(
            vocabulary.groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary")
            .collect()
        )
    languages = [row.lang for row in totals]
    masks = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
    for i, language in enumerate(languages):
        bits = np.frombuffer(filters.get(language, b"\0"), np.uint8)
        masks[i // 8] |= np.unpackbits(bits, count=masks.shape[1]) << i % 8
    return LanguageFilters(languages, tuple(orders), masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language from its full text alone, returning `lang_pred` and a `score` from 0 to 1.

    The score estimates the fraction s of the text's n-grams that the language really contains: a filter with false
    positive rate p has an expected hit rate of s + (1 - s) p. Ties go to the language with more training text. The
    result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if `filters` has no languages.
    Ids, other columns and empty tables follow the rules in `documents`.
    """
    texts = select_texts(docs)
    if not filters.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)
    languages = np.array(filters.languages, object)
    fp_rates = filters.false_positive_rates()

    def predict_partition(batches):
        for batch in slice_text_batches(batches, 1 << 18):
            batch_texts = batch["text"].to_pylist()
            scores = (filters_bc.value.hit_shares(batch_texts) - fp_rates).clip(
                0
            ) / np.maximum(1 - fp_rates, 1e-12)
            has_letter = [any(map(str.isalpha, text)) for text in batch_texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(
                        has_letter, languages[scores.argmax(axis=1)], UNDETERMINED
                    ),
                    "score": np.where(has_letter, scores.max(axis=1), 0.0),
                }
            )

    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _extract_ngrams(
    texts: list[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the row indices and hashes of all n-grams within lowercased, space-padded words."""
    padded = [f" {text.lower()} " for text in texts]
    letters = _letter_codes().take(
        np.frombuffer(("".join(padded) + " " * max(orders)).encode("utf-32-le"), "<u4")
    )
    row_idx = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    is_letter = letters != 0
    for order in orders:
        ngrams = np.zeros(len(row_idx), np.uint64)
        has_letter = False
        within_word = True
        for shift in range(order):
            window = slice(shift, shift + len(row_idx))
            ngrams *= GOLDEN_GAMMA
            ngrams += letters[window]
            has_letter = has_letter | is_letter[window]
            if 0 < shift < order - 1:
                within_word = within_word & is_letter[window]
        valid_idx = np.flatnonzero(has_letter & within_word)
        yield row_idx[valid_idx], ngrams[valid_idx]


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    hashes = splitmix64(ngrams).view(np.int64)
    return [
        hashes >> probe * (64 // NUM_HASHES) & n_slots - 1
        for probe in range(NUM_HASHES)
    ]


@cache
def _letter_codes() -> np.ndarray:
    """Return a lookup table that maps letters and combining marks to their code points, and everything else to 0."""
    codes = (
        code if unicodedata.category(chr(code))[0] in "LM" else 0
        for code in range(sys.maxunicode + 1)
    )
    return np.fromiter(codes, np.uint32)
