"""Detect benchmark contamination in training documents by winnowing, using only the DataFrame API.

A window of t words contains t - k + 1 k-grams. Its fingerprint is the minimum k-gram hash, with ties going to the
leftmost (Schleimer, Wilkerson and Aiken, 2003). The selection depends only on the window's contents, so a document and
a benchmark item that share t consecutive words are guaranteed to share a fingerprint. Adjacent windows usually select
the same k-gram, which keeps the number of fingerprints small.

Each fingerprint match is expanded into a few candidate windows, which are verified by joining on their text. This
makes the result exact, and a phrase shared by many items costs no more per document than one unique to a single item.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import deduplicate_by_id, select_texts
from millrace.llm.spans import total_span_length, merge_spans
from millrace.plans.lineage import scratch_tables, stored
from millrace.plans.shaping import with_column_computed_once

# A word is a run of ASCII letters, digits and non-ASCII characters. Comparison ignores case for ASCII letters only.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Winnowing guarantee thresholds for items shorter than the window. Each item uses the largest that fits its length.
SHORT_GUARANTEES = (1, 3, 6)
BROADCAST_FINGERPRINTS = 1 << 20
FILTER_BLOCKS = 1 << 21
FILTER_PROBES = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find documents that contain a window from any item in `benchmark`, a table of `item_id` and `text`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Returns `doc_id`, the merged
    `spans` of matched words, the matched word count `n_hit`, and `item_ids` as sorted distinct strings.

    Null and empty texts in either input have no words. Rows sharing an `item_id` are all matched and the id is listed
    once; items with a null id are matched but not listed. Ids, other columns and empty tables follow the rules in
    `documents`. Benchmark fingerprints are broadcast up to `BROADCAST_FINGERPRINTS` rows and shuffled above that.
    """
    guarantees = [length for length in SHORT_GUARANTEES if length < window] + [window]
    match_length = F.least(F.size("words"), F.lit(window))
    items = _tokenize(benchmark.select(F.col("item_id").cast("string"), "text")).filter(
        "size(words) > 0"
    )
    guarantee = F.array_max(
        F.filter(F.lit(guarantees), lambda length: length <= match_length)
    )
    documents = _tokenize(select_texts(docs))
    with scratch_tables(docs.sparkSession) as store:
        items = store(
            items.withColumns({"needed": match_length, "guarantee": guarantee})
        )
        active_guarantees = [
            row.guarantee for row in items.select("guarantee").distinct().collect()
        ] or [window]
        candidates = []
        for length in active_guarantees:
            max_length = (
                window
                if length == window
                else guarantees[guarantees.index(length) + 1] - 1
            )
            item_fingerprints = _compute_fingerprints(
                items.filter(F.col("guarantee") == length), length, max_length
            )
            # An item shorter than the window must match in full, so its first fingerprint is enough.
            item_fingerprints = store(
                item_fingerprints.filter(f"window = 0 OR needed = {window}")
                .select("fingerprint", "needed")
                .distinct()
            )
            candidates.append(
                _expand_candidate_spans(
                    _join_on_fingerprint(
                        _compute_fingerprints(documents, length, max_length),
                        item_fingerprints,
                    )
                )
            )
        phrases = items.withColumn(
            "skipped", F.expr("explode(sequence(0, size(words) - needed))")
        )
        phrases = store(
            phrases.select("item_id", _normalized_phrase("words")).distinct()
        )
        distinct_phrases = store(phrases.select("phrase").distinct())
        matches = store(
            reduce(DataFrame.union, candidates).join(
                distinct_phrases, "phrase", "left_semi"
            )
        )
        matched_items = (
            matches.select("doc_id", "phrase").distinct().join(phrases, "phrase")
        )
        item_ids = matched_items.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        spans = merge_spans(matches.select("doc_id", "start", "stop").distinct())
        return stored(
            spans.withColumn("n_hit", total_span_length("spans")).join(
                item_ids, "doc_id"
            )
        )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window).select("doc_id")
    return deduplicate_by_id(docs).join(contaminated, "doc_id", "left_anti")


def _tokenize(texts: DataFrame) -> DataFrame:
    """Replace `text` with a `words` array. Lowercasing is deferred until the words are hashed or compared."""
    return with_column_computed_once(
        texts, "words", F.regexp_extract_all("text", F.lit(WORD), 0)
    ).drop("text")


def _compute_fingerprints(
    texts: DataFrame, guarantee: int, max_length: int
) -> DataFrame:
    """Winnow windows of `guarantee` words, emitting each `fingerprint` once with the first `window` that selected it.

    `shift` is the fingerprint's word offset in that window, and `ahead` holds up to `shift + max_length` words from
    the start of the window.
    """
    gram_size = (guarantee + 1) // 2
    grams_per_window = guarantee - gram_size + 1
    texts = texts.filter(F.size("words") >= guarantee)
    # Full lowercasing is faster than ASCII-only lowercasing, and verification rejects any false positives it adds.
    texts = with_column_computed_once(
        texts, "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    starts = F.sequence(F.lit(0), F.size("hashes") - gram_size)
    grams = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[F.get("hashes", start + offset) for offset in range(gram_size)]
        ),
    )
    texts = with_column_computed_once(texts, "grams", grams)
    windows = texts.withColumn(
        "window", F.explode(F.sequence(F.lit(0), F.size("grams") - grams_per_window))
    )

    def gram_at(offset: int) -> Column:
        return F.get("grams", F.col("window") + offset)

    if grams_per_window > 1:
        # The fingerprint changes only when the previous minimum leaves the window or a smaller hash enters it.
        overlap_min = reduce(F.least, map(gram_at, range(grams_per_window - 1)))
        windows = windows.filter(
            (F.col("window") == 0)
            | (gram_at(-1) <= overlap_min)
            | (gram_at(grams_per_window - 1) < overlap_min)
        )
    fingerprints = windows.withColumn(
        "fingerprint", reduce(F.least, map(gram_at, range(grams_per_window)))
    )
    offset = F.coalesce(
        *[
            F.when(gram_at(offset) == F.col("fingerprint"), offset)
            for offset in range(grams_per_window)
        ]
    )
    fingerprints = fingerprints.withColumn("shift", offset)
    lookahead = F.slice("words", F.col("window") + 1, F.col("shift") + max_length)
    return fingerprints.withColumn("ahead", lookahead).drop("words", "hashes", "grams")


def _join_on_fingerprint(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on `fingerprint`. Before a shuffle, a Bloom filter of `FILTER_BLOCKS` blocks drops most unmatched rows."""
    if item_fingerprints.count() <= BROADCAST_FINGERPRINTS:
        return doc_fingerprints.join(F.broadcast(item_fingerprints), "fingerprint")
    # A fingerprint is a minimum of hashes, so only its low bits are uniformly distributed.
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(fingerprint >> {6 * probe} & 63))"
            for probe in range(FILTER_PROBES)
        )
    )
    block = F.pmod(F.shiftright("fingerprint", 6 * FILTER_PROBES), F.lit(FILTER_BLOCKS))
    bloom_filter = item_fingerprints.groupBy(block.alias("block")).agg(
        F.bit_or(mask).alias("filled")
    )
    may_match = (block == F.col("block")) & (F.col("filled").bitwiseAND(mask) == mask)
    return doc_fingerprints.join(
        F.broadcast(bloom_filter), may_match, "left_semi"
    ).join(item_fingerprints, "fingerprint")


def _expand_candidate_spans(matches: DataFrame) -> DataFrame:
    """Expand each match into the spans of `needed` words whose first window could have selected its fingerprint."""
    candidates = matches.withColumn("skipped", F.expr("explode(sequence(0, shift))"))
    start = F.col("window") + F.col("skipped")
    return candidates.filter("skipped + needed <= size(ahead)").select(
        "doc_id",
        start.alias("start"),
        (start + F.col("needed")).alias("stop"),
        _normalized_phrase("ahead"),
    )


def _normalized_phrase(words_column: str) -> Column:
    """Join `needed` words, starting at offset `skipped`, into one string with ASCII letters lowercased."""
    joined = F.array_join(
        F.slice(words_column, F.col("skipped") + 1, F.col("needed")), " "
    )
    return F.translate(joined, string.ascii_uppercase, string.ascii_lowercase).alias(
        "phrase"
    )
