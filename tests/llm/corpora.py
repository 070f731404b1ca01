"""Small synthetic test corpora and plain Python reference implementations of the operators."""

import random
import re
import string
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.tokens import resolve_tokenizer_path
from millrace.sources.datasets import literal_table

TextsById = dict[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key rank start stop spans kept count first_id digest host line position length size shard slot".split()
EDGE_CASE_TEXTS = {
    -7: "a negative id",
    9001: None,
    9002: "",
    9003: " \t\n\r\n",
    9004: None,
    2**40: "één 語 🙂\u00a0\x00",
}
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_dirty_documents_df(
    spark: SparkSession, texts: TextsById, sources: dict[int, str | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with a null ID, a duplicate row, a conflicting row for one ID and colliding column names."""
    rows = [
        (doc_id, text, (sources or {}).get(doc_id)) for doc_id, text in texts.items()
    ]
    if rows:
        rows += [(None, *rows[0][1:]), rows[0], (rows[0][0], None, "rival")]
    df = literal_table(spark, rows, "doc_id bigint, text string, source string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [{"start": start, "stop": end + 1} for start, end in zip(starts, ends)]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(None))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def encode_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def find_repeated_byte_spans(texts: TextsById, length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        match_spans = positions_to_spans(
            {i for i, window in enumerate(windows) if window in seen}
        )
        removed_positions = {
            pos
            for span in match_spans
            for pos in range(span["start"], span["stop"] + length - 1)
        }
        seen.update(windows)
        results.append(
            (
                doc_id,
                len(data),
                positions_to_spans(removed_positions),
                bytes(b for i, b in enumerate(data) if i not in removed_positions),
            )
        )
    return results


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return set(get_ngrams(words, min(size, len(words)))) if words else set()


def near_duplicates(
    texts: TextsById, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if labels[a] != labels[b] and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return [(doc_id, label) for doc_id, label in labels.items() if label != doc_id]


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def find_contamination(
    texts: TextsById, benchmark_items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index, results = {}, []
    for item_id, text in benchmark_items:
        words = split_normalized_words(text)
        for ngram in get_ngrams(words, min(ngram_size, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matches = [
            (i, ngram)
            for size in sizes
            for i, ngram in enumerate(get_ngrams(words, size))
            if ngram in ngram_index
        ]
        if positions := {
            i + offset for i, ngram in matches for offset in range(len(ngram))
        }:
            item_ids = {
                str(item_id)
                for _, ngram in matches
                for item_id in ngram_index[ngram]
                if item_id is not None
            }
            results.append(
                (
                    doc_id,
                    positions_to_spans(positions),
                    len(positions),
                    sorted(item_ids),
                )
            )
    return results
