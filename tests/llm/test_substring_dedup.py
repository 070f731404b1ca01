import random

import pytest

from millrace.llm.substring_dedup import find_repeated_bytes, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents_df,
    generate_text,
    find_repeated_byte_spans,
)
from tests.support import assert_rows_equal


def make_overlapping_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    source_text = generate_text(0, 300)
    texts = {}
    for doc_id in range(1, 60):
        starts = [rng.randrange(len(source_text)) for _ in range(3)]
        substrings = [
            source_text[start : start + rng.choice([30, 47, 48, 49, 50, 51, 90])]
            for start in starts
        ]
        texts[doc_id] = generate_text(doc_id, 3).join(substrings)
    repeated_text = generate_text(70, 20)
    long_text = generate_text(71, 9000)
    texts |= {
        70: repeated_text * 3,
        71: long_text,
        72: "x" + long_text[:30_000] + "y" + long_text[30_001:],
        73: texts[1],
    }
    texts |= {74: "short", 75: "short", 76: "a" * 49, 77: "a" * 50, 78: "a" * 300}
    return texts | {79: "é" * 25 + "ß", 80: "é" * 26, 81: "a" * 49} | EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "length, limits",
    [
        (50, {}),
        (50, {"shard_bytes": 9000, "memory_bytes": 1 << 19, "frequent_anchor": 4}),
        (7, {}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, many_tasks, length, limits):
    texts = make_overlapping_texts()
    assert_rows_equal(
        find_repeated_bytes(make_dirty_documents_df(spark, texts), length, **limits),
        find_repeated_byte_spans(texts, length),
    )


def test_substring_dedup_preserves_schema_and_returns_valid_utf8(spark):
    docs = make_dirty_documents_df(spark, {1: "abcdé", 2: "-abcdè!", 3: None})
    cleaned = remove_repeated_bytes(docs, 5)
    assert cleaned.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned.select("doc_id", "text"), [(1, "abcdé"), (2, "-\ufffd!"), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_repeated_bytes(make_dirty_documents_df(spark, {})), [])
