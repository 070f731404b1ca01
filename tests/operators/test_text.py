import random
from collections import Counter

from pyspark.sql import functions as F

from millrace.operators import text
from millrace.operators.features import fit_vocabulary
from millrace.operators.text import (
    count_cooccurrences,
    decode_sequences,
    encode_sequences,
)
from tests.support import assert_rows_equal


def test_cooccurrences_respect_window_size_and_document_boundaries(frame):
    documents_df = frame(
        "tokens array<string>", (list("abac"),), (["d"],), ([],), (None,)
    )
    expected = [
        ("a", "b", 2),
        ("b", "a", 2),
        ("a", "a", 2),
        ("a", "c", 1),
        ("c", "a", 1),
        ("b", "c", 1),
        ("c", "b", 1),
    ]
    assert_rows_equal(count_cooccurrences(documents_df, "tokens", 2), expected)


def test_cooccurrences_split_only_skewed_tokens_across_partitions(
    frame, many_tasks, monkeypatch
):
    for name, value in {
        "PAIRS_PER_PORTION": 600,
        "PAIRS_PER_SHARE": 500,
        "RANKED_TOKENS": 8,
    }.items():
        monkeypatch.setattr(text, name, value, raising=False)
    rng = random.Random(4)
    documents = [
        rng.choices([None, *[0] * 30, *range(1, 40)], k=rng.randrange(12))
        for _ in range(300)
    ]
    counts_df = count_cooccurrences(
        frame("tokens array<bigint>", *zip([*documents, None])).coalesce(2), "tokens", 3
    )
    pairs = [
        (a, b)
        for tokens in documents
        for i, a in enumerate(tokens)
        for j, b in enumerate(tokens)
        if 0 < abs(i - j) <= 3
    ]
    assert_rows_equal(
        counts_df,
        [(*pair, count) for pair, count in Counter(pairs).items() if None not in pair],
    )
    partitions_per_token = (
        counts_df.withColumn("partition", F.spark_partition_id())
        .toPandas()
        .groupby("token")
        .partition.nunique()
    )
    assert partitions_per_token[0] > 1 and partitions_per_token.drop(0).max() == 1


def test_cooccurrences_are_empty_without_token_pairs(frame):
    for documents in [], [None, []], [["a"], [None, "b"]]:
        assert_rows_equal(
            count_cooccurrences(
                frame("tokens array<string>", *zip(documents)), "tokens", 2
            ),
            [],
        )


def test_sequences_round_trip_with_padding_and_no_truncation(frame):
    vocabulary = fit_vocabulary(
        frame("tokens array<string>", (list("aab"),)), F.explode("tokens"), first=1
    )
    documents_df = frame(
        "tokens array<string>", (list("ba"),), (list("ba"),), (list("abxa"),), ([],)
    )
    decoded_df = decode_sequences(
        encode_sequences(documents_df, "tokens", vocabulary, "ids", 3),
        "ids",
        vocabulary,
        "text",
    )
    expected = [
        ([2, 1, 0], "b a"),
        ([2, 1, 0], "b a"),
        ([1, 2, 3, 1], "a b <unk> a"),
        ([0, 0, 0], ""),
    ]
    assert_rows_equal(decoded_df.drop("tokens"), expected)
