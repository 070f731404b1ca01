import random
from collections import Counter
from itertools import product

import pytest

from millrace.llm.packing import (
    tokenize_into_pieces,
    solve_subset_sum,
    assemble_sequences,
    pack_pieces,
    plan_bins,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_token_ids,
    make_dirty_documents_df,
    generate_text,
    token_ids,
)
from tests.support import assert_rows_equal


def total(counts) -> int:
    return sum(length * count for length, count in counts.items())


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        available, capacity = {
            length: rng.randrange(6) for length in rng.sample(range(1, 40), 4)
        }, rng.randrange(70)
        subset_sums = (
            total(dict(zip(available, counts)))
            for counts in product(*(range(n + 1) for n in available.values()))
        )
        selected = solve_subset_sum(available, capacity)
        assert total(selected) == max(
            x for x in subset_sums if x <= capacity
        ) and selected <= Counter(available)


def test_fills_bins_exactly_where_greedy_packing_needs_extra_bin():
    assert list(plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_bins(histogram, 256))
    packed_counts = sum(
        (
            Counter({length: n * num_bins for length, n in pattern.items()})
            for pattern, num_bins in plan
        ),
        Counter(),
    )
    assert (
        packed_counts == histogram
        and len(plan) < 1000
        and max(total(pattern) for pattern, _ in plan) <= 256
    )
    assert sum(num_bins for _, num_bins in plan) == -(-total(histogram) // 256)


def test_sequences_contain_every_token_once_without_gaps(spark, many_tasks):
    boundary_texts = {50: "a" + " a" * 62, 51: "a" + " a" * 63, 52: "a" + " a" * 126}
    texts = {doc_id: generate_text(doc_id % 30, doc_id % 30) for doc_id in range(1, 50)}
    texts |= boundary_texts | EDGE_CASE_TEXTS | {60: generate_text(0, 9000)}
    packed_df = pack_pieces(
        tokenize_into_pieces(make_dirty_documents_df(spark, texts), 64), 64
    )
    pieces = packed_df.toPandas().sort_values(["doc_id", "piece"])
    assert set(pieces.doc_id) == set(texts)
    for doc_id, group in pieces.groupby("doc_id"):
        assert b"".join(group.ids) == encode_token_ids(token_ids(texts[doc_id]))
        assert (group.length[1:] == 64).all() and list(group.start) == list(
            group.length.cumsum() - group.length
        )
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all(
        list(group.offset) == list(group.length.cumsum() - group.length)
        for _, group in sequences
    )
    assert (
        sequences.length.sum().max() == 64
        and len(sequences) <= pieces.length.sum() // 64 + 2
    )
    expected = [
        (sequence_id, list(group.doc_id), list(group.offset), b"".join(group.ids))
        for sequence_id, group in sequences
    ]
    assert_rows_equal(assemble_sequences(packed_df), expected)


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark, frame):
    assert_rows_equal(
        pack_pieces(tokenize_into_pieces(make_dirty_documents_df(spark, {}))), []
    )
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(frame("doc_id long, piece int, length long", (1, 0, 5)), 4)
