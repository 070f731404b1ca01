import os
import random
from contextlib import closing

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from millrace.llm.external_memory import BlockStore, PriorityQueue, Tape, external_sort
from millrace.llm.induced_sorting import find_first_occurrences, build_suffix_array

TINY, AMPLE = 1 << 10, 1 << 24


def make_fibonacci_word(length: int) -> bytes:
    previous, word = b"a", b"ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def make_adversarial_texts() -> list[bytes]:
    rng = random.Random(1)
    fixed_texts = [
        b"",
        b"a",
        b"ba",
        b"mississippi",
        b"a" * 70,
        b"ab" * 60,
        make_fibonacci_word(400),
    ]
    fixed_texts += [b"\x00\xff" * 9 + b"\xff" * 9]
    monotonic_runs = [
        bytes(range(256)),
        bytes(reversed(range(256))),
        b"aaaabbbbccccbbbbaaaa" * 8,
    ]
    random_texts = [
        bytes(rng.choices(alphabet, k=rng.randint(2, 200)))
        for alphabet in (b"ab", b"aaab", b"abcdefgh") * 6
    ]
    return (
        fixed_texts
        + monotonic_runs
        + random_texts
        + [text * 3 for text in random_texts[:6]]
    )


@pytest.fixture(params=[TINY, 1 << 17, AMPLE])
def blocks(request, tmp_path):
    with closing(BlockStore(LocalFileSystem(), str(tmp_path), request.param)) as store:
        yield store
    assert not list(tmp_path.iterdir())


def make_tape(store: BlockStore, text: bytes) -> Tape:
    return Tape(store, [np.frombuffer(text, np.uint8)])


@pytest.mark.parametrize("depth", [1, 5, 300])
def test_suffix_array_and_lcp_match_naive_sort(blocks, depth):
    for text in make_adversarial_texts():
        suffix_array = sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        lcp_array = [0] + [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ]
        actual = [
            row
            for block in build_suffix_array(make_tape(blocks, text), depth)
            for row in block.tolist()
        ]
        assert actual == [
            [start, min(lcp, depth)] for start, lcp in zip(suffix_array, lcp_array)
        ], text


def test_finds_first_occurrence_of_each_window(blocks):
    for text in make_adversarial_texts():
        actual = [
            position
            for block in find_first_occurrences(make_tape(blocks, text), 6)
            for position in block.tolist()
        ]
        assert actual == [
            text.find(text[i : i + 6]) if i + 6 <= len(text) else i
            for i in range(len(text))
        ], text


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory(tmp_path):
    text = bytes(random.Random(2).choices(b"abc ", k=3000)) * 3
    with closing(BlockStore(LocalFileSystem(), str(tmp_path), TINY)) as store:
        actual = np.concatenate(list(build_suffix_array(make_tape(store, text), 8)))[
            ::-1, 0
        ]
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert store.spilled_bytes > 100 * TINY


def test_priority_queue_is_stable_with_interleaved_push_and_pop(blocks):
    rng = np.random.default_rng(3)
    queue = PriorityQueue(blocks, lambda records: records[:, 0])
    expected = []
    for step in range(300):
        batch = np.column_stack([rng.integers(0, 12, 9), np.arange(9) + 9 * step])
        queue.push(batch)
        expected = sorted(expected + batch.tolist())
        popped = queue.pop(min(len(queue.front()), 5)).tolist()
        assert popped and popped == expected[: len(popped)]
        del expected[: len(popped)]


def test_external_sort_is_stable(blocks):
    records = np.column_stack(
        [np.random.default_rng(4).integers(0, 5, 5000), np.arange(5000)]
    )
    sorted_blocks = external_sort(
        blocks, np.array_split(records, 700), lambda block: block[:, 0]
    )
    assert np.concatenate(list(sorted_blocks)).tolist() == sorted(records.tolist())
