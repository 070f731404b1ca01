import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm import tokens
from millrace.llm.addressable_codes import AddressableCode, find_optimal_widths, encode
from millrace.llm.token_files import read_token_files, read_tokens_at, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_token_ids,
    make_dirty_documents_df,
    generate_text,
    token_ids,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 25_000)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    rng = random.Random(1)
    encoder = tokens.CachingEncoder(tokenizer)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u2028\u3000é語🙂'.,7",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(800)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [0] * 600,
        [2**32 - 1, 0, 5],
        np.random.default_rng(2).zipf(1.3, 3000) % 2**32,
    ],
)
def test_addressable_code_round_trips_values_and_ranges(values):
    values = np.array(values, np.uint32)
    data = b"head" + encode(values)
    code = AddressableCode(lambda size, offset: data[offset : offset + size], 4)
    assert (
        [code[index] for index in range(len(values))]
        == values.tolist()
        == code.read(0, len(values)).tolist()
    )
    start, stop = len(values) // 3, len(values) // 2
    assert code.read(start, stop).tolist() == values[start:stop].tolist()


def test_random_access_reads_few_bytes_and_small_values_compress():
    values = (np.random.default_rng(3).zipf(1.4, 200_000) % 50_000).astype(np.uint32)
    data, read_sizes = encode(values), []
    code = AddressableCode(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )
    read_sizes.clear()
    assert code[int(values.argmax())] == values.max()
    assert (
        len(find_optimal_widths(values)) > 1
        and sum(read_sizes) < 80 * len(find_optimal_widths(values))
        and len(data) < len(values)
    )


def test_token_files_round_trip_in_order_and_support_random_access(
    spark, frame, out, many_tasks
):
    texts = (
        {doc_id: generate_text(doc_id, doc_id) for doc_id in range(1, 40)}
        | EDGE_CASE_TEXTS
        | {20: generate_text(0, 70_000)}
    )
    manifest = write_token_files(
        make_dirty_documents_df(spark, texts), out.folder("t"), file_tokens=100
    )
    (Path(out.folder("t")) / "tokens" / "left-by-a-lost-task.dac").write_bytes(b"half")
    ids = {doc_id: token_ids(texts[doc_id]) for doc_id in sorted(texts)}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), encode_token_ids(doc_tokens))
        for (doc_id, doc_tokens), start in zip(ids.items(), starts)
    ]
    assert manifest.count() > 1
    assert_rows_equal(read_token_files(spark, out.folder("t")), expected)

    stream = [token for doc_tokens in ids.values() for token in doc_tokens]
    valid_positions = [*range(0, len(stream), 997), len(stream) - 1, 0]
    positions_df = frame(
        "position bigint",
        *[(position,) for position in [*valid_positions, None, -1, len(stream)]],
    )
    assert_rows_equal(
        read_tokens_at(positions_df, out.folder("t")),
        [(position, stream[position]) for position in valid_positions],
    )


def test_empty_corpus_produces_empty_token_stream(spark, out):
    write_token_files(make_dirty_documents_df(spark, {}), out.folder("t"))
    assert_rows_equal(read_token_files(spark, out.folder("t")), [])
