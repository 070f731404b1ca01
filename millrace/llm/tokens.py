"""Text tokenization. In tables, token ids are stored as binary values of little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from millrace.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
    utf8_bytes,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_BYTES = 12 << 20
WORDS_PER_STRING = 256
STRINGS_PER_CALL = 64


class TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of documents, with the offsets of the document boundaries."""

    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def resolve_tokenizer_path(path: str | None) -> str:
    """Return `path`, falling back to the default vocabulary file in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, eos_id: int
) -> Iterator[TokenBatch]:
    """Encode a task's documents without adding special tokens, then append `eos_id` to each."""
    encoder = _load_encoder(tokenizer_path)
    for batch in slice_text_batches(batches, 1 << 22):
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        yield TokenBatch(
            batch["doc_id"].to_numpy(), ids_with_eos, offsets + np.arange(len(offsets))
        )


class CachingEncoder:
    """Tokenizer wrapper with a per-word cache. Produces identical ids but only tokenizes cache misses.

    A byte-level tokenizer never merges whitespace with the preceding visible character, or a comma or period with the
    preceding letter, so texts can be safely split and concatenated there. Other tokenizer types bypass the cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_byte_lengths(tokenizer) if _is_byte_level(tokenizer) else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if self._token_bytes is None:
            return self._ask(texts)
        data, text_offsets = utf8_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary).take(words.indices)
        lengths = np.diff(self._offsets).take(cache_indices)
        ids = self._ids.take(concat_ranges(self._offsets.take(cache_indices), lengths))
        return ids, lengths_to_offsets(lengths)[word_offsets.searchsorted(text_offsets)]

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache new words and return each word's cache index. New words are concatenated to speed up encoding."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        is_new = cache_indices[:-1] < 0
        new_words = words.filter(is_new)
        cache_indices[:-1][is_new] = np.arange(len(new_words)) + len(self._words)

        data, word_offsets = utf8_bytes(new_words)
        is_string_end = ~_safe_split_mask(data)[word_offsets]
        is_string_end[::WORDS_PER_STRING] = is_string_end[-1] = True
        ids, _ = self._ask(
            binary_array(data, word_offsets[is_string_end]).cast(pa.string())
        )
        end_offsets = lengths_to_offsets(self._token_bytes.take(ids)).searchsorted(
            word_offsets[1:]
        ) + len(self._ids)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, end_offsets
        )
        return cache_indices

    def _ask(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            strings[i : i + STRINGS_PER_CALL].to_pylist()
            for i in range(0, len(strings), STRINGS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [
            np.array(encoding.ids, ID_TYPE)
            for encoding in chain.from_iterable(encoded_batches)
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *ids]), lengths_to_offsets(
            [len(part) for part in ids]
        )


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_file(path))


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never span a `_safe_split_mask` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            _safe_split_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token id's decoded length in bytes. All tokens except added ones use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries. Visible characters are U+0021 to U+007E and U+00C0 to U+07FF."""
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-1] = is_visible & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    can_split[1:-1] |= is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    return can_split
