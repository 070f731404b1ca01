"""Store a corpus as a single stream of token ids, in files that support random access to any token.

Each file contains magic bytes, the document count, document ids, document offsets, and the tokens as directly
addressable codes. A `manifest` table alongside the files defines their order. Each task attempt writes to unique file
names and only the committed attempt is recorded in the manifest, so files orphaned by a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.addressable_codes import (
    COUNT_TYPE,
    AddressableCode,
    ReadAt,
    encode,
    read_counts,
)
from millrace.llm.batches import (
    binary_array,
    batch_by_weight,
    lengths_to_offsets,
    find_run_starts,
)
from millrace.llm.documents import select_texts
from millrace.llm.tokens import TokenBatch, tokenize, resolve_tokenizer_path
from millrace.operators.ordered import with_running_aggregate
from millrace.plans.lineage import scratch_tables, stored
from millrace.plans.shaping import before_expansion
from millrace.sources.storage import StorageConfig

MAGIC = b"TOKDAC01"
MANIFEST_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
TOKENS_PER_READ = 1 << 18
POSITIONS_PER_BUCKET = 1 << 22


class TokenFile:
    """Reader for an open token file. Indices in `tokens[i]` and `tokens.read(start, stop)` are relative to the file."""

    def __init__(self, read_at: ReadAt):
        if read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file")
        self._read_at = read_at
        self._count = int(read_counts(read_at, len(MAGIC), 1)[0])
        self.tokens = AddressableCode(
            read_at, len(MAGIC) + COUNT_TYPE.itemsize * (2 * self._count + 2)
        )

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the file's document ids and the token offsets of the document boundaries."""
        index = read_counts(
            self._read_at, len(MAGIC) + COUNT_TYPE.itemsize, 2 * self._count + 1
        )
        return index[: self._count], index[self._count :]


@contextmanager
def open_token_file(storage: StorageConfig, address: str) -> Iterator[TokenFile]:
    """Open a token file for ranged reads."""
    filesystem, path = storage.locate(address)
    with filesystem.open_input_file(path) as file:
        yield TokenFile(file.read_at)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    file_tokens: int = 1 << 22,
) -> DataFrame:
    """Write all documents' token ids, in ascending `doc_id` order, to files of about `file_tokens` in a new folder.

    `eos_id` is appended to every document, so a null or empty text produces only that token. Documents are never split
    across files, regardless of length. See `documents` for how ids, extra columns and empty tables are handled. Returns
    the manifest: `file`, `first_doc_id`, `n_documents`, `n_tokens` and `start`, the number of tokens in earlier files.
    """
    tokenizer_path, storage = resolve_tokenizer_path(tokenizer_path), StorageConfig.of(
        docs.sparkSession
    )

    def write_files(batches):
        for parts in batch_by_weight(
            tokenize(batches, tokenizer_path, eos_id),
            lambda part: len(part.ids),
            file_tokens,
        ):
            yield pa.RecordBatch.from_pylist([_write_file(storage, folder, parts)])

    ordered = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with scratch_tables(docs.sparkSession) as store:
        files = store(ordered.mapInArrow(write_files, MANIFEST_SCHEMA))
        manifest = with_running_aggregate(files, [], ["first_doc_id"], start="n_tokens")
        return stored(
            manifest.withColumn("start", F.expr("start - n_tokens")),
            f"{folder}/manifest",
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (offset in the token stream), `n_tokens` and `ids`."""
    storage = StorageConfig.of(spark)

    def read_files(batches):
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_token_file(storage, f"{folder}/{entry['file']}") as file:
                yield from _read_document_batches(file, entry["start"])

    manifest = before_expansion(spark.read.parquet(f"{folder}/manifest"))
    return manifest.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Read the `token` at each stream `position` by random access. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    storage = StorageConfig.of(spark)

    def fetch_tokens(frames):
        for name, lookups in (
            group for frame in frames for group in frame.groupby("file")
        ):
            with open_token_file(storage, f"{folder}/{name}") as file:
                offsets = (lookups["position"] - lookups["start"]).tolist()
                yield lookups[["position"]].assign(
                    token=[file.tokens[offset] for offset in offsets]
                )

    buckets = f"sequence(start div {POSITIONS_PER_BUCKET}, (start + n_tokens - 1) div {POSITIONS_PER_BUCKET})"
    files = spark.read.parquet(f"{folder}/manifest").withColumn(
        "zone", F.explode(F.expr(buckets))
    )
    requests = positions.selectExpr(
        "bigint(position) AS position", f"position div {POSITIONS_PER_BUCKET} AS zone"
    )
    matched = requests.join(files, "zone").where(
        "position >= start AND position < start + n_tokens"
    )
    return matched.sortWithinPartitions("position").mapInPandas(
        fetch_tokens, "position long, token long"
    )


def _write_file(storage: StorageConfig, folder: str, parts: list[TokenBatch]) -> dict:
    doc_ids = np.concatenate([part.doc_ids for part in parts])
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.offsets) for part in parts])
    )
    name = f"tokens/{doc_ids[0]:019d}-{uuid.uuid4().hex}.dac"
    filesystem, root = storage.locate(folder)
    filesystem.create_dir(f"{root}/tokens")
    with filesystem.open_output_stream(f"{root}/{name}") as file:
        file.write(
            MAGIC
            + np.concatenate([[len(doc_ids)], doc_ids, offsets])
            .astype(COUNT_TYPE)
            .tobytes()
        )
        file.write(encode(np.concatenate([part.ids for part in parts])))
    return {
        "file": name,
        "first_doc_id": doc_ids[0],
        "n_documents": len(doc_ids),
        "n_tokens": offsets[-1],
    }


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, all_offsets = file.documents()
    for first, end in pairwise(
        [*find_run_starts(all_offsets[1:] // TOKENS_PER_READ), len(doc_ids)]
    ):
        offsets = all_offsets[first : end + 1]
        ids = file.tokens.read(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:end],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets - offsets[0]),
            }
        )
