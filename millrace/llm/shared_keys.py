"""Filter out keys that occur only once in the corpus (the majority) before their occurrences are expanded into rows.

Fingerprints outnumber documents by hundreds to one, so they are shuffled in packed arrays at a few bytes each, and
only duplicates reach downstream joins and aggregations. To keep the arrays long, a task packs for at most `FAN_OUT`
destinations at a time; a corpus with more buckets than that is partitioned in multiple passes, as in a radix sort.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import (
    binary_array,
    batch_by_weight,
    repeats,
    find_run_starts,
    splitmix64,
    slice_text_batches,
    utf8_bytes,
)

Occurrences = dict[str, np.ndarray]

BUCKET_KEYS = 1 << 19
BUNDLE_KEYS = 1 << 19
FAN_OUT = 4096

# A key that repeats within a batch is a known duplicate. One occurrence (WITNESS) goes to the key's bucket to match
# occurrences from other batches. The rest (SURPLUS) are distributed by doc_id so that a hot key cannot skew a bucket.
SINGLE, WITNESS, SURPLUS = range(3)


def find_repeated_keys(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    payload_cols: list[str],
    expected_keys: int,
) -> DataFrame:
    """Apply `extract` to slices of `texts` and return the occurrences whose key appears at least twice.

    `extract` returns the 64-bit arrays `key` and `doc_id`, plus a 32-bit array for each of `payload_cols`.
    `expected_keys` is only used to choose the number of buckets.
    """
    buckets = (
        expected_keys // BUCKET_KEYS
        + texts.sparkSession.sparkContext.defaultParallelism
    )
    dtypes = {
        "key": np.int64,
        "doc_id": np.int64,
        **dict.fromkeys(payload_cols, np.int32),
        "role": np.int8,
    }
    packed_schema = ", ".join(
        ["destination long", *(f"{name} binary" for name in dtypes)]
    )

    def unpack(batch: pa.RecordBatch) -> Occurrences:
        return {
            name: utf8_bytes(batch[name])[0].view(dtype)
            for name, dtype in dtypes.items()
        }

    def pack(batches, span: int) -> Iterator[pa.RecordBatch]:
        for occurrences in _batch_occurrences(
            map(extract, slice_text_batches(batches, 1 << 18))
        ):
            is_repeated, surplus = repeats(occurrences["key"])
            occurrences["role"] = np.where(is_repeated, WITNESS, SINGLE)
            occurrences["role"][surplus] = SURPLUS
            yield _pack_by_destination(
                {
                    name: occurrences[name].astype(dtype)
                    for name, dtype in dtypes.items()
                },
                buckets,
                span,
            )

    def repack(batches, span: int) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_destination(occurrences, buckets, span)
            for occurrences in _batch_occurrences(map(unpack, batches))
        )

    def filter_repeated(bucket: pa.Table) -> pa.Table:
        occurrences = unpack(*bucket.combine_chunks().to_batches())
        is_repeated = (occurrences.pop("role") != SINGLE) | repeats(occurrences["key"])[
            0
        ]
        return pa.table(
            {name: column[is_repeated] for name, column in occurrences.items()}
        )

    spans = [1]
    while spans[0] * FAN_OUT < buckets:
        spans.insert(0, spans[0] * FAN_OUT)
    # Sort for determinism: a retried task must build the same batches and assign each occurrence the same role.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    packed = sorted_texts.mapInArrow(partial(pack, span=spans[0]), packed_schema)
    for span in spans[1:]:
        rebalanced = packed.hint("rebalance", "destination").sortWithinPartitions(
            "destination"
        )
        packed = rebalanced.mapInArrow(partial(repack, span=span), packed_schema)
    output_schema = ", ".join(
        ["key long, doc_id long", *(f"{name} int" for name in payload_cols)]
    )
    return packed.groupBy("destination").applyInArrow(filter_repeated, output_schema)


def _batch_occurrences(chunks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    for batch in batch_by_weight(chunks, lambda chunk: len(chunk["key"]), BUNDLE_KEYS):
        yield {
            name: np.concatenate([chunk[name] for chunk in batch]) for name in batch[0]
        }


def _pack_by_destination(
    occurrences: Occurrences, buckets: int, span: int
) -> pa.RecordBatch:
    """Pack occurrences into one row per destination, where a destination covers `span` consecutive buckets."""
    partition_keys = np.where(
        occurrences["role"] == SURPLUS, occurrences["doc_id"], occurrences["key"]
    )
    destinations = (
        splitmix64(partition_keys) % np.uint64(buckets) // np.uint64(span)
    ).astype(np.min_scalar_type(buckets))
    order = destinations.argsort(kind="stable")
    run_starts = find_run_starts(destinations[order])
    arrays = {
        name: binary_array(column[order], np.append(run_starts, len(order)))
        for name, column in occurrences.items()
    }
    return pa.record_batch(
        {"destination": destinations[order[run_starts]].astype(np.int64), **arrays}
    )
