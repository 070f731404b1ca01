"""Exact substring deduplication using per-shard suffix arrays built in external memory.

Sharding by document would miss cross-shard duplicates, so the corpus is sharded by content. Every window of
`min_bytes` has an *anchor* (minimizer), the minimum hash of its half-length substrings; equal windows share an anchor.

1. Windows whose anchor appears in only one document cannot be duplicates and are filtered out.
2. Each remaining anchor is assigned to an *anchor group* (the `home` column) based on its first occurrence. Adjacent
   windows in the same group are merged into one passage, so a long duplicate is shuffled once and co-located with all
   its other occurrences.
3. Anchor groups are partitioned into shards. Within a shard, longer anchors trim false-positive candidates, and the
   suffix array gives each window's first occurrence.

To limit skew, identical texts and then identical passages are deduplicated first. Windows whose anchor is too frequent
for one shard are partitioned by their own content instead, which is also exact.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.batches import (
    GOLDEN_GAMMA,
    batch_by_weight,
    lengths_to_offsets,
    concat_ranges,
    repeats,
    splitmix64,
    utf8_bytes,
)
from millrace.llm.documents import (
    rewrite_texts,
    compute_text_digests,
    select_texts,
    with_min_doc_id,
)
from millrace.llm.external_memory import BlockStore, BlockReader, Tape
from millrace.llm.induced_sorting import find_first_occurrences
from millrace.llm.shared_keys import find_repeated_keys
from millrace.llm.spans import complement_spans, merge_spans
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import Store, unique_scratch_path, scratch_tables, stored
from millrace.plans.shaping import before_expansion, task_count
from millrace.sources.storage import StorageConfig

ANCHOR_GROUP_BYTES = 2048
PASSAGE_WINDOWS = 4096
PASSAGE_BATCH_SIZE = 2048
# This byte never occurs in UTF-8, so a window within a passage cannot match one that spans two passages.
SEPARATOR = b"\xff"


def find_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 20,
    memory_bytes: int = 1 << 26,
    frequent_anchor: int = 4096,
) -> DataFrame:
    """Find all bytes covered by a `min_bytes`-byte UTF-8 window that also occurs in a document with a lower id.

    Returns `doc_id`, `n_bytes`, the maximal duplicate `spans`, and the remaining bytes as `kept`. Substrings are matched
    against the original input and never span documents. Repeats within one document are kept, as are texts shorter than
    `min_bytes`, including null and empty ones. See `documents` for how ids, extra columns and empty tables are handled.

    The other parameters only affect performance. Shards average `shard_bytes` in size. Sorting a shard of any size keeps
    `memory_bytes` of its data in memory and spills the rest to shared storage. Anchors that occur more than
    `frequent_anchor` times are not assigned to an anchor group.
    """
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        digests = store(compute_text_digests(texts)).where(
            F.col("n_bytes") >= min_bytes
        )
        duplicate_docs = with_min_doc_id(digests, "digest").where("doc_id > first_id")
        duplicate_docs = store(
            duplicate_docs.selectExpr("doc_id", "0 AS start", "n_bytes AS stop")
        )
        expected_anchors = (
            4 * (digests.agg(F.sum("n_bytes")).first()[0] or 0) // min_bytes
        )
        deduped_texts = texts.join(duplicate_docs, "doc_id", "left_anti")
        extract = partial(_extract_anchors, length=min_bytes, gram=(min_bytes + 1) // 2)
        anchors = store(
            find_repeated_keys(
                deduped_texts, extract, ["start", "windows"], expected_anchors
            )
        )
        passages = store(
            _extract_passages(
                texts, _assign_anchor_groups(anchors, frequent_anchor), min_bytes, store
            )
        )
        sharded_spans = _find_repeats_by_suffix_array(
            passages.where("home IS NOT NULL"), min_bytes, shard_bytes, memory_bytes
        )
        frequent_spans = _find_repeats_by_window(
            passages.where("home IS NULL"), min_bytes, store
        )
        spans = stored(
            merge_spans(
                duplicate_docs.union(store(sharded_spans)).union(frequent_spans)
            )
        )

    data = F.col("text").cast("binary")
    duplicate_spans = F.coalesce("spans", F.array())
    parts = F.transform(
        complement_spans(duplicate_spans, F.length(data)),
        lambda gap: data.substr(gap.start + 1, gap.stop - gap.start),
    )
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        duplicate_spans.alias("spans"),
        F.array_join(parts.cast("array<string>"), "").cast("binary").alias("kept"),
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeated_bytes`. Partially removed characters are replaced with U+FFFD."""
    edits = (
        find_repeated_bytes(docs, min_bytes)
        .where("size(spans) > 0")
        .select("doc_id", "kept")
    )
    return rewrite_texts(
        docs,
        edits,
        lambda text: F.coalesce(F.make_valid_utf8(F.col("kept").cast("string")), text),
    )


def _extract_anchors(
    batch: pa.RecordBatch, length: int, gram: int
) -> dict[str, np.ndarray]:
    """Return runs of consecutive windows that share a `gram`-byte anchor, split every `PASSAGE_WINDOWS` windows."""
    data, offsets = utf8_bytes(batch["text"])
    window_counts = (np.diff(offsets) - length + 1).clip(0)
    hashes = splitmix64(np.arange(256)).take(
        np.append(data, np.zeros(length, np.uint8))
    )
    for step in _doubling_shifts(gram):
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * step)) + hashes[step:]
    for step in _doubling_shifts(length - gram + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])

    chunk_counts = -(-window_counts // PASSAGE_WINDOWS)
    is_boundary = np.append(True, hashes[1:] != hashes[:-1])
    is_boundary[
        offsets[:-1].repeat(chunk_counts)
        + concat_ranges(0, chunk_counts) * PASSAGE_WINDOWS
    ] = True
    is_boundary[offsets[:-1] + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    runs = {
        "key": hashes[boundaries[:-1]].view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "start": boundaries[:-1] - offsets[row_indices],
        "windows": np.diff(boundaries),
    }
    in_bounds = runs["start"] < window_counts[row_indices]
    return {name: column[in_bounds] for name, column in runs.items()}


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that aggregate per-position values over `width` positions by repeated doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _assign_anchor_groups(anchors: DataFrame, frequent_anchor: int) -> DataFrame:
    """Keep runs whose anchor occurs in multiple documents and add its group id, `home` (null for frequent anchors)."""
    group_id = F.expr(f"xxhash64(min(doc_id * 1e6 + start div {ANCHOR_GROUP_BYTES}))")
    groups = anchors.groupBy("key").agg(
        F.when(F.count("*") <= frequent_anchor, group_id).alias("home"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    return lookup_join(anchors, groups.where("shared"), ["key"], how="inner")


def _extract_passages(
    texts: DataFrame, runs: DataFrame, length: int, store: Store
) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    start = F.col("start")
    end = F.col("start") + F.col("windows")
    extends_previous = (F.lag(end).over(window_spec) == start) & (
        F.lag("home").over(window_spec) == F.col("home")
    )
    runs = runs.withColumn(
        "opens",
        F.when(extends_previous & (start % PASSAGE_WINDOWS != 0), None).otherwise(
            start
        ),
    )
    runs = runs.select(
        "doc_id", F.max("opens").over(window_spec).alias("start"), "home", "windows"
    )
    passages = runs.groupBy("doc_id", "start", "home").agg(
        (F.sum("windows") + length - 1).cast("int").alias("size")
    )
    per_document = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size", "home")).alias("passages")
    )
    joined = texts.join(store(per_document), "doc_id").selectExpr(
        "doc_id", "binary(text) AS data", "passages"
    )
    passages = joined.select("doc_id", "data", F.inline("passages"))
    return passages.selectExpr(
        "doc_id", "start", "size", "home", "substring(data, start + 1, size) AS content"
    )


def _find_repeats_by_window(
    passages: DataFrame, length: int, store: Store
) -> DataFrame:
    passages = store(with_min_doc_id(passages, "content"))
    first_occurrences = before_expansion(passages.where("doc_id = first_id"))
    windows = first_occurrences.withColumn(
        "shift", F.expr(f"explode(sequence(0, size - {length}))")
    ).selectExpr(
        "doc_id",
        "start + shift AS start",
        f"{length} AS size",
        f"substring(content, shift + 1, {length}) AS content",
    )
    candidates = passages.drop("home").unionByName(with_min_doc_id(windows, "content"))
    return candidates.where("doc_id > first_id").selectExpr(
        "doc_id", "start", "start + size AS stop"
    )


def _find_repeats_by_suffix_array(
    passages: DataFrame, length: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    spark = passages.sparkSession
    n_shards = (passages.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    storage = StorageConfig.of(spark)
    spill_folder = unique_scratch_path(spark, "spill")

    def search_shards(batches):
        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(index=False)
        )
        for _, shard in groupby(rows, attrgetter("shard")):
            with closing(
                BlockStore(*storage.locate(spill_folder), memory_bytes)
            ) as block_store:
                yield from _search_shard(shard, length, block_store)

    sharded = passages.withColumn("shard", F.pmod("home", F.lit(n_shards))).repartition(
        task_count(spark), "shard"
    )
    ordered = sharded.sortWithinPartitions("shard", "home", "doc_id", "start")
    return ordered.mapInArrow(search_shards, "doc_id long, start int, stop int")


def _search_shard(
    passages: Iterable[tuple], length: int, block_store: BlockStore
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. Equal windows share an anchor group, which must be sorted by `doc_id`."""
    text, index = Tape(block_store), Tape(block_store)
    for groups in batch_by_weight(
        (list(group) for _, group in groupby(passages, attrgetter("home"))),
        len,
        PASSAGE_BATCH_SIZE,
    ):
        pdf = pd.DataFrame(chain.from_iterable(groups))
        is_duplicate = pdf.doc_id > pdf.groupby("content", sort=False).doc_id.transform(
            "min"
        )
        yield _build_span_batch(
            pdf.doc_id[is_duplicate], pdf.start[is_duplicate], pdf["size"][is_duplicate]
        )
        if len(pdf := _trim_passages(pdf[~is_duplicate], length)):
            sizes = pdf["size"] + len(SEPARATOR)
            positions = (
                (text.length + sizes.cumsum() - sizes)
                .groupby([pdf.home, pdf.doc_id])
                .transform("min")
            )
            index.append(np.column_stack([pdf.doc_id, pdf.start, sizes, positions]))
            text.append(
                np.frombuffer(SEPARATOR.join(pdf.content) + SEPARATOR, np.uint8)
            )

    first_occurrences = BlockReader(find_first_occurrences(text, length))
    for block in index.forward():
        for chunk in np.array_split(block, -(-len(block) // 256)):
            doc_ids, starts, sizes, document_positions = chunk.T
            shifts = concat_ranges(0, sizes)
            is_repeated = first_occurrences.read(
                len(shifts)
            ) < document_positions.repeat(sizes)
            is_repeated &= shifts < (sizes - length).repeat(sizes)
            first, end = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            row_indices = lengths_to_offsets(sizes).searchsorted(first, "right") - 1
            yield _build_span_batch(
                doc_ids[row_indices],
                starts[row_indices] + shifts[first],
                end - first + length - 1,
            )


def _trim_passages(passages: pd.DataFrame, length: int) -> pd.DataFrame:
    """Trim passages to the range in which they share near-window-length anchors. Requires complete anchor groups."""
    runs = _extract_anchors(
        pa.record_batch({"doc_id": passages.index, "text": passages.content}),
        length,
        length - length // 8,
    )
    shared_runs = pd.DataFrame(runs)[repeats(runs["key"])[0]].groupby("doc_id")
    starts = shared_runs.start.min()
    last_runs = shared_runs.last()
    matched = passages.loc[starts.index]
    sizes = last_runs.start + last_runs.windows + length - 1 - starts
    contents = [
        content[start : start + size]
        for content, start, size in zip(matched.content, starts, sizes)
    ]
    return matched.assign(start=matched.start + starts, size=sizes, content=contents)


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + sizes).astype(np.int32),
    }
    return pa.record_batch({"doc_id": doc_ids, **bounds})
