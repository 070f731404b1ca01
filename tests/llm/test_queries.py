"""Test the queries and the pipeline on the sample tables against brute-force reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.plans.lineage import stored
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_token_ids,
    make_dirty_documents_df,
    generate_text,
    token_ids,
)
from tests.support import assert_rows_equal, rows, query_pandas, query_rows


@pytest.fixture(scope="module")
def texts(dirty_dir) -> corpora.TextsById:
    return dict(sorted(query_rows(dirty_dir, "SELECT doc_id, text FROM documents")))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_checksums_match_for_documents_and_tightly_packed_chunks(
    spark, dirty_dir, texts, checked_writes
):
    ids = {doc_id: token_ids(text) for doc_id, text in texts.items()}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), zlib.crc32(encode_token_ids(doc_tokens)))
        for (doc_id, doc_tokens), start in zip(ids.items(), starts)
    ]
    assert_rows_equal(queries.token_file_index(spark, dirty_dir), expected)
    chunks = queries.sequence_layout(spark, dirty_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert all(
        chunk.ids_crc32
        == zlib.crc32(
            encode_token_ids(ids[chunk.doc_id][chunk.start :][: chunk.length])
        )
        for chunk in chunks
    )
    assert (
        sum(chunk.length for chunk in chunks) == total_tokens
        and len({chunk.sequence_id for chunk in chunks}) <= total_tokens // 2048 + 2
    )


def test_repeated_substrings(spark, dirty_dir, texts, checked_writes):
    reference = corpora.find_repeated_byte_spans(texts, 50)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in reference
    ]
    assert_rows_equal(queries.repeated_substrings(spark, dirty_dir), expected)


def test_benchmark_overlap(spark, dirty_dir, texts, checked_writes):
    hits = {
        row[0]: row[2:]
        for row in corpora.find_contamination(
            texts, query_rows(dirty_dir, "FROM benchmark"), 10
        )
    }
    overlaps = [(doc_id, *hits.get(doc_id, (0, []))) for doc_id in texts]
    expected = [
        (
            doc_id,
            len(corpora.split_normalized_words(texts[doc_id])),
            n_hit,
            len(items),
            sha256(",".join(items).encode()),
            n_hit > 0,
        )
        for doc_id, n_hit, items in overlaps
    ]
    assert hits
    assert_rows_equal(queries.benchmark_overlap(spark, dirty_dir), expected)


def test_near_duplicate_groups(spark, dirty_dir, texts, checked_writes):
    groups = dict(corpora.near_duplicates(texts, 3, 90))
    expected = [
        (doc_id, len(corpora.get_shingles(text, 3)), groups.get(doc_id, doc_id))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, dirty_dir), expected)


def test_shard_sizes_and_checksums(spark, dirty_dir, texts, checked_writes):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(doc_bytes) + 1, zlib.crc32(doc_bytes), "rows", None)
        for doc_id, doc_bytes in encoded_texts.items()
    ]
    assert_rows_equal(
        queries.shard_assignments(spark, dirty_dir).drop("shard", "slot"), expected
    )


def test_language_predictions_are_accurate_on_holdout_set(
    spark, dirty_dir, checked_writes
):
    labelled = query_pandas(
        dirty_dir,
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL",
    )
    predictions = (
        queries.language_predictions(spark, dirty_dir).toPandas().merge(labelled)
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97 and predictions.score.between(0, 1).all()


def test_each_pipeline_stage_removes_only_targeted_documents(spark, tables, out):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(12)}
    passage = generate_text(50, 60)
    question = generate_text(51, 12)
    texts = {
        doc_id: f"{text}\nAll rights reserved {2000 + doc_id}"
        for doc_id, text in clean_texts.items()
    }
    texts |= {20: "too short", 21: None, 30: texts[0]}
    texts |= {
        31: f"{passage}\n{generate_text(31, 70)}",
        32: f"{generate_text(32, 9000)}\n{passage}",
    }
    texts |= {
        40: clean_texts[1] + " one more",
        50: f"{generate_text(52, 80)} {question.title().replace('É', 'é')}?",
    }
    documents = [
        {"doc_id": doc_id, "text": text, "source": "s"}
        for doc_id, text in texts.items()
    ]
    data_dir = tables(documents=documents, benchmark=[{"item_id": 1, "text": question}])
    chunks = (
        corpus_pipeline.run(spark, data_dir, out.folder("stages"))
        .toPandas()
        .sort_values("piece")
    )

    remaining_ids = set(texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {30}, {40}, {50}]
    ):
        remaining_ids, stage_df = remaining_ids - removed_ids, spark.read.parquet(
            out.folder(f"stages/{name}")
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert_rows_equal(
            stage_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
    expected = clean_texts | {31: texts[31], 32: generate_text(32, 9000)}
    assert dict(chunks.groupby("doc_id").ids.sum()) == {
        doc_id: encode_token_ids(token_ids(text)) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", 0),
        ("line_dedup", 2),
        ("jaccard_join", 6),
        ("decontamination", 6),
        ("packing", 6),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, dirty_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stored(
            stage(spark, make_dirty_documents_df(spark, EDGE_CASE_TEXTS), dirty_dir)
        ).count()
        == kept
    )
    assert rows(stage(spark, make_dirty_documents_df(spark, {}), dirty_dir)) == []
