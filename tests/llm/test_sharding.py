from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_documents_df
from tests.support import assert_rows_equal, rows

SKEWED_SOURCES = dict(
    enumerate(["hot"] * 500 + ["b"] * 210 + [None] * 70 + ["c"] * 21 + ["lone"])
)


def test_shards_and_shard_halves_preserve_source_distribution(spark, many_tasks):
    assignments = assign_shards(
        make_dirty_documents_df(
            spark, dict.fromkeys(SKEWED_SOURCES, "same"), SKEWED_SOURCES
        ),
        7,
    ).toPandas()
    assignments["source"] = assignments.doc_id.map(SKEWED_SOURCES).fillna("none")
    assert sorted(assignments.doc_id) == list(SKEWED_SOURCES) and set(
        assignments.shard.value_counts()
    ) == {114, 115}
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )
    for _, group in [
        *assignments.groupby("shard"),
        *assignments.groupby(["shard", assignments.slot < 57]),
    ]:
        expected_counts = assignments.source.value_counts(normalize=True) * len(group)
        assert (
            group.source.value_counts().sub(expected_counts, fill_value=0).abs().max()
            < 2
        )
    hot_rows = assignments[assignments.source == "hot"]
    assert abs(hot_rows.doc_id.corr(hot_rows.shard)) < 0.2


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs = make_dirty_documents_df(
        spark, dict.fromkeys(SKEWED_SOURCES, "same"), SKEWED_SOURCES
    )
    assignments = rows(assign_shards(docs, 4))
    assert (
        rows(assign_shards(docs.repartition(5), 4))
        == assignments
        != rows(assign_shards(docs, 4, seed=1))
    )


def test_shard_files_contain_full_rows_in_slot_order(spark, out, many_tasks):
    texts = {
        doc_id: "long " * 50_000 * (doc_id == 3) + str(doc_id) for doc_id in range(30)
    } | EDGE_CASE_TEXTS
    write_shards(make_dirty_documents_df(spark, texts), out.folder("s"), 3)
    files_by_shard = [
        sorted(shard_dir.glob("part-*"))
        for shard_dir in Path(out.folder("s")).glob("shard=*")
    ]
    shards = [
        pd.concat(pq.read_table(file).to_pandas() for file in shard_files)
        for shard_files in files_by_shard
    ]
    assert [list(shard.slot) for shard in shards] == [list(range(12))] * 3
    assert {
        row.doc_id: row.text for shard in shards for row in shard.itertuples()
    } == texts


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    assert_rows_equal(
        assign_shards(make_dirty_documents_df(spark, {1: "a", 2: None}), 16).drop(
            "doc_id"
        ),
        [(0, 0), (8, 0)],
    )
    assert_rows_equal(assign_shards(make_dirty_documents_df(spark, {}), 16), [])
