import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import (
    count_shingles,
    drop_near_duplicates,
    find_near_duplicates,
)
from millrace.llm.parity_sketches import Similarity
from millrace.plans.lineage import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents_df,
    near_duplicates,
    generate_text,
    get_shingles,
)
from tests.support import assert_rows_equal


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.randrange(3)}"]
    return " ".join(words)


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with near-threshold clusters, a chain with dissimilar endpoints, very short texts and a very long pair."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(size, size), rng.randrange(4), rng)
        for size in (8, 20, 45, 90, 130, 400)
        for _ in range(8)
    ]
    texts += [
        apply_random_edits(generate_text(0, 70), rng.randint(1, 3), rng)
        for _ in range(70)
    ]
    texts += [
        " ".join(generate_text(1, 140).split()[start : start + 60])
        for start in range(0, 80, 2)
    ]
    texts += ["a", "A", "a b", "a  B\n", "É", "é", "a a a a a a a", "a a a a a"]
    texts += [texts[0], generate_text(2, 30_000), generate_text(2, 28_000)]
    rng.shuffle(texts)
    return dict(enumerate(texts)) | EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "size, percent, chunk_bytes", [(3, 90, 1 << 20), (5, 80, 4000)]
)
def test_clusters_match_all_pairs_comparison(
    spark, many_tasks, size, percent, chunk_bytes
):
    texts = make_near_duplicate_corpus()
    similarity = Similarity(size, percent)
    docs_df = make_dirty_documents_df(spark, texts)
    assert_rows_equal(
        find_near_duplicates(docs_df, similarity, chunk_bytes),
        near_duplicates(texts, size, percent),
    )
    assert_rows_equal(
        count_shingles(docs_df, similarity),
        [(doc_id, len(get_shingles(text, size))) for doc_id, text in texts.items()],
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_similar_texts_share_blocking_key_after_pruning(percent):
    rng = random.Random(percent)
    texts = [
        " ".join(f"w{i}" for i in range(size) if rng.random() < 0.97)
        for size in [*range(1, 130), 1, 2, 2, 60]
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    keys = pd.DataFrame(Similarity(1, percent).block_keys(batch))
    keys = (
        keys[keys.groupby(["doc_id", "band"]).key.rank() > keys.spare]
        .groupby("doc_id")
        .key.agg(set)
    )
    shingles = [set(text.split()) for text in texts]
    for a, b in combinations(keys.index, 2):
        assert keys[a] & keys[b] or 100 * len(
            shingles[a] & shingles[b]
        ) < percent * len(shingles[a] | shingles[b])


def test_folded_sketches_have_no_false_negatives_at_threshold():
    texts = [
        " ".join(f"{pair_id}.{i}" for i in range(size))
        for pair_id in range(300)
        for size in (100, 80 - pair_id % 2)
    ]
    edges = Similarity(1, 80).links(pa.array(texts), np.arange(600))
    assert list(edges) == [(row, row + 1) for row in range(0, 600, 4)]


def test_near_duplicate_cluster_emits_only_spanning_tree_edges():
    rng = random.Random(3)
    texts = pa.array(
        [apply_random_edits(generate_text(0, 400), 1, rng) for _ in range(200)]
    )
    assert len(list(Similarity().links(texts, np.arange(200)))) == 199


def test_connected_components_of_shuffled_path_and_star_graphs(frame):
    path = random.Random(4).sample(range(40), 40)
    edges_df = frame(
        "a long, b long",
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 150)],
        (7000, 7000),
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 150), 199]
    ]
    assert_rows_equal(connected_components(edges_df, stored), expected)


def test_deduplication_keeps_min_id_per_cluster_and_preserves_schema(spark):
    docs_df = make_dirty_documents_df(
        spark,
        {
            5: generate_text(1, 100),
            3: generate_text(1, 99),
            4: generate_text(2, 100),
            6: None,
            7: None,
        },
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id"), [(3,), (4,), (6,), (7,)])


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(find_near_duplicates(make_dirty_documents_df(spark, {})), [])
