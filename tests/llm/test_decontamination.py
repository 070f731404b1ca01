import random

import pytest

from millrace.llm import decontamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_contamination,
    make_dirty_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.BROADCAST_FINGERPRINTS])
def test_contamination_matches_brute_force_ngram_search(
    spark, frame, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(1)
    items = [(size, generate_text(size, size)) for size in [*range(1, 13), 30, 45]]
    items += [
        (100, "la " * 12),
        (101, " ".join(rng.choices("xy", k=25))),
        (30, items[-1][1]),
        (None, generate_text(99, 10)),
    ]
    items += [(102, None), (103, "?!"), (104, "École ΟΔΟΣ İz")]
    texts = {
        200: "LA, " * 40,
        201: "école οδος İz",
        202: "ÉCOLE ΟΔΟΣ.İZ",
        203: generate_text(500, 60_000) + " " + items[12][1],
    }
    texts |= {
        204: " ".join(rng.choices("xy", k=400)),
        205: generate_text(99, 10),
    } | EDGE_CASE_TEXTS
    for doc_id in range(150):
        words = rng.choice(items[:14])[1].split()
        start = rng.choice([0, 0, rng.randrange(len(words))])
        excerpt = rng.choice([" ", ",\n", "_"]).join(
            words[start : start + rng.choice([9, 10, 11, 25])]
        )
        prefix = generate_text(1000 + doc_id, doc_id % 7)
        suffix = generate_text(2000 + doc_id, doc_id % 3)
        texts[doc_id] = f"{prefix} {excerpt.replace('a', 'A')} {suffix}"
    result_df = decontamination.find_contamination(
        make_dirty_documents_df(spark, texts), frame(BENCHMARK_SCHEMA, *items)
    )
    assert_rows_equal(result_df, find_contamination(texts, items, 10))


def test_common_phrase_does_not_cause_join_explosion(spark):
    def make_common_phrase_df(id_col: str, start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            f"id AS {id_col}", f"concat('{generate_text(7, 9)} ', id) AS text"
        )

    result_df = decontamination.find_contamination(
        make_common_phrase_df("doc_id", 0, 40_000),
        make_common_phrase_df("item_id", 39_999, 80_000),
    )
    assert_rows_equal(result_df, [(39_999, [{"start": 0, "stop": 10}], 10, ["39999"])])


def test_removes_only_contaminated_documents(spark, frame):
    docs_df = make_dirty_documents_df(
        spark, {1: generate_text(1, 10), 2: generate_text(1, 9), 3: None}
    )
    cleaned_df = decontamination.decontaminate(
        docs_df, frame(BENCHMARK_SCHEMA, (1, generate_text(1, 20)))
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(cleaned_df.select("doc_id"), [(2,), (3,)])


def test_empty_corpus_or_benchmark_returns_no_matches(spark, frame):
    assert_rows_equal(
        decontamination.find_contamination(
            make_dirty_documents_df(spark, {1: generate_text(1, 20)}),
            frame(BENCHMARK_SCHEMA),
        ),
        [],
    )
    assert_rows_equal(
        decontamination.find_contamination(
            make_dirty_documents_df(spark, {}), frame(BENCHMARK_SCHEMA, (1, "a b"))
        ),
        [],
    )
