import os
import random

from millrace.llm import prefix_doubling
from millrace.llm.line_dedup import find_repeated_runs, remove_repeated_runs
from millrace.plans.lineage import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_documents_df, generate_text
from tests.support import assert_rows_equal


def deduplicate_lines_brute_force(
    texts: dict, min_lines: int, min_chars: int
) -> list[tuple]:
    """Remove repeated runs of lines that reach either minimum size, checking every run of every length."""
    seen, cleaned_rows = set(), []
    for doc_id in sorted(texts):
        lines, removed_indices = (texts[doc_id] or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip(" \t\v\f\r")
                    for i in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned_rows.append((doc_id, texts[doc_id] and cleaned_text))
    return cleaned_rows


def test_suffix_ranks_and_lcp_match_naive_sort(frame, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "HOT_GROUP", 5)
    rng = random.Random(1)
    sequences = [bytes(rng.choices(b"ab", k=rng.randint(1, 15))) for _ in range(25)]
    sequences += [
        *sequences[:5],
        b"a" * 14,
        b"a" * 11 + b"b",
        b"cab" * 4 + b"c",
        b"cab" * 4 + b"d",
    ]
    symbols = [
        (i, pos, len(seq), seq[pos : pos + 1])
        for i, seq in enumerate(sequences)
        for pos in range(len(seq))
    ]
    suffix_array = prefix_doubling.build_suffix_array(
        frame("doc_id long, position int, stop int, symbol binary", *symbols), stored
    )
    suffix_array = suffix_array.orderBy("rank").collect()
    suffixes = [sequences[row.doc_id][row.position :] for row in suffix_array]
    assert [row["rank"] for row in suffix_array] == list(
        range(len(symbols))
    ) and suffixes == sorted(suffixes)
    assert [row.common for row in suffix_array] == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(2)
    shared_lines = ["a", " a\r", "b", "c", "d", "", "e" * 12, "f" * 19, "g" * 20]
    texts = {
        doc_id: "\n".join(
            rng.choice([*shared_lines, f"own {doc_id} {i}"])
            for i in range(rng.randrange(12))
        )
        for doc_id in range(1, 70)
    }
    texts |= {
        70: texts[2],
        71: "z\n" * 7,
        72: generate_text(0, 40_000) + "\nend",
        73: "start\n" + generate_text(0, 40_000),
    } | EDGE_CASE_TEXTS
    docs_df = make_dirty_documents_df(spark, texts)
    cleaned_df = remove_repeated_runs(docs_df, min_lines=3, min_chars=20)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), deduplicate_lines_brute_force(texts, 3, 20)
    )


def test_maximal_run_is_single_span_and_first_occurrence_is_kept(spark):
    texts = {1: "x\na\nb\nc\ny", 2: "p\na\n\nb\nc\nq", 3: "a\nr"}
    result_df = find_repeated_runs(make_dirty_documents_df(spark, texts), min_lines=2)
    assert_rows_equal(result_df, [(1, 3, []), (2, 3, [{"start": 1, "stop": 5}])])


def test_empty_input_returns_no_runs(spark):
    assert_rows_equal(find_repeated_runs(make_dirty_documents_df(spark, {})), [])
