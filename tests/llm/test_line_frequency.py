from collections import Counter

from millrace.llm.line_frequency import (
    BoilerplateThresholds,
    apply_quality_rules,
    evaluate_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents_df,
    generate_text,
    get_ngrams,
    split_words,
)
from tests.support import assert_rows_equal


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_reference(spark):
    half_repeated = (
        f"{generate_text(5, 15)} {generate_text(6, 30)} {generate_text(5, 15)}"
    )
    short_texts = ["a b", "a b", "a a a a", "x\n \n \nx\nx\r", "<b>#é\x0bà\x1cz"]
    texts = dict(enumerate([*short_texts, half_repeated, generate_text(1, 49)]))
    texts |= EDGE_CASE_TEXTS | {
        20: generate_text(2, 50),
        21: generate_text(3, 120_000),
        22: half_repeated.replace(" ", "", 16),
    }
    quality_df = evaluate_quality(make_dirty_documents_df(spark, texts))
    assert_rows_equal(
        quality_df.select(quality_df.columns[:7]),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in texts.items()],
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, many_tasks
):
    boilerplate = generate_text(100, 60)
    bodies = {doc_id: generate_text(doc_id, 80) for doc_id in range(40)}
    texts = {
        doc_id: f"Updated  {doc_id} May\n\n{bodies[doc_id]}" for doc_id in range(4)
    }
    texts |= {4: f" updated 7 MAY\r\n{bodies[4]}"}
    texts |= {
        doc_id: f"{boilerplate}\n{generate_text(doc_id, 5)}" for doc_id in range(5, 10)
    }
    texts |= dict.fromkeys(range(10, 18), bodies[10]) | {
        18: f"twice\n{bodies[18]}" + "\ntwice" * 6,
        19: None,
    }
    texts |= {20: f"Updated 1 May\n{bodies[20]}", 21: boilerplate}
    texts |= {doc_id: f"{bodies[doc_id]}\nmenu" for doc_id in range(30, 33)}
    sources = dict.fromkeys(range(20), "big") | dict.fromkeys([20, 21], "other")
    docs_df = make_dirty_documents_df(spark, texts, sources)
    cleaned_df = apply_quality_rules(
        docs_df, limits=BoilerplateThresholds(max_documents=4, max_share=0.5)
    )
    expected = {
        doc_id: "\n" * (doc_id < 4) + bodies[doc_id]
        for doc_id in [*range(5), 30, 31, 32]
    }
    expected |= {doc_id: texts[doc_id] for doc_id in [*range(10, 19), 20, 21]}
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "kept"),
        [(*pair, "theirs") for pair in expected.items()],
    )


def test_removes_many_boilerplate_lines_from_large_document(spark):
    content_lines = generate_text(1, 200_000).split()
    texts = {0: "\n-\n".join(content_lines), 1: "-\none", 2: "-\ntwo"}
    texts[0] += "\n" + (last_line := generate_text(2, 400_000))
    assert_rows_equal(
        apply_quality_rules(make_dirty_documents_df(spark, texts)).select(
            "doc_id", "text"
        ),
        [(0, "\n".join([*content_lines, last_line]))],
    )


def test_empty_input_returns_no_quality_results(spark):
    assert_rows_equal(evaluate_quality(make_dirty_documents_df(spark, {})), [])
