import random

import pytest

from millrace.llm.language_id import fit_language_filters, identify_languages
from tests.llm.corpora import make_dirty_documents_df
from tests.support import assert_rows_equal, rows

# Use more languages than fit in one bitmask byte. Each synthetic language has its own syllables over a shared alphabet.
LANGUAGES = [f"l{i}" for i in range(10)]


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(language)
    syllables = ["".join(rng.choices("abcdefghéñжя語", k=3)) for _ in range(12)]
    rng.seed(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = {doc_id: LANGUAGES[doc_id % 10] for doc_id in range(41)}
    texts = {
        doc_id: generate_language_text(language, doc_id, 300)
        for doc_id, language in labels.items()
    }
    return make_dirty_documents_df(
        spark, texts | {50: "unlabelled words", 51: None}, labels | {51: "l1"}
    )


def test_classifies_unseen_documents_using_full_text(spark, training):
    texts = {
        doc_id: generate_language_text(LANGUAGES[doc_id % 10], 1000 + doc_id, 8).upper()
        for doc_id in range(50)
    }
    texts |= {
        60: generate_language_text("l1", 1, 20_000)
        + " "
        + generate_language_text("l2", 2, 50_000)
    }
    texts |= {61: None, 62: "", 63: "12 ?! ́", 64: "zzz"}
    predictions_df = identify_languages(
        make_dirty_documents_df(spark, texts), fit_language_filters(training, "source")
    )
    expected = [(doc_id, LANGUAGES[doc_id % 10], True) for doc_id in range(50)] + [
        (60, "l2", True),
        (64, "l0", False),
    ]
    expected += [(doc_id, "und", False) for doc_id in (61, 62, 63)]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.5 AND 1"),
        expected,
    )


def test_score_corrects_for_false_positives_in_saturated_filters(spark, training):
    filters = fit_language_filters(training, "source", orders=[4], slot_bits=9)
    unknown_language_text = " ".join(
        "".join(random.Random(seed).choices("pqrstuvwxyz", k=8)) for seed in range(3000)
    )
    assert filters.hit_shares([unknown_language_text]).min() > 0.3
    assert (
        rows(
            identify_languages(
                make_dirty_documents_df(spark, {1: unknown_language_text}), filters
            )
        )[0][2]
        < 0.06
    )


def test_language_is_undetermined_without_training_data(spark, training):
    empty_filters = fit_language_filters(make_dirty_documents_df(spark, {}), "source")
    assert_rows_equal(
        identify_languages(make_dirty_documents_df(spark, {1: "word"}), empty_filters),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(
        identify_languages(make_dirty_documents_df(spark, {}), empty_filters), []
    )
