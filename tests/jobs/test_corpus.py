import random

import numpy as np

from millrace.jobs import corpus
from millrace.jobs.corpus import annotations
from millrace.jobs.corpus.examples import pack_examples
from tests.support import assert_rows_equal


def test_embeddings_cluster_cooccurring_words_and_include_isolated_words(spark, tables):
    # Two synthetic languages, distinguished by the first letter of their words.
    rng = random.Random(9)
    texts = [
        " ".join(language + rng.choice("abcdefghijklmnop") for _ in range(30))
        for language in "xy" * 20
    ]
    data_dir = tables(
        documents=[
            {"doc_id": i, "text": text}
            for i, text in enumerate([*texts, "Alone!", "", None])
        ]
    )
    words = corpus.word_embeddings(spark, data_dir).toPandas()
    vectors = np.stack(words.embedding)
    assert (
        vectors.shape == (33, 10)
        and vectors.any(axis=1).all()
        and words.occurrences.sum() == 1201
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    x, y = (unit_vectors[words.word.str.startswith(language)] for language in "xy")
    assert min((x @ x.T).mean(), (y @ y.T).mean()) > (x @ y.T).mean() + 0.1


def test_pack_examples_preserves_bytes_and_indexes_labels_in_code_point_order(
    spark, tmp_path, out
):
    examples = [
        ("1.bin", "rose, red", 2, b"\0\xff"),
        ("2.bin", "Tulip", 1, b""),
        ("3.bin", "Tulip", 1, b""),
    ]
    for name, _, _, content in examples:
        (tmp_path / name).write_bytes(content)
    (tmp_path / "manifest.csv").write_text(
        "".join(f'{tmp_path / name},"{label}"\n' for name, label, *_ in examples)
    )
    assert_rows_equal(
        pack_examples(
            spark, f"{tmp_path}/manifest.csv", out.folder("packed"), files_per_shard=2
        ),
        examples,
    )


def test_findings_must_strictly_exceed_score_threshold(frame):
    def create_client():
        return lambda images: [
            [("whole", "cat", 0.75), ("corner", "dog", 0.9)] if image else None
            for image in images
        ]

    images = frame("uri string, image binary", ("a", b"x"), ("b", b""), ("c", None))
    assert_rows_equal(
        annotations.extract_strong_findings(images, "image", create_client),
        [("a", 1, "corner", "dog", 0.9)],
    )


def test_entities_are_counted_by_mention_and_by_document(frame):
    def create_client():
        return lambda texts: [
            [(word, "PERSON" if word.istitle() else "OTHER") for word in text.split()]
            for text in texts
        ]

    documents = frame(
        "doc_id int, text string", (1, "Ada met Ada"), (2, "Ada"), (3, None), (4, "")
    )
    assert_rows_equal(
        annotations.count_entities(documents, create_client, batch_size=1),
        [("Ada", 3, 2)],
    )


def test_form_offsets_count_code_points(frame):
    span_type = "struct<start: int, end: int>"
    fields = [((0, 2), (2, 7)), ((8, 8), (8, 9))]
    schema = f"doc_id int, text string, fields array<struct<name: {span_type}, value: {span_type}>>"
    forms = frame(schema, (1, "😀a \tbé\r\n ", fields))
    assert_rows_equal(
        annotations.resolve_form_fields(forms),
        [(1, 0, 0, 2, 7, "😀a", "bé"), (1, 1, 8, 8, 9, "", "")],
    )
