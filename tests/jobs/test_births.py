import hashlib

from millrace.jobs import births
from millrace.jobs.births.weights import score_births
from millrace.ml.scoring import LinearScorer
from millrace.streaming.sinks import read_sink
from tests.support import assert_rows_equal, delete_last_commit, rmse, query_rows

VALID_BIRTHS_SQL = """
    SELECT DISTINCT source_id, birth_year, birth_month, weight_pounds, is_male, mother_age, plurality, gestation_weeks
    FROM births WHERE birth_year > 2000 AND birth_month > 0 AND weight_pounds > 0 AND mother_age > 0 AND plurality > 0
                  AND gestation_weeks > 0"""


def assign_split(year: int, month: int) -> str:
    return (
        "train"
        if int(hashlib.md5(f"{year}{month}".encode()).hexdigest()[:15], 16) % 4 < 3
        else "eval"
    )


def build_expected_examples(data_dir: str) -> list[tuple]:
    plurality_labels = {
        1: "Single(1)",
        2: "Twins(2)",
        3: "Triplets(3)",
        4: "Quadruplets(4)",
    }
    examples = []
    for source_id, year, month, weight, is_male, age, num_babies, weeks in query_rows(
        data_dir, VALID_BIRTHS_SQL
    ):
        ultrasound_variant = (
            True,
            str(is_male),
            plurality_labels.get(num_babies, "Quintuplets(5)"),
        )
        for has_ultrasound, sex, plurality in (
            ultrasound_variant,
            (
                False,
                "Unknown",
                "Multiple(2+)" if num_babies > 1 else plurality_labels[1],
            ),
        ):
            csv_line = f"{weight},{sex},{age},{plurality},{weeks}"
            key = hashlib.sha224(csv_line.encode()).hexdigest()
            examples.append(
                (
                    source_id,
                    has_ultrasound,
                    assign_split(year, month),
                    sex,
                    plurality,
                    csv_line,
                    key,
                )
            )
    return examples


def test_training_examples_match_reference_on_sample_data(spark, dirty_dir):
    assert_rows_equal(
        births.birth_training_files(spark, dirty_dir),
        build_expected_examples(dirty_dir),
    )


def test_training_files_deduplicate_edge_case_births_and_reruns_are_idempotent(
    spark, tables, out
):
    birth = {
        "source_id": 1,
        "birth_year": 2001,
        "birth_month": 1,
        "weight_pounds": 7.0,
        "is_male": True,
    }
    birth |= {"mother_age": 30, "plurality": 6, "gestation_weeks": 99}
    data_dir = tables(
        births=[
            birth,
            birth,
            birth | {"source_id": 2, "birth_year": 2000},
            {"source_id": 3},
        ]
    )
    for _ in range(2):
        births.birth_training_files(spark, data_dir, out)
    expected = [
        (f"{csv_line},{key}", split)
        for _, _, split, _, _, csv_line, key in build_expected_examples(data_dir)
    ]
    assert len(expected) == 2
    assert_rows_equal(spark.read.text(out.folder("birth_examples")), expected)


def test_forest_model_outperforms_mean_baseline_on_holdout_months(spark, sample_dir):
    valid_births = query_rows(sample_dir, VALID_BIRTHS_SQL)
    train_labels = [
        weight
        for _, year, month, weight, *_ in valid_births
        if assign_split(year, month) == "train"
    ]
    scored_pdf = births.birth_weight_forest_model(spark, sample_dir).toPandas()
    assert len(scored_pdf) == len(valid_births) - len(train_labels)
    baseline_rmse = rmse(
        scored_pdf.weight_pounds, sum(train_labels) / len(train_labels)
    )
    assert (
        rmse(scored_pdf.weight_pounds, scored_pdf.predicted_weight)
        <= 0.8 * baseline_rmse
    )


def test_redelivered_records_are_scored_exactly_once(spark, feed, out):
    source = feed("births")
    table = out.table("estimates")
    options = out.stream("estimates")
    record = {"source_id": 1, "plurality": 2}
    for batch in ([record, record], [record, {"source_id": 2}]):
        score_births(
            source.deliver(batch), LinearScorer(8, {"plurality": -1}), table, options
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    assert_rows_equal(
        read_sink(spark, table).select("source_id", "estimated_weight"),
        [(1, 6.0), (2, None)],
    )
