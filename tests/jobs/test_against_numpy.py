"""Compare models and their metrics against single-node NumPy reference implementations."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from millrace.jobs import corpus, flights, weather
from millrace.jobs.flights.sql import (
    COMPLETED_CONDITION,
    HAS_FEATURES_CONDITION,
    TRAIN_DAY_CONDITION,
)
from millrace.ml.anomalies import ReconstructionModel
from millrace.ml.training import fit_linear, extract_linear_weights
from tests.support import assert_rows_equal, rmse, compute_roc_auc, query_pandas


@pytest.fixture(scope="module")
def flown(sample_dir) -> pd.DataFrame:
    columns = f"*, (arr_delay < 15)::INT ontime, {TRAIN_DAY_CONDITION} AS is_train, date_trunc('week', fl_date) AS week, 1 AS one"
    return query_pandas(
        sample_dir,
        f"SELECT {columns} FROM flights WHERE {COMPLETED_CONDITION} AND {HAS_FEATURES_CONDITION} AND ontime >= 0",
    )


def predict_logistic_mle(train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame) -> np.ndarray:
    feature_cols = ["one", "dep_delay", "taxi_out", "distance"]
    weights = np.zeros(4)
    features = train_pdf[feature_cols].to_numpy()
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities - probabilities**2) @ features
        weights += np.linalg.solve(
            hessian, features.T @ (train_pdf.ontime - probabilities)
        )
    return 1 / (1 + np.exp(-eval_pdf[feature_cols].to_numpy() @ weights))


def test_model_evaluation_matches_numpy_and_handles_empty_input(
    spark, sample_dir, flown, tables
):
    probabilities = 1 / (
        1
        + np.exp(
            -(
                6
                - 0.19 * flown.dep_delay
                - 0.2 * flown.taxi_out
                + 0.0006 * flown.distance
            )
        )
    )
    confusion = pd.crosstab(flown.ontime, probabilities >= 0.7).to_numpy()
    log_loss = -np.log(
        np.where(flown.ontime, probabilities, 1 - probabilities).clip(1e-15)
    ).mean()
    r2 = 1 - rmse(
        flown.arr_delay, flown.dep_delay + flown.taxi_out - 20
    ) ** 2 / flown.arr_delay.var(ddof=0)
    precision = confusion.diagonal() / confusion.sum(axis=0)
    recall = confusion.diagonal() / confusion.sum(axis=1)
    overall_metrics = [[confusion.trace() / confusion.sum(), log_loss, r2]] * 2
    expected = np.column_stack(
        [
            confusion[:, ::-1],
            precision,
            recall,
            2 / (1 / precision + 1 / recall),
            overall_metrics,
        ]
    )
    report_pdf = (
        flights.ontime_model_evaluation(spark, sample_dir)
        .toPandas()
        .set_index("class_label")
    )
    assert report_pdf.loc[["late", "ontime"]].to_numpy() == pytest.approx(expected)
    expected_empty = [
        (label, 0, 0, 0.0, 0.0, 0.0, None, None, None) for label in ("late", "ontime")
    ]
    assert_rows_equal(
        flights.ontime_model_evaluation(spark, tables(flights=[])), expected_empty
    )


def test_airport_model_reports_metrics_with_and_without_airport_features(
    spark, sample_dir, flown, out
):
    train_pdf = flown[flown.is_train]
    eval_pdf = flown[~flown.is_train]
    scored_pdf = flights.ontime_airport_model(spark, sample_dir, out).toPandas()
    metrics_pdf = (
        spark.table(out.table("ontime_airport_metrics")).toPandas().set_index("model")
    )
    assert (
        set(scored_pdf.flight_id) == set(eval_pdf.flight_id)
        and (scored_pdf.cancel == (scored_pdf.probability < 0.7)).all()
    )
    assert metrics_pdf.rmse.with_airports == pytest.approx(
        rmse(scored_pdf.ontime, scored_pdf.probability)
    )
    assert metrics_pdf.auc.with_airports == pytest.approx(
        compute_roc_auc(scored_pdf.ontime, scored_pdf.probability)
    )
    assert metrics_pdf.rmse.without_airports == pytest.approx(
        rmse(eval_pdf.ontime, predict_logistic_mle(train_pdf, eval_pdf)), 1e-3
    )
    assert metrics_pdf.rmse.with_airports <= 0.75 * rmse(
        eval_pdf.ontime, train_pdf.ontime.mean()
    )


def test_candidate_is_promoted_only_if_accuracy_meets_threshold_and_baseline(
    spark, sample_dir, flown, out
):
    def compute_accuracy(train_cutoff, eval_week):
        eval_pdf = flown[flown.week == pd.Timestamp(eval_week)]
        probabilities = predict_logistic_mle(
            flown[flown.week < pd.Timestamp(train_cutoff)], eval_pdf
        )
        return ((probabilities > 0.5) == eval_pdf.ontime).mean()

    weeks = sorted(set(flown.week.dt.date))[1:]
    min_accuracy = compute_accuracy(weeks[0], weeks[0]) + 0.001
    promoted_weeks = []
    decisions = sorted(
        flights.ontime_model_promotion(spark, sample_dir, out, min_accuracy).collect()
    )
    assert [row.week_start for row in decisions] == weeks
    for row in decisions:
        assert row.train_flights == (flown.week.dt.date < row.week_start).sum()
        assert row.candidate_accuracy == pytest.approx(
            compute_accuracy(row.week_start, row.week_start), abs=0.002
        )
        assert row.baseline_week == (promoted_weeks[-1] if promoted_weeks else None)
        assert not promoted_weeks or row.baseline_accuracy == pytest.approx(
            compute_accuracy(promoted_weeks[-1], row.week_start), abs=0.002
        )
        assert row.promoted == (
            row.candidate_accuracy >= max(min_accuracy, row.baseline_accuracy or 0)
        )
        promoted_weeks += [row.week_start] * row.promoted
    assert (
        0
        < len(promoted_weeks)
        < len(weeks)
        == len(list(Path(out.folder("models/ontime_candidates")).iterdir()))
    )
    assert sorted(
        path.name for path in Path(out.folder("serving/ontime")).iterdir()
    ) == list(map(str, promoted_weeks))


def test_unregularized_linear_fit_matches_least_squares(spark, frame):
    points_df = frame("x double, y double", (0.0, 1.0), (1.0, 3.0), (2.0, 8.0))
    weights_df = extract_linear_weights(
        spark, fit_linear(points_df, "y", ["x"], [], penalty=0)
    ).numeric
    assert_rows_equal(weights_df.select("weight"), [(0.5,), (3.5,)])


def test_sequence_anomaly_distances_and_saved_model_match_numpy(
    spark, dirty_dir, out, frame
):
    daily_sql = """SELECT station_id, obs_date, max(obs_value) AS value, count(qflag) = 0 AS normal FROM station_readings
               WHERE element_code = 'TMAX' AND obs_value IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    daily_pdf = pd.concat(
        group[: len(group) // 10 * 10]
        for _, group in query_pandas(dirty_dir, daily_sql).groupby("station_id")
    )
    sequences = daily_pdf.value.to_numpy().reshape(-1, 10)
    is_normal = daily_pdf.normal.to_numpy().reshape(-1, 10).all(axis=1)
    centred = sequences - sequences[is_normal].mean(axis=0)
    components = np.linalg.svd(centred[is_normal], full_matrices=False)[2][:3]
    errors = abs(centred - centred @ components.T @ components)
    errors -= errors[is_normal].mean(axis=0)
    distances = np.sqrt(
        (errors @ np.linalg.inv(np.cov(errors[is_normal].T)) * errors).sum(axis=1)
    )
    threshold = distances[is_normal].mean() + 2 * distances[is_normal].std(ddof=1)

    result_pdf = (
        weather.station_sequence_anomalies(spark, dirty_dir, out)
        .orderBy("station_id", "start_date")
        .toPandas()
    )
    assert list(result_pdf.is_normal) == list(is_normal) and list(
        result_pdf.is_anomaly
    ) == list(distances > threshold)
    assert list(result_pdf.distance) == pytest.approx(distances)
    loaded_model = ReconstructionModel.load(
        spark, out.folder("models/temperature_sequences")
    )
    scored_df = loaded_model.score(
        frame("v array<double>", (sequences[0].tolist(),)), "v"
    )
    assert_rows_equal(
        scored_df.select("distance", "threshold"), [(distances[0], threshold)]
    )
    collinear_df = frame("v array<double>", *[([i, 2.0 * i],) for i in range(30)])
    assert ReconstructionModel.fit(collinear_df, "v", 2, 1, 2) is None


def test_text_classifier_counts_in_vocabulary_words_and_meets_accuracy_threshold(
    spark, dirty_dir, out, tables
):
    documents_pdf = query_pandas(
        dirty_dir, "SELECT * FROM documents WHERE text IS NOT NULL"
    ).set_index("doc_id")
    words = documents_pdf.text.map(re.compile(r"[^\W\d_]+").findall)
    hash_bucket = documents_pdf.text.map(
        lambda text: int(hashlib.md5(text.encode()).hexdigest()[:15], 16) % 4
    )
    is_train = documents_pdf.lang.notna() & (hash_bucket < 3)
    word_counts = Counter(word for doc_words in words[is_train] for word in doc_words)
    result_pdf = (
        corpus.text_classifier_model(spark, dirty_dir, out)
        .toPandas()
        .set_index("doc_id")
    )
    assert dict(result_pdf.known_words) == {
        doc_id: sum(word_counts[word] > 10 for word in doc_words)
        for doc_id, doc_words in words[~is_train].items()
    }
    is_correct = (result_pdf.lang == result_pdf.predicted_lang)[result_pdf.lang.notna()]
    assert (
        is_correct[result_pdf.known_words > 0].mean() >= 0.95
        and result_pdf.probability.between(0.25, 1).all()
    )
    assert spark.table(
        out.table("text_classifier_accuracy")
    ).first().accuracy == pytest.approx(is_correct.mean())
    untrained_result_df = corpus.text_classifier_model(
        spark, tables(documents=[{"doc_id": 1, "text": "word"}])
    )
    assert_rows_equal(untrained_result_df, [(1, None, 0, None, None)])
