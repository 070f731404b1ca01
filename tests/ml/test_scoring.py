import math
import random

import pytest

from millrace.ml import explain, metrics, scoring, training
from tests.support import assert_rows_equal


def test_roc_auc_counts_ties_as_half(frame, many_tasks):
    rng = random.Random(7)
    examples = [
        (label, float(rng.randrange(8) + 3 * label))
        for label in rng.choices([0, 1], k=200)
    ]
    pairwise_scores = [
        (a > b) + (a == b) / 2 for x, a in examples if x for y, b in examples if not y
    ]
    auc = metrics.roc_auc(frame("y int, p double", *examples), "y", "p")
    assert_rows_equal(
        auc.drop("grade"), [(sum(pairwise_scores) / len(pairwise_scores),)]
    )


def test_roc_auc_is_null_for_single_class(frame):
    curve = metrics.calibration_curve(
        frame("y int, p double", (1, 0.994), (1, 0.995)), "y", "p"
    )
    assert_rows_equal(
        curve,
        [(99, 1, 0, 1.0, None, None, "poor"), (100, 1, 0, 0.5, None, None, "poor")],
    )


def test_grade_thresholds_are_exclusive(frame):
    grades = [(0.91, "good"), (0.9, "fair"), (0.8, "not great"), (0.7, "poor")]
    assert_rows_equal(
        frame("auc double, g string", *grades).select("auc", metrics.grade("auc")),
        grades,
    )


def test_regression_metrics_are_null_for_empty_input(frame):
    assert_rows_equal(
        metrics.regression_metrics(frame("y double, f double"), "y", "f"),
        [(0, None, None, None)],
    )


def test_predict_class_returns_null_for_invalid_vectors_and_lowest_index_on_ties(frame):
    vectors = [
        [1.0, 1.0],
        [0.0, 0.0, 900.0],
        [],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    predictions = scoring.predict_class(
        frame("id int, v array<float>", *enumerate(vectors)), "v", lambda x: x
    )
    assert_rows_equal(
        predictions.drop("v"),
        [(0, 0, 0.5), (1, 2, 1.0), *[(i, None, None) for i in range(2, 7)]],
    )


def test_explain_by_baseline_selects_first_feature_on_ties(frame):
    examples = frame("a double, b double", (1.0, 1.0), (0.5, 2.0), (0.3, 0.0))
    model = scoring.LinearScorer(0, {"a": 1, "b": 1})
    explanations = explain.explain_by_baseline(
        examples, model, {"a": 0, "b": 0}, 0.3, "p"
    )
    assert_rows_equal(
        explanations,
        [
            (1.0, 1.0, 2.0, 1.0, "a"),
            (0.5, 2.0, 2.5, 2.0, "b"),
            (0.3, 0.0, 0.3, 0.3, "typical"),
        ],
    )


def test_partial_dependence_supports_fitted_pipeline(frame):
    examples = frame(
        "x double, y int",
        *[(float(x), int(x + noise > 5)) for x in range(10) for noise in (-3, 0, 3)]
    )
    model = scoring.pipeline_scorer(training.fit_logistic(examples, "y", ["x"]))
    low, high = (
        explain.partial_dependence(examples.select("x"), model, {"x": [0, 9]}, "p")
        .orderBy("grid_value")
        .collect()
    )
    assert low.p < 0.2 and high.p > 0.8


def test_training_rejects_empty_input(frame):
    with pytest.raises(ValueError, match="no training rows"):
        training.fit_logistic(frame("x double, y int"), "y", ["x"])


def test_empty_string_is_a_valid_category(spark, frame):
    points = [(float(x), c, x + 5.0 * len(c)) for x in range(99) for c in ("", "=")]
    examples = frame("x double, c string, y double", *points)
    weights = training.extract_linear_weights(
        spark, training.fit_linear(examples, "y", ["x"], ["c"])
    ).categories
    assert_rows_equal(
        weights.selectExpr("feature", "category", "weight > 0"),
        [("c", "", False), ("c", "=", True)],
    )
