"""Tests for cleaning, reshaping, aggregation, profiling and feature operators on small edge-case inputs."""

from datetime import date

import pytest

from millrace.operators import aggregates, cleaning, features, profiling, reshape
from millrace.operators.cleaning import Bounds
from tests.support import assert_rows_equal, rows


def test_filter_by_bounds_respects_inclusive_and_exclusive_bounds(frame):
    df = frame("v double", (2.5,), (200.0,), (0.0,), (None,))
    assert_rows_equal(
        cleaning.filter_by_bounds(df, {"v": Bounds(at_least=2.5, below=200)}), [(2.5,)]
    )
    assert_rows_equal(
        cleaning.filter_by_bounds(df, {"v": Bounds(above=0, at_most=200)}),
        [(2.5,), (200.0,)],
    )


def test_parse_records_drops_headers_and_wrong_field_counts(frame):
    lines_df = frame(
        "line string", ("id,name",), ("1,",), ("2",), ("3,c,",), ("",), (None,)
    )
    parsed_df = cleaning.parse_records(
        lines_df, "line", ["id", "name"], "record", patterns={"id": r"\d+"}
    )
    assert_rows_equal(parsed_df.select("record.*"), [("1", "")])


def test_cast_to_schema_handles_year_only_dates_and_null_markers(frame):
    raw_df = frame(
        "day string, n string", ("1999", "n/a"), ("2001-02-03", "4"), ("", "x")
    )
    typed_df = cleaning.cast_to_schema(raw_df, "day date, n int", ["n/a"])
    assert_rows_equal(
        typed_df, [(date(1999, 1, 1), None), (date(2001, 2, 3), 4), (None, None)]
    )


def test_failed_health_check_reports_failing_metric(frame):
    df = frame("v int", (1,), (None,))
    cleaning.assert_healthy(df, {"count(*)": Bounds(at_least=2)})
    with pytest.raises(cleaning.UnhealthyDataError, match=r"count\(v\) is 1"):
        cleaning.assert_healthy(
            df, {"count(*)": Bounds(at_least=2), "count(v)": Bounds(at_least=2)}
        )


def test_unnest_cross_joins_arrays_and_drops_rows_with_empty_or_null_arrays(frame):
    nested_df = frame(
        "a array<int>, b array<int>", ([1, 2], [7]), ([3], []), (None, [8])
    )
    assert_rows_equal(
        reshape.unnest(nested_df, offsets=True, x="a", y="b").drop("a", "b"),
        [(0, 1, 0, 7), (1, 2, 0, 7)],
    )


def test_stage_events_null_out_columns_from_later_stages(frame):
    parcels_df = frame(
        "id int, sent int, delivered int, signer string",
        (1, 10, 20, "Kim"),
        (2, 11, None, None),
    )
    stages = {"sent": "sent", "delivered": "delivered"}
    events_df = reshape.to_stage_events(
        parcels_df, stages, {"delivered": ["signer"]}, "event", "at"
    )
    expected = [
        (1, "sent", 10, None),
        (1, "delivered", 20, "Kim"),
        (2, "sent", 11, None),
    ]
    assert_rows_equal(events_df.select("id", "event", "at", "signer"), expected)


def test_cogroup_preserves_all_values_with_and_without_pagination(frame):
    left_df = frame(
        "k string, v int", *[("a", v) for v in (*range(12, 0, -1), 1, None)], (None, 5)
    )
    inputs = {"left": left_df, "right": frame("k string, v int", ("b", 9), (None, 6))}
    hot_key_values = [None, 1, *range(1, 13)]
    small_groups = [("b", [], [9]), (None, [5], [6])]
    assert_rows_equal(
        aggregates.cogroup(["k"], inputs).select("k", "left.v", "right.v"),
        [("a", hot_key_values, []), *small_groups],
    )
    pages_df = aggregates.cogroup(["k"], inputs, page_size=8).select(
        "page", "k", "left.v", "right.v"
    )
    assert_rows_equal(
        pages_df,
        [
            (0, "a", hot_key_values[:8], []),
            (1, "a", hot_key_values[8:], []),
            *[(0, *row) for row in small_groups],
        ],
    )


def test_correlation_is_null_for_constant_or_all_null_features(frame):
    df = frame(
        "up double, flat double, gone double, y double",
        *[(2.0 * y, 0.1, None, y) for y in (1.0, 2.0, 4.0)]
    )
    expected = [("up", 3, 1.0), ("flat", 3, None), ("gone", 0, None)]
    assert_rows_equal(
        aggregates.correlations(df, ["up", "flat", "gone"], "y"), expected
    )


def test_duplicate_bin_edges_produce_empty_bins(frame):
    df = frame(
        "v double, none double",
        *[(v, None) for v in (1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, None)]
    )
    bins_df = aggregates.equal_frequency_counts(df, {"v": 0.01, "none": 0.01}, 2)
    assert_rows_equal(
        bins_df,
        [
            ("v", 0, 1.0, 0),
            ("v", 1, 1.0, 8),
            ("none", 0, None, 0),
            ("none", 1, None, 0),
        ],
    )


def test_profile_columns_handles_nulls_and_empty_strings(frame):
    sparse_df = frame(
        "n double, t string, e string",
        (0.0, "b", ""),
        (-0.0, "a", None),
        (None, "", None),
    )
    expected = [
        ("n", 2, 1, 1, 0.0, 0.0, 0.0, 0.0, None),
        ("t", 2, 1, 2, None, None, None, None, "a"),
        ("e", 0, 3, 0, None, None, None, None, None),
    ]
    assert_rows_equal(profiling.profile_columns(sparse_df, ["n"], ["t", "e"]), expected)


def test_validation_reports_new_nulls_and_unseen_values(frame):
    train_df = frame("n int, a string, b string", (1, "x", "x"), (2, None, "y"))
    schema = profiling.infer_schema(train_df, ["n"], ["a", "b"])
    test_df = frame(
        "n int, a string, b string", (None, "x", "x"), (1, "X", "z"), (1, None, "y")
    )
    expected = [
        ("n", True, 1, None, None, None, True),
        ("a", False, 1, 1, 1, 0.5, False),
        ("b", True, 0, 1, 1, 2 / 3, True),
    ]
    assert_rows_equal(profiling.validate_against(test_df, schema, {"a": 0.5}), expected)


def test_standardize_uses_only_fitted_moments(frame):
    moments = features.fit_moments(
        frame("a double, b double", (1.0, 5.0), (3.0, 5.0)), ["a", "b"]
    )
    test_df = frame("a double, b double", (5.0, 9.0), (None, None))
    scaled_df = features.standardize(test_df, moments, {"a": "za", "b": "zb"})
    assert_rows_equal(scaled_df.select("za", "zb"), [(3.0, 0.0), (None, None)])


def test_encode_maps_unseen_values_to_out_of_vocabulary_index(frame):
    vocabulary = features.fit_vocabulary(
        frame("c string", ("b",), ("b",), ("a",), ("B",)), "c"
    )
    encoded_df = features.encode(
        frame("c string", ("a",), ("b",), ("B",), ("new",), (None,)),
        "c",
        vocabulary,
        "code",
    )
    assert dict(rows(encoded_df)) == {"b": 0, "B": 1, "a": 2, "new": 3, None: 3}


def test_class_weights_are_inversely_proportional_to_frequency(frame):
    balance_df = features.class_balance(frame("y int", (1,), (0,), (0,), (0,)), "y")
    assert_rows_equal(balance_df, [(1, 1, 25.0, 2.0), (0, 3, 75.0, 2 / 3)])
