"""Test order-dependent operators against built-in window functions, with a hot key spanning many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.aggregates import exact_quantiles, rank_rows
from millrace.operators.ordered import (
    PrefixScan,
    number_rows,
    with_running_aggregate,
    prefix_scan,
    with_neighbour,
)
from millrace.operators.ranking import (
    max_row_per_key,
    min_row_per_key,
    top_k_per_group,
    top_ranks,
)
from tests.support import assert_rows_equal, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(frame):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    values = [None, *range(-5, 20)]
    return frame(
        "k string, t int, v bigint",
        *[(rng.choice(keys), t, rng.choice(values)) for t in range(400)]
    )


def make_time_ordered_window():
    return Window.partitionBy("k").orderBy("t")


def test_prefix_scan_matches_window_functions_in_both_directions(skewed):
    scanned = prefix_scan(
        skewed,
        ["k"],
        ["t"],
        before=PrefixScan("sum", "v"),
        after=PrefixScan("min", "v", following=True),
    )
    expected = skewed.select(
        "*",
        F.sum("v").over(
            make_time_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min("v").over(
            make_time_ordered_window().rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert_rows_equal(scanned, expected)


def test_prefix_scan_spreads_hot_key_across_partitions(skewed):
    scanned = prefix_scan(skewed, ["k"], ["t"], before=PrefixScan("max", "v")).filter(
        "k = 'hot'"
    )
    assert (
        len(
            {
                partition_id
                for partition_id, _ in rows(
                    scanned.select(F.spark_partition_id(), "before")
                )
            }
        )
        > 1
    )


def test_running_totals_include_current_row(skewed):
    assert_rows_equal(
        with_running_aggregate(skewed, ["k"], ["t"], total="v"),
        skewed.select("*", F.sum("v").over(make_time_ordered_window())),
    )


def test_number_rows_without_partition_keys(skewed):
    numbered = number_rows(skewed, [F.desc("t")], "n", first=0)
    assert_rows_equal(numbered.select("t", "n"), [(t, 399 - t) for t in range(400)])


def test_with_neighbour_matches_lag_and_lead_including_nulls(skewed):
    result = with_neighbour(
        with_neighbour(skewed, ["k"], ["t"], "v", "previous"),
        ["k"],
        ["t"],
        "v",
        "next",
        True,
    )
    assert_rows_equal(
        result,
        skewed.select(
            "*",
            F.lag("v").over(make_time_ordered_window()),
            F.lead("v").over(make_time_ordered_window()),
        ),
    )


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.filter("t < 0"), ["t"], "n").count() == 0


def test_ranks_leave_gaps_after_ties(skewed):
    expected = skewed.select(
        "*", F.rank().over(Window.partitionBy("k").orderBy(F.desc("v")))
    )
    assert_rows_equal(rank_rows(skewed, ["k"], "v", "place"), expected)


def test_top_ranks_keep_all_ties(frame):
    scores = frame(
        "id int, score double",
        (1, 9.0),
        (2, 9.0),
        (3, 5.0),
        (4, 5.0),
        (5, 1.0),
        (6, None),
    )
    assert_rows_equal(
        top_ranks(scores, "score", 3, "place").drop("score"),
        [(1, 1), (2, 1), (3, 3), (4, 3)],
    )


def test_exact_quantiles_are_order_statistics(skewed):
    expected = []
    for key in ("hot", "a", "z", None):
        values = sorted(v for k, _, v in rows(skewed) if k == key and v is not None)
        expected += [
            (key, len(values), i, values[max(-(-i * len(values) // 7), 1) - 1])
            for i in range(8)
        ]
    assert_rows_equal(exact_quantiles(skewed, ["k"], "v", 7), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["k"], [F.desc("t")], 2)
    assert top_k.count() == 8
    assert "row_number(), 2, Partial" in get_physical_plan(top_k)


def test_min_and_max_row_per_key_return_full_rows_and_sort_nulls_first(frame):
    versions = frame(
        "k int, version int, note string", (1, None, "a"), (1, 2, None), (1, 1, "c")
    )
    assert_rows_equal(max_row_per_key(versions, ["k"], ["version"]), [(1, 2, None)])
    assert_rows_equal(min_row_per_key(versions, ["k"], ["version"]), [(1, None, "a")])
