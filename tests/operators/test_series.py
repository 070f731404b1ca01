from datetime import date, timedelta

import numpy as np
import pytest

from millrace.operators import series as ts
from tests.support import assert_rows_equal, rows

START_DATE = date(2018, 1, 1)


@pytest.fixture
def series(frame):
    def make_series(**values_by_key):
        daily_rows = [
            (key, START_DATE + timedelta(i), float(v))
            for key, values in values_by_key.items()
            for i, v in enumerate(values)
        ]
        return ts.TimeSeries(
            frame("k string, day date, v double", *daily_rows), "k", "day", "v"
        )

    return make_series


@pytest.mark.parametrize(
    "offset, labels, expected",
    [
        (1, 1, [(4, [1, 2, 3], 4.0), (5, [2, 3, 4], 5.0), (6, [3, 4, 5], 6.0)]),
        (2, 1, [(5, [1, 2, 3], 5.0), (6, [2, 3, 4], 6.0)]),
        (1, 2, [(4, [1, 2, 3], 4.0, 5.0), (5, [2, 3, 4], 5.0, 6.0)]),
    ],
)
def test_rolling_examples_exclude_incomplete_windows(series, offset, labels, expected):
    examples = ts.build_rolling_examples(
        series(a=range(1, 7), short=[1, 2]), 3, offset, labels
    )
    assert_rows_equal(
        examples.selectExpr(
            "day(pred_date)", "history", *[f"label_{i}" for i in range(labels)]
        ),
        expected,
    )


def test_count_holidays_supports_annual_and_one_off_dates(frame):
    start_dates = frame(
        "day date", (date(2020, 12, 25),), (date(2020, 12, 26),), (date(2021, 12, 26),)
    )
    counts = start_dates.select(
        "day", ts.count_holidays("day", 7, ["01-01", "12-25", "2020-12-31"])
    )
    assert [count for _, count in rows(counts)] == [2, 2, 1]


@pytest.mark.parametrize("pattern", [[3, -1, -2], [3, -1, -4, 2]])
def test_decomposition_recovers_known_seasonal_pattern(series, pattern):
    period = len(pattern)
    values = [0.5 * i + pattern[i % period] for i in range(3 * period + 1)]
    components = (
        ts.seasonal_decompose(series(a=values, short=values[: 2 * period - 1]), period)
        .orderBy("day")
        .collect()
    )
    assert [row.seasonal for row in components] == pytest.approx(
        [pattern[i % period] for i in range(len(values))]
    )
    interior_rows = components[period // 2 : -(period // 2)]
    assert [row.residual for row in interior_rows] == pytest.approx(
        [0] * len(interior_rows)
    )
    assert components[0].trend is None and components[-1].residual is None


def test_dickey_fuller_on_degenerate_series(series):
    degenerate = series(
        flat=[5] * 10, line=range(10), halving=[0.5**i for i in range(10)], few=[1, 2]
    )
    result = ts.dickey_fuller(degenerate, 10)
    assert_rows_equal(
        result,
        [("flat", 9, None, None), ("line", 9, 0.0, None), ("halving", 9, -0.5, None)],
    )


def test_autocorrelation_skips_constant_and_short_series(series):
    assert (
        ts.autocorrelation(series(flat=[0.1] * 30, few=[1, 2, 3]), 2, 10).count() == 0
    )


def test_cox_oakes_is_scale_invariant_and_ignores_zeros(series):
    rainfall = np.array([1.0, 2.0, 7.0, 30.0])
    expected = 4 + ((1 - rainfall / 10) * np.log(rainfall / 10)).sum()
    result = ts.cox_oakes(series(a=[*rainfall, 0], b=rainfall * 1000).rows, ["k"], "v")
    assert_rows_equal(result, [("a", 4, 10.0, expected), ("b", 4, 10_000.0, expected)])
