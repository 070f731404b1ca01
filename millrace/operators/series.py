"""Analysis of many daily time series in parallel.

A series has one value per key and date, so its length is bounded by the date range regardless of the raw row count.
This makes a window partitioned by key safe from skew. Lags are row-based: missing days are skipped, not filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column, record
from millrace.functions.nested import dot, let, sorted_percentile
from millrace.functions.times import week_ending_sunday

PERCENTILES = (10, 30, 50, 70, 90)

# Residual variance up to this fraction of the total is rounding noise, so the regression counts as a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TimeSeries:
    """A DataFrame with one non-null `value` per `key` and `date`."""

    rows: DataFrame
    key: str
    date: str
    value: str

    @classmethod
    def of_daily_maxima(
        cls, df: DataFrame, key: str, date: str, value: str
    ) -> TimeSeries:
        """Aggregate raw rows to the maximum non-null value per key and date."""
        daily_df = (
            df.filter(F.isnotnull(value))
            .groupBy(key, F.to_date(date).alias(date))
            .agg(F.max(value).alias(value))
        )
        return cls(daily_df, key, date, value)

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series key."""
        return Window.partitionBy(self.key)

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by the series key and ordered by date."""
        return self.whole.orderBy(self.date)

    def lag(self, offset: int) -> Column:
        """Return the value `offset` rows earlier, or later if `offset` is negative."""
        return F.lag(self.value, offset).over(self.in_order)


def build_rolling_examples(
    series: TimeSeries, window_size: int, offset: int, num_labels: int
) -> DataFrame:
    """Build forecasting examples of `window_size` values ending `offset` rows before the first of `num_labels` labels.

    Each includes its `history`, oldest first, and summary statistics of it. Only complete examples are returned.
    """
    history_window = series.in_order.rowsBetween(1 - window_size - offset, -offset)
    agg_funcs = {
        "hist_mean": F.avg,
        "hist_std": F.stddev_samp,
        "hist_min": F.min,
        "hist_max": F.max,
    }
    examples_df = series.rows.select(
        series.key,
        F.col(series.date).alias("pred_date"),
        F.collect_list(series.value).over(history_window).alias("history"),
        *[series.lag(-step).alias(f"label_{step}") for step in range(num_labels)],
        *[
            agg_func(series.value).over(history_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ],
    ).filter(f"size(history) = {window_size} AND label_{num_labels - 1} IS NOT NULL")
    percentiles = {
        f"p{percent}": sorted_percentile("_ascending", window_size, percent)
        for percent in PERCENTILES
    }
    return (
        examples_df.withColumn("_ascending", F.sort_array("history"))
        .withColumns(percentiles)
        .drop("_ascending")
    )


def count_holidays(
    start: ColumnOrName, num_days: int, holidays: Sequence[str]
) -> Column:
    """Count the holidays in the `num_days` days from `start`. Holidays are annual `MM-dd` or one-off `yyyy-MM-dd`."""
    holiday_codes = [int(holiday.replace("-", "")) for holiday in holidays]

    def is_holiday(day: Column) -> Column:
        month_day = F.month(day) * 100 + F.dayofmonth(day)
        return month_day.isin(holiday_codes) | (F.year(day) * 10_000 + month_day).isin(
            holiday_codes
        )

    return F.size(
        F.filter(F.sequence(start, F.date_add(start, num_days - 1)), is_holiday)
    )


def cumulative_to_delta_sql(source: str, key: str, date: str, total: str) -> str:
    """Return SQL for a view that adds `daily_change`, `latest_total` and `is_latest` to a series of running totals."""
    return f"""
        SELECT {key}, {date}, {total},
               {total} - lead({total}) OVER newest_first AS daily_change,
               first_value({total}) OVER newest_first AS latest_total,
               row_number() OVER newest_first = 1 AS is_latest
        FROM {source}
        WINDOW newest_first AS (PARTITION BY {key} ORDER BY {date} DESC)
    """


def resample_weekly(series: TimeSeries, output_col: str) -> TimeSeries:
    """Resample to Monday-to-Sunday weekly means, labelled by their Sunday as `week_end`."""
    by_week = series.rows.groupBy(
        series.key, week_ending_sunday(series.date).alias("week_end")
    )
    return TimeSeries(
        by_week.agg(F.avg(series.value).alias(output_col)),
        series.key,
        "week_end",
        output_col,
    )


def autocorrelation(series: TimeSeries, max_lag: int, least_values: int) -> DataFrame:
    """Compute `acf` and `pacf` at lags 1 to `max_lag` for non-constant series with at least `least_values` values."""
    correlations_df = _correlogram(series, max_lag, least_values).withColumn(
        "pacf", _yule_walker("acf")["pacf"]
    )
    per_lag_df = correlations_df.select(
        series.key, F.posexplode(F.arrays_zip("acf", "pacf"))
    )
    return per_lag_df.selectExpr(
        series.key, "pos + 1 AS lag_steps", "col.acf", "col.pacf"
    )


def forecast_autoregression(
    series: TimeSeries, order: int, horizon: int, least_values: int
) -> DataFrame:
    """Return Yule-Walker coefficients `phi_k` and forecasts `forecast_k`, skipping short or constant series."""
    model_df = _correlogram(series, order, least_values).withColumn(
        "phi", _yule_walker("acf")["phi"]
    )
    extended_history = F.aggregate(
        F.array_repeat(F.lit(0), horizon),
        F.col("recent"),
        lambda acc, _: F.array_prepend(acc, dot("phi", acc)),
    )
    return model_df.withColumn("extended", extended_history).selectExpr(
        series.key,
        "last_date",
        *[f"phi[{k - 1}] AS phi_{k}" for k in range(1, order + 1)],
        *[
            f"mean + extended[{horizon - k}] AS forecast_{k}"
            for k in range(1, horizon + 1)
        ],
    )


def seasonal_decompose(series: TimeSeries, period: int) -> DataFrame:
    """Decompose each series of at least two periods into additive `trend`, `seasonal` and `residual` components.

    The trend is a centred moving average over one period; for an even period the two endpoints get half weight. It is
    computed from differences of a cumulative sum, so its cost does not depend on the period.
    """
    half_period = period // 2
    cumulative_df = series.rows.select(
        series.key,
        series.date,
        F.col(series.value).alias("observed"),
        F.sum(series.value)
        .over(series.in_order.rowsBetween(Window.unboundedPreceding, 0))
        .alias("total"),
        ((F.row_number().over(series.in_order) - 1) % period).alias("phase"),
        F.count("*").over(series.whole).alias("length"),
    ).filter(F.col("length") >= 2 * period)

    def lead(column: str, offset: int) -> Column:
        return F.lead(column, offset).over(series.in_order)

    window_sum = (
        lead("total", half_period)
        - lead("total", -half_period)
        + lead("observed", -half_period)
    )
    if period % 2 == 0:
        window_sum = (
            window_sum
            - (lead("observed", -half_period) + lead("observed", half_period)) / 2
        )
    phase_window = Window.partitionBy(series.key, "phase")
    effects_df = cumulative_df.withColumn("trend", window_sum / period).withColumns(
        {
            "effect": F.avg(F.expr("observed - trend")).over(phase_window),
            "repeats": F.count("*").over(phase_window),
        }
    )
    mean_effect = F.sum(F.expr("effect / repeats")).over(series.whole) / period
    return effects_df.withColumn("seasonal", F.col("effect") - mean_effect).selectExpr(
        series.key,
        series.date,
        "observed",
        "trend",
        "seasonal",
        "observed - trend - seasonal AS residual",
    )


def dickey_fuller(series: TimeSeries, least_values: int) -> DataFrame:
    """Regress each series' first differences on its lagged values. Return `num_steps`, `slope` and its t-statistic."""
    differences_df = series.rows.select(
        series.key,
        series.lag(1).alias("level"),
        (F.col(series.value) - series.lag(1)).alias("step"),
    )
    regression_df = differences_df.groupBy(series.key).agg(
        F.expr("count(step) AS num_steps"),
        F.expr("IF(min(level) < max(level), regr_slope(step, level), NULL) AS slope"),
        F.expr("regr_sxx(step, level) AS sxx"),
        F.expr("regr_syy(step, level) AS syy"),
    )
    residual_ss = F.expr("syy - slope * slope * sxx")
    standard_error = F.sqrt(F.try_divide(residual_ss, F.expr("(num_steps - 2) * sxx")))
    statistic = F.when(
        residual_ss > PERFECT_FIT_TOLERANCE * F.col("syy"),
        F.try_divide("slope", standard_error),
    )
    eligible_df = regression_df.filter(F.col("num_steps") >= least_values - 1)
    return eligible_df.select(
        series.key, "num_steps", "slope", statistic.alias("df_statistic")
    )


def cox_oakes(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the count, mean and Cox-Oakes statistic (near 0 for exponential data) of each key's positive values.

    With y = x / mean, the sum of (1 - y) ln y equals -n cov(x, ln x) / mean, so a single aggregation is enough.
    """
    count, mean = F.count("*"), F.avg(value)
    statistic = count * (1 - F.covar_pop(value, F.ln(value)) / mean)
    positive_df = df.filter(F.col(value) > 0)
    return positive_df.groupBy(*keys).agg(
        count.alias("values"), mean.alias("mean_value"), statistic.alias("cox_oakes")
    )


def _correlogram(series: TimeSeries, max_lag: int, least_values: int) -> DataFrame:
    """Compute each series' `mean`, `acf` from lag 1, `last_date` and `recent` mean-centred values, newest first."""
    with_mean_df = series.rows.withColumn(
        "mean", F.avg(series.value).over(series.whole)
    )
    lagged_df = with_mean_df.withColumns(
        {f"_back_{k}": series.lag(k) - F.col("mean") for k in range(max_lag + 1)}
    )
    stats_df = lagged_df.groupBy(series.key).agg(
        F.max("mean").alias("mean"),
        F.max(series.date).alias("last_date"),
        F.array(*[F.max_by(f"_back_{k}", series.date) for k in range(max_lag)]).alias(
            "recent"
        ),
        F.array(
            *[
                F.expr(f"coalesce(sum(_back_0 * _back_{k}), 0)")
                for k in range(1, max_lag + 1)
            ]
        ).alias("products"),
        F.expr("sum(_back_0 * _back_0) AS squares"),
        (
            (F.count("*") >= least_values) & (F.min(series.value) < F.max(series.value))
        ).alias("usable"),
    )
    return stats_df.filter("usable").withColumn(
        "acf", F.expr("transform(products, product -> product / squares)")
    )


def _yule_walker(acf: ColumnOrName) -> Column:
    """Run the Durbin-Levinson recursion to get the AR coefficients `phi` and partial autocorrelations `pacf`."""
    acf = as_column(acf)

    def increment_order(state: Column, correlation: Column) -> Column:
        phi = state["phi"]
        reversed_phi = F.reverse(state["phi"])
        return let(
            F.try_divide(correlation - dot(reversed_phi, acf), 1 - dot(phi, acf)),
            lambda reflection: record(
                phi=F.concat(
                    F.zip_with(phi, reversed_phi, lambda x, y: x - reflection * y),
                    F.array(reflection),
                ),
                pacf=F.concat(state["pacf"], F.array(reflection)),
            ),
        )

    empty_array = F.array().cast("array<double>")
    return F.aggregate(acf, record(phi=empty_array, pacf=empty_array), increment_order)
