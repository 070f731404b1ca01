"""Feature engineering for multiple daily closing-price series."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.ml.metrics import rmse
from millrace.operators.features import class_balance
from millrace.operators.joins import lookup_join
from millrace.operators.series import TimeSeries, resample_weekly


def build_trend_features(closes: TimeSeries, threshold: float = 0.01) -> DataFrame:
    """Build lag, trend and relative-price features, labelled by how the next close moves relative to the market.

    `direction` is "UP" or "DOWN" when the relative change differs by more than `threshold` from that day's mean over
    all series, and "STAY" otherwise.
    """
    close = F.col(closes.value)
    prior_window = closes.in_order.rowsBetween(-5, -1)
    features = closes.rows.withColumns(
        {
            "prev_close": closes.lag(1),
            "trend_3_day": _trend_sign(closes),
            "min_prior_5": F.try_divide(F.min(close).over(prior_window), close),
            "avg_prior_5": F.try_divide(F.avg(close).over(prior_window), close),
            "scaled_change": F.try_divide(closes.lag(-1) - close, close),
        }
    )
    market_returns = features.groupBy(closes.date).agg(
        F.avg("scaled_change").alias("market_change")
    )
    excess_return = F.col("scaled_change") - F.col("market_change")
    direction = (
        F.when(excess_return < -threshold, "DOWN")
        .when(excess_return > threshold, "UP")
        .when(excess_return.isNotNull(), "STAY")
    )
    return lookup_join(features, market_returns, [closes.date]).select(
        *features.columns, direction.alias("direction")
    )


def weekly_returns(closes: TimeSeries, weeks: int = 20) -> DataFrame:
    """Compute weekly mean closes, week-over-week log returns, and the rolling mean and stddev of `weeks` returns."""
    weekly = resample_weekly(closes, "mean_close")
    is_consecutive_week = (
        F.datediff(weekly.date, F.lag(weekly.date).over(weekly.in_order)) == 7
    )
    log_return = F.ln(weekly.value) - F.ln(weekly.lag(1))
    returns = weekly.rows.withColumn(
        "weekly_return", F.when(is_consecutive_week, log_return)
    )
    rolling_window = (
        Window.partitionBy(weekly.key, F.isnull("weekly_return"))
        .orderBy(weekly.date)
        .rowsBetween(1 - weeks, 0)
    )
    is_window_full = F.count("weekly_return").over(rolling_window) == weeks
    return returns.withColumns(
        {
            "rolling_mean": F.when(
                is_window_full, F.avg("weekly_return").over(rolling_window)
            ),
            "rolling_std": F.when(
                is_window_full, F.stddev_samp("weekly_return").over(rolling_window)
            ),
        }
    )


def compute_direction_distribution(closes: TimeSeries) -> DataFrame:
    """Return the class distribution of `direction`. The highest `percent` is the majority-class baseline accuracy."""
    return class_balance(
        build_trend_features(closes).filter("direction IS NOT NULL"), "direction"
    )


def fit_close_regression(closes: TimeSeries) -> DataFrame:
    """Per series, regress the close on the previous close and the trend, without an intercept.

    `prev_close_weight` and `trend_weight` are fitted on the first 80% of each series. The rest is held out to compute
    the model's `rmse` and the `naive_rmse` of a baseline that predicts the previous close.
    """
    row_number = F.row_number().over(closes.in_order)
    examples = closes.rows.select(
        closes.key,
        F.col(closes.value).alias("y"),
        closes.lag(1).alias("a"),
        _trend_sign(closes).alias("b"),
        (5 * row_number <= 4 * F.count("*").over(closes.whole)).alias("is_train"),
    ).filter("a IS NOT NULL")
    sums = examples.withColumns(
        {
            u + v: F.expr(f"sum(IF(is_train, {u} * {v}, 0))").over(closes.whole)
            for u, v in product("aby", "ab")
        }
    )
    fitted = sums.selectExpr(
        "*",
        "try_divide(ya * bb - yb * ab, aa * bb - ab * ab) AS prev_close_weight",
        "try_divide(yb * aa - ya * ab, aa * bb - ab * ab) AS trend_weight",
    )
    held_out = fitted.filter("NOT is_train").groupBy(
        closes.key, "prev_close_weight", "trend_weight"
    )
    prediction = F.expr("prev_close_weight * a + trend_weight * b")
    return held_out.agg(
        rmse("y", prediction).alias("rmse"), rmse("y", "a").alias("naive_rmse")
    )


def _trend_sign(closes: TimeSeries) -> Column:
    """Return 1 if at least two of the three changes between the previous four closes are increases, otherwise -1."""
    num_increases = sum(
        F.when(closes.lag(offset) > closes.lag(offset + 1), 1).otherwise(0)
        for offset in (1, 2, 3)
    )
    return F.when(num_increases >= 2, 1).otherwise(-1)
