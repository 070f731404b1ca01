"""Analysis of arrival delay against departure delay, used to decide whether to cancel a meeting."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_split
from millrace.functions.numeric import label_ranges
from millrace.jobs.flights.records import (
    CANCEL_THRESHOLD,
    ON_TIME_CONDITION,
    day_split,
    is_train_day,
)
from millrace.ml.metrics import rmse
from millrace.operators.aggregates import (
    bayes_posterior,
    conditional_rate,
    contingency_table,
    correlations,
    equal_frequency_counts,
    exact_quantiles,
)
from millrace.operators.custom import MergeableAggregate, combine_by_key, grouped_apply
from millrace.operators.joins import with_totals
from millrace.operators.ranking import min_row_per_key, top_k_per_group
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

# Upper edges of the decision table's bins, in miles and minutes. Bins are labelled by upper edge, or 9999 if unbounded.
DISTANCE_EDGES = [368, 575, 838, 1218]
DELAY_EDGES = list(range(11, 20))
OPEN_BIN = 9999

# Z-score of the 70th percentile of a normal distribution.
NORMAL_70TH_PERCENTILE = 0.52

CARRIER_DAY_KEY = ["fl_date", "carrier"]


def top_airport_delays(flights: DataFrame, num_airports: int = 10) -> DataFrame:
    """Return, per day and carrier, the mean delays of flights into its busiest airports that also have departures."""
    movements = flights.selectExpr(
        *CARRIER_DAY_KEY,
        "stack(2, origin, 0, NULL, NULL, dest, 1, dep_delay, arr_delay) AS (airport, arrival, dep_delay, arr_delay)",
    )
    delay_cols = ["dep_delay", "arr_delay"]
    per_airport = movements.groupBy(*CARRIER_DAY_KEY, "airport").agg(
        F.count("*").alias("traffic"),
        F.sum("arrival").alias("arrivals"),
        *[
            F.expr(f"{agg_func}({column}) AS {agg_func}_{column}")
            for column in delay_cols
            for agg_func in ("sum", "count")
        ],
    )
    eligible_airports = per_airport.where("arrivals > 0 AND arrivals < traffic")
    top_airports = top_k_per_group(
        eligible_airports, CARRIER_DAY_KEY, [F.desc("traffic"), "airport"], num_airports
    )
    return top_airports.groupBy(*CARRIER_DAY_KEY).agg(
        F.sum("arrivals").alias("num_flights"),
        *[
            F.expr(
                f"try_divide(sum(sum_{column}), sum(count_{column})) AS mean_{column}"
            )
            for column in delay_cols
        ],
    )


def delays_at_top_airports(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    per_group: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    per_group_schema: str | None = None,
    aggregate: MergeableAggregate | None = None,
) -> DataFrame:
    """Export the daily mean delays at each carrier's ten busiest airports.

    If given, `per_group` is applied to each (day, carrier) group instead, with output schema `per_group_schema`. Each
    group must fit in one task. For larger groups pass a mergeable `aggregate`, whose result is the `summary` column.
    """
    out = out or Workspace.fresh(spark)
    flights = load_table(spark, data_dir, "flights")
    summary = top_airport_delays(flights)
    if per_group:
        summary = grouped_apply(
            flights,
            CARRIER_DAY_KEY,
            per_group,
            per_group_schema or summary.schema.toNullable(),
        )
    elif aggregate:
        summary = combine_by_key(flights, CARRIER_DAY_KEY, aggregate, "summary")
    summary = checkpoint(summary)
    export(summary, out.folder("top_airport_delays"), "csv")
    return summary


def cancel_decision_table(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Export, per distance bin, the lowest departure delay bin with an on-time rate below 70% on training days."""
    out = out or Workspace.fresh(spark)
    flights = _load_flights_with_delays(spark, data_dir).where(
        is_train_day() & F.isnotnull("distance")
    )
    binned = flights.withColumns(
        {
            "dist_bin": label_ranges(
                "distance", DISTANCE_EDGES, [*DISTANCE_EDGES, OPEN_BIN]
            ),
            "delay_bin": label_ranges(
                "dep_delay", DELAY_EDGES, [*DELAY_EDGES, OPEN_BIN]
            ),
        }
    )
    rates = conditional_rate(
        binned,
        ["dist_bin", "delay_bin"],
        F.expr(ON_TIME_CONDITION),
        ("num_flights", "met", "ontime_rate"),
    )
    below_threshold = rates.where(
        F.expr("num_flights > 10") & (F.col("ontime_rate") < CANCEL_THRESHOLD)
    ).drop("met")
    decisions = checkpoint(
        min_row_per_key(below_threshold, ["dist_bin"], ["delay_bin"])
    )
    export(decisions, out.folder("cancel_decisions"), "csv")
    return decisions


def delay_contingency(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = range(10, 21)
) -> DataFrame:
    """Return the confusion matrix of the rule "cancel if dep_delay >= threshold" for each split and threshold."""
    flights = _load_flights_with_delays(spark, data_dir).withColumn(
        "data_split", day_split()
    )
    counts = contingency_table(
        flights, ["data_split"], "dep_delay", thresholds, F.expr(ON_TIME_CONDITION)
    )
    return counts.withColumnsRenamed(
        {
            "below_true": "correct_nocancel",
            "below_false": "wrong_nocancel",
            "rest_true": "wrong_cancel",
            "rest_false": "correct_cancel",
        }
    )


def arrival_delay_distribution(
    spark: SparkSession, data_dir: str, more_than: int = 370
) -> DataFrame:
    """Return the arrival delay's mean, stddev and two 70th percentile estimates for each frequent departure delay."""
    groups = _load_flights_with_delays(spark, data_dir).groupBy("dep_delay")
    mean = F.avg("arr_delay")
    stddev = F.stddev_samp("arr_delay")
    return groups.agg(
        F.count("*").alias("num_flights"),
        mean.alias("mean_arr_delay"),
        stddev.alias("stddev_arr_delay"),
        (mean + NORMAL_70TH_PERCENTILE * stddev).alias("normal_bound"),
        F.percentile_approx("arr_delay", 70 / 101, 2000).alias("quantile_arr_delay"),
    ).where(F.col("num_flights") > more_than)


def arrival_delay_deciles(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Return the exact arrival delay deciles, from 0 (minimum) to 10 (maximum), for each frequent departure delay."""
    deciles = exact_quantiles(
        _load_flights_with_delays(spark, data_dir), ["dep_delay"], "arr_delay", 10
    )
    return deciles.where(F.col("rows") > more_than).withColumnsRenamed(
        {"rows": "num_flights", "boundary": "decile"}
    )


def ontime_posterior(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Return the prior, likelihood and posterior of an on-time arrival for each frequent departure delay."""
    posterior = bayes_posterior(
        load_table(spark, data_dir, "flights"),
        ["dep_delay"],
        F.expr(ON_TIME_CONDITION),
        more_than,
    )
    return posterior.withColumnsRenamed(
        {"rows": "num_flights", "matches": "num_ontime"}
    )


def equal_frequency_bins(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Return approximate quantile bins of distance and departure delay, with the exact flight count of each bin."""
    counts = equal_frequency_counts(
        load_table(spark, data_dir, "flights"),
        {"distance": 0.02, "dep_delay": 0.05},
        num_bins,
    )
    return counts.withColumnRenamed("rows", "num_flights")


def airport_ratio_correlations(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Correlate mean taxi time per mile and mean delay per taxi minute with the on-time rate across busy origins."""
    ratios = {
        "taxi_per_mile": F.try_divide("taxi_out", "distance"),
        "delay_per_taxi": F.try_divide("dep_delay", "taxi_out"),
    }
    flights = load_table(spark, data_dir, "flights").where("arr_delay IS NOT NULL")
    origin_stats = flights.groupBy("origin").agg(
        F.count("*").alias("flights"),
        F.expr(f"avg(int({ON_TIME_CONDITION})) AS ontime_rate"),
        *[F.avg(ratio).alias(name) for name, ratio in ratios.items()],
    )
    busy_origins = origin_stats.where(F.col("flights") > more_than)
    return correlations(busy_origins, list(ratios), "ontime_rate").withColumnRenamed(
        "rows", "num_airports"
    )


def delay_slope_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit `arr_delay = alpha * dep_delay` on 80% of the days, and report the RMSE of each split."""
    split = hash_split("fl_date", {"train": 8, "eval": 2})
    flights = _load_flights_with_delays(spark, data_dir).select(
        split.alias("data_split"), "dep_delay", "arr_delay"
    )
    train = flights.where("data_split = 'train'")
    slope = train.selectExpr(
        "try_divide(sum(arr_delay * dep_delay), sum(dep_delay * dep_delay)) AS alpha"
    )
    error = rmse("arr_delay", F.expr("alpha * dep_delay"))
    splits = with_totals(flights, slope).groupBy("data_split", "alpha")
    return splits.agg(F.count("*").alias("num_flights"), error.alias("rmse"))


def _load_flights_with_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights").where(
        "dep_delay IS NOT NULL AND arr_delay IS NOT NULL"
    )
