"""Customer spending reports and features for predicting customer value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_split
from millrace.functions.numeric import rounded_ratio
from millrace.jobs.sales.star import order_year_condition
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace


def daily_sales(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the total quantity ordered (`size`) and `revenue` per customer and `day`."""
    by_order = line_items.filter("l_quantity > 0").groupBy(
        F.col("l_orderkey").alias("o_orderkey")
    )
    totals = by_order.agg(
        F.sum("l_quantity").alias("size"),
        F.sum(F.zeroifnull("l_extendedprice")).alias("revenue"),
    )
    valid_orders = orders.selectExpr(
        "o_orderkey", "o_custkey AS customer_id", "date(o_orderdate) AS day"
    ).dropna()
    by_customer_day = totals.join(valid_orders, "o_orderkey").groupBy(
        "customer_id", "day"
    )
    return by_customer_day.agg(
        F.sum("size").alias("size"), F.sum("revenue").alias("revenue")
    )


def customer_value_features(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    cutoff: date = date(2000, 9, 1),
    horizon_months: int = 3,
) -> DataFrame:
    """Store recency, frequency and monetary features as of `cutoff`, labelled with total revenue up to the horizon."""
    out = out or Workspace.fresh(spark)
    daily_totals = daily_sales(
        load_table(spark, data_dir, "lineitem"), load_table(spark, data_dir, "orders")
    )
    daily_totals = replace_table(daily_totals, out.table("daily_sales"))
    cutoff_filter = f"FILTER (WHERE day <= DATE '{cutoff}')"
    in_horizon = daily_totals.filter(
        F.col("day") < F.add_months(F.lit(cutoff), horizon_months)
    )
    customer_stats = in_horizon.groupBy("customer_id").agg(
        F.expr(f"count(*) {cutoff_filter} AS n_purchases"),
        F.expr(f"avg(size) {cutoff_filter} AS avg_purchase_size"),
        F.expr(f"avg(revenue) {cutoff_filter} AS avg_purchase_revenue"),
        F.expr(f"datediff(max(day) {cutoff_filter}, min(day)) AS customer_age"),
        F.expr(
            f"datediff(DATE '{cutoff}', max(day) {cutoff_filter}) AS days_since_last_purchase"
        ),
        F.sum("revenue").alias("target_value"),
    )
    customers = load_table(spark, data_dir, "customer")
    customer_nations = customers.selectExpr(
        "c_custkey AS customer_id", "c_nationkey AS nation_key"
    )
    features = customer_nations.join(
        customer_stats.filter("n_purchases > 0"), "customer_id", "right"
    )
    split = hash_split("customer_id", {"TRAIN": 8, "TEST": 1, "VALIDATE": 1})
    return replace_table(
        features.withColumn("data_split", split), out.table("customer_value_features")
    )


def customer_period_change(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Return each customer's spending in `year` and the previous year, and the change. Sums use integer cents."""
    orders = load_table(spark, data_dir, "orders").filter(
        order_year_condition(year - 1, year)
    )
    cents_expr = "bigint(CAST(o_totalprice AS decimal(18, 2)) * 100)"
    spending = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.expr(
            f"sum({cents_expr}) FILTER (WHERE year(o_orderdate) < {year}) AS before"
        ),
        F.expr(f"sum({cents_expr}) FILTER (WHERE year(o_orderdate) = {year}) AS after"),
    )
    customers = load_table(spark, data_dir, "customer").select("c_custkey")
    prev_cents = F.zeroifnull("before")
    curr_cents = F.zeroifnull("after")
    return customers.join(spending, "c_custkey", "left").select(
        "c_custkey",
        (prev_cents / 100).alias(f"total_{year - 1}"),
        (curr_cents / 100).alias(f"total_{year}"),
        ((curr_cents - prev_cents) / 100).alias("amount_change"),
        rounded_ratio(100 * (curr_cents - prev_cents), prev_cents).alias(
            "percent_change"
        ),
    )
