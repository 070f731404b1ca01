"""Star-schema reports that join the line item fact table to its dimensions.

Dimensions are filtered and column-pruned before the join. None has a broadcast hint, because all of them grow with the
business: adaptive query execution broadcasts those that are small at runtime and handles skew in the other joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import many_to_many_join
from millrace.operators.ranking import top_k, top_ranks
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table

URGENT_CONDITION = "o_orderpriority = '1-URGENT'"


def order_year_condition(first_year: int, last_year: int) -> str:
    """Build a predicate on the order year, written as a date range so it is pushed down to the Parquet scan."""
    return (
        f"o_orderdate >= '{first_year}-01-01' AND o_orderdate < '{last_year + 1}-01-01'"
    )


def star_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items in urgent orders for large parts from suppliers with a positive account balance."""
    line_items = load_table(spark, data_dir, "lineitem")
    for table, predicate, join_expr in (
        ("orders", URGENT_CONDITION, "l_orderkey = o_orderkey"),
        ("part", "p_size >= 30", "l_partkey = p_partkey"),
        ("supplier", "s_acctbal > 0", "l_suppkey = s_suppkey"),
    ):
        line_items = line_items.join(
            load_table(spark, data_dir, table).filter(predicate),
            F.expr(join_expr),
            "left_semi",
        )
    return line_items.agg(F.count("*").alias("line_count"))


def star_item_averages(
    spark: SparkSession,
    data_dir: str,
    year: int = 2001,
    segment: str = "BUILDING",
    k: int = 100,
) -> DataFrame:
    """Return the average quantity, price, discount and tax for the first `k` parts by part key.

    Includes line items ordered by `segment` in `year` where the order is urgent or the supplier has a positive balance.
    """
    customers = load_table(spark, data_dir, "customer").filter(
        F.col("c_mktsegment") == segment
    )
    orders = load_table(spark, data_dir, "orders").filter(
        order_year_condition(year, year)
    )
    line_items = (
        load_table(spark, data_dir, "lineitem")
        .join(
            orders.join(customers, F.expr("o_custkey = c_custkey"), "left_semi"),
            F.expr("l_orderkey = o_orderkey"),
        )
        .join(
            load_table(spark, data_dir, "supplier"),
            F.expr(f"l_suppkey = s_suppkey AND (s_acctbal > 0 OR {URGENT_CONDITION})"),
        )
    )
    averages = line_items.groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.avg("l_quantity").alias("avg_quantity"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_discount"),
        F.avg("l_tax").alias("avg_tax"),
    )
    return top_k(
        averages.join(load_table(spark, data_dir, "part"), "p_partkey", "left_semi"),
        ["p_partkey"],
        k,
    )


def yearly_sales_decline(
    spark: SparkSession, data_dir: str, year: int = 2000, k: int = 100
) -> DataFrame:
    """Return the `k` (brand, type) pairs with the largest year-over-year decline in quantity sold in `year`.

    Quantities are net of returns, and only declines of more than 10% are included.
    """
    orders = load_table(spark, data_dir, "orders").filter(
        order_year_condition(year - 1, year)
    )
    parts = load_table(spark, data_dir, "part").dropna(subset=["p_brand", "p_type"])
    line_items = load_table(spark, data_dir, "lineitem").join(
        orders, F.expr("l_orderkey = o_orderkey")
    )

    def net_sum_sql(measure: str, order_year: int) -> str:
        return f"sum(IF(l_returnflag = 'R', 0, coalesce({measure}, 0))) FILTER (WHERE year(o_orderdate) = {order_year})"

    by_brand_type = line_items.join(parts, F.expr("l_partkey = p_partkey")).groupBy(
        "p_brand", "p_type"
    )
    yearly_totals = by_brand_type.agg(
        F.expr(f"{net_sum_sql('l_quantity', year - 1)} AS prev_quantity"),
        F.expr(f"{net_sum_sql('l_quantity', year)} AS curr_quantity"),
        F.expr(
            f"{net_sum_sql('l_quantity', year)} - {net_sum_sql('l_quantity', year - 1)} AS quantity_diff"
        ),
        F.expr(
            f"{net_sum_sql('l_extendedprice', year)} - {net_sum_sql('l_extendedprice', year - 1)} AS amount_diff"
        ),
    )
    declines = yearly_totals.filter(
        "prev_quantity > 0 AND try_divide(curr_quantity, prev_quantity) < 0.9"
    )
    return top_k(declines, ["quantity_diff", "amount_diff", "p_brand", "p_type"], k)


def best_worst_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank parts by average revenue and join the best and worst `k` on rank.

    Only parts whose average revenue exceeds 90% of the average for untaxed line items are ranked.
    """
    avg_revenue = F.avg(F.expr("l_extendedprice * (1 - l_discount)"))
    line_items = load_table(spark, data_dir, "lineitem")
    baseline = line_items.filter("l_tax = 0").agg(avg_revenue).scalar()
    averages = (
        line_items.filter("l_partkey IS NOT NULL")
        .groupBy("l_partkey")
        .agg(avg_revenue.alias("revenue"))
    )
    items = checkpoint(
        averages.filter(F.col("revenue") > 0.9 * baseline).withColumn(
            "revenue", F.round("revenue", 4)
        )
    )
    parts = load_table(spark, data_dir, "part")

    def rank_parts(prefix: str, descending: bool) -> DataFrame:
        ranked = top_ranks(items, "revenue", k, "item_rank", descending).join(
            parts, F.expr("l_partkey = p_partkey")
        )
        return ranked.selectExpr(
            "item_rank", f"p_partkey AS {prefix}_partkey", f"p_name AS {prefix}_name"
        )

    pairs = many_to_many_join(
        rank_parts("best", descending=True),
        rank_parts("worst", descending=False),
        "item_rank",
    )
    return pairs.select(
        "item_rank", "best_partkey", "worst_partkey", "best_name", "worst_name"
    )
