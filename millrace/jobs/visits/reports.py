"""Reports over the nested export of site visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nested import array_length
from millrace.functions.times import parse_compact_date
from millrace.operators.aggregates import find_duplicate_keys
from millrace.operators.ranking import top_k
from millrace.operators.reshape import unnest
from millrace.sources.catalog import (
    define_view,
    read_partitions,
    replace_partitioned_table,
    replace_table,
)
from millrace.sources.datasets import load_table, table_sql_reference
from millrace.workspace import Workspace

# The outer explodes emit a null name so that purchases without products are retained. Names are limited to ten before
# aggregation and counted separately, so no task holds all the product names of one purchase.
LARGE_TRANSACTIONS_QUERY = """
    WITH ordered AS (
        SELECT DISTINCT full_visitor_id, visit_id, visit_date, totals.total_transaction_revenue / 1e6 AS revenue,
               product.product_name AS name
        FROM {visits}
        LATERAL VIEW OUTER explode(
            filter(arrays_zip(hits.transaction_id, hits.products), hit -> hit.transaction_id IS NOT NULL)) AS purchase
        LATERAL VIEW OUTER explode(purchase.products) AS product
        WHERE currency_code = 'USD' AND totals.total_transaction_revenue > {least_millionths}),
    parts AS (
        SELECT * EXCEPT (name), int(name IS NOT NULL) AS counted, string(NULL) AS listed FROM ordered
        UNION ALL
        SELECT * EXCEPT (name, place), 0, name FROM (
            SELECT *, row_number() OVER (
                PARTITION BY full_visitor_id, visit_id, visit_date, revenue ORDER BY name NULLS LAST) AS place
            FROM ordered)
        WHERE place <= 10)
    SELECT full_visitor_id, visit_id, visit_date, revenue, sum(counted) AS num_products,
           listagg(listed, ',') WITHIN GROUP (ORDER BY listed) AS products_ordered
    FROM parts GROUP BY ALL
"""


def sessions_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    start_date: date = date(2017, 1, 1),
) -> DataFrame:
    """Write visits to a table partitioned by date and clustered by country and visitor.

    Returns daily visit and transaction counts from `start_date` onward.
    """
    table = (out or Workspace.fresh(spark)).table("visits_by_date")
    visits = load_table(spark, data_dir, "web_sessions").withColumn(
        "session_date", parse_compact_date("visit_date")
    )
    replace_partitioned_table(
        visits, table, "session_date", cluster_by=["country", "full_visitor_id"]
    )
    transaction_count = array_length(F.array_compact("hits.transaction_id"))
    by_date = read_partitions(spark, table, first=start_date).groupBy("session_date")
    return by_date.agg(
        F.count("*").alias("visits"),
        F.sum(transaction_count).alias("total_transactions"),
    )


def top_products_by_visitors(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 10
) -> DataFrame:
    """Write the top `k` products by distinct visitor count to a table."""
    out = out or Workspace.fresh(spark)
    impressions = unnest(
        load_table(spark, data_dir, "web_sessions"),
        shown="hits.products",
        product_name="shown.product_name",
    )
    product_visits = (
        impressions.filter("product_name IS NOT NULL")
        .select("product_name", "full_visitor_id", "visit_id")
        .distinct()
    )
    product_counts = product_visits.groupBy("product_name").agg(
        F.count_distinct("full_visitor_id").alias("visitors"),
        F.count("*").alias("visits"),
    )
    top_products = top_k(
        product_counts, [F.desc("visitors"), "product_name"], k, "product_rank"
    )
    return replace_table(top_products, out.table("top_products"))


def large_transactions_view(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    threshold_usd: int = 1000,
) -> DataFrame:
    """Create a loss prevention view of purchases above `threshold_usd`, with their first ten product names."""
    out = out or Workspace.fresh(spark)
    visits_table = table_sql_reference(data_dir, "web_sessions")
    query = LARGE_TRANSACTIONS_QUERY.format(
        visits=visits_table, least_millionths=threshold_usd * 1_000_000
    )
    return define_view(
        spark,
        out.table("large_transactions"),
        query,
        f"Purchases above {threshold_usd} USD, for review",
    )


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visit keys, distinguishing exact duplicates from conflicting rows."""
    visits = load_table(spark, data_dir, "web_sessions")
    return find_duplicate_keys(
        visits,
        ["full_visitor_id", "visit_id"],
        {"visit_date": ("first_date", "last_date")},
    )
