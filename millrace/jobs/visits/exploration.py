"""Exploratory queries on site visits: visitor counts, page views and products purchased together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nested import max_value_for_index, select_array_fields
from millrace.functions.text import first_match
from millrace.functions.times import parse_compact_date
from millrace.operators.aggregates import first_values, rank_rows
from millrace.operators.reshape import unnest
from millrace.sources.datasets import load_table

DIMENSION_INDEXES = {"article": 10, "category": 7}


def visit_hits_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten to one row per hit, with site section and custom dimensions, for tools that cannot read nested data."""
    hits = unnest(load_table(spark, data_dir, "web_sessions"), offsets=True, hit="hits")
    return hits.select(
        "full_visitor_id",
        "visit_id",
        parse_compact_date("visit_date").alias("session_date"),
        "hit_offset",
        "hit.hit_type",
        F.lower(first_match("hit.page_path", r"\A/([^/]+)/")).alias("section"),
        *[
            max_value_for_index(
                "hit.custom_dimensions", "dim_index", index, "dim_value"
            ).alias(name)
            for name, index in DIMENSION_INDEXES.items()
        ],
    )


def visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of visitors, buyers and visits per country."""
    by_country = load_table(spark, data_dir, "web_sessions").groupBy("country")
    return by_country.agg(
        F.count_distinct("full_visitor_id").alias("visitors"),
        F.expr(
            "count(DISTINCT full_visitor_id) FILTER (WHERE totals.transactions > 0) AS buyers"
        ),
        F.count_distinct("full_visitor_id", "visit_id").alias("visits"),
    )


def page_popularity(
    spark: SparkSession, data_dir: str, path_like: str = "/%"
) -> DataFrame:
    """Count views of pages whose path matches a LIKE pattern, and rank the pages by views within each country."""
    hits = unnest(
        load_table(spark, data_dir, "web_sessions"),
        hit=select_array_fields("hits", "hit_type", "page_path"),
    )
    page_hits = hits.filter(
        F.expr("hit.hit_type = 'PAGE'") & F.col("hit.page_path").like(path_like)
    )
    view_counts = page_hits.groupBy("country", "hit.page_path").agg(
        F.count("*").alias("views")
    )
    return rank_rows(view_counts, ["country"], "views", "country_rank")


def transaction_products(
    spark: SparkSession, data_dir: str, shown: int = 10
) -> DataFrame:
    """Return one row per transaction, with its distinct product count and the first `shown` product names."""
    hits = select_array_fields("hits", "transaction_id", "products")
    hit_products = unnest(
        load_table(spark, data_dir, "web_sessions"), hit=hits, product="hit.products"
    )
    line_items = hit_products.select(
        "hit.transaction_id", "product.product_name"
    ).dropna()
    return first_values(line_items, ["transaction_id"], "product_name", shown).toDF(
        "transaction_id", "num_products", "product_names"
    )
