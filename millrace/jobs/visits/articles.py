"""Article dwell times, and recommendations that use them as implicit feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import record
from millrace.functions.nested import max_value_for_index, select_array_fields
from millrace.ml.factorization import factorize
from millrace.ml.matching import top_matches
from millrace.plans.lineage import checkpoint
from millrace.plans.shaping import with_column_computed_once
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

ARTICLE_DIMENSION_INDEX = 10

# Confidence grows with the log of dwell time in seconds, which limits the effect of tabs left open.
CONFIDENCE_EXPR = "5 * ln(2 + sum(time_on_page) / 1000)"


def dwell_times(visits: DataFrame) -> DataFrame:
    """Compute the milliseconds from each article view to the next page view within the same visit row."""
    hits = F.transform(
        select_array_fields(
            "hits", "hit_number", "hit_time", "hit_type", "custom_dimensions"
        ),
        lambda hit, position: record(
            time=F.when(hit["hit_type"] == "PAGE", hit["hit_time"]),
            position=position,
            hit_number=hit["hit_number"],
            content_id=max_value_for_index(
                hit["custom_dimensions"],
                "dim_index",
                ARTICLE_DIMENSION_INDEX,
                "dim_value",
            ),
        ),
    )
    visits_with_pages = with_column_computed_once(
        visits,
        "pages",
        F.sort_array(F.filter(hits, lambda hit: hit["time"].isNotNull())),
    )
    page_views = visits_with_pages.selectExpr(
        "full_visitor_id", "visit_id", "pages", "posexplode(pages) AS (place, page)"
    ).selectExpr(
        "full_visitor_id",
        "visit_id",
        "page.hit_number",
        "page.content_id",
        "get(pages, place + 1).time - page.time AS time_on_page",
    )
    return page_views.dropna(subset=["content_id", "time_on_page"])


def article_dwell_time(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Write the dwell time of each article view to a table and export it as CSV."""
    out = out or Workspace.fresh(spark)
    article_views = replace_table(
        dwell_times(load_table(spark, data_dir, "web_sessions")),
        out.table("article_dwell_times"),
    )
    export(article_views, out.folder("article_dwell_times"), "csv")
    return article_views


def article_recommendations(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 3
) -> DataFrame:
    """Run matrix factorization on dwell times, and export the factors and each visitor's top `k` articles."""
    out = out or Workspace.fresh(spark)
    article_views = dwell_times(load_table(spark, data_dir, "web_sessions")).filter(
        "time_on_page > 0"
    )
    interactions = checkpoint(
        article_views.groupBy("full_visitor_id", "content_id").agg(
            F.expr(CONFIDENCE_EXPR).alias("confidence")
        )
    )
    factors = factorize(
        interactions,
        *interactions.columns,
        rank=10,
        iterations=10,
        penalty=0.1,
        implicit=True
    )
    export(factors.rows, out.folder("models/visitor_factors"), "parquet")
    export(factors.columns, out.folder("models/article_factors"), "parquet")
    recommendations = top_matches(factors.rows, factors.columns, k)
    output_dir = out.folder("article_recommendations")
    export(
        recommendations.selectExpr(
            "full_visitor_id", "rank AS rec_rank", "content_id", "score"
        ),
        output_dir,
        "parquet",
    )
    return spark.read.parquet(output_dir)
