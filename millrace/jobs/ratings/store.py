"""Maintain the current rating for each user and movie."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import max_row_per_key
from millrace.sources.datasets import load_table
from millrace.sources.mutations import upsert
from millrace.workspace import Workspace

RATING_KEY = ["user_id", "movie_id"]
RATING_VERSION_COLUMNS = ["rated_at", "rating", "genres"]
BATCH_START_DATES = (date(2023, 7, 1), date(2023, 10, 1))


def current_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the latest non-null `rating` per user and movie, breaking ties by highest rating."""
    non_null_ratings = rating_log.filter("rating IS NOT NULL").select(
        *RATING_KEY, "rated_at", "rating"
    )
    return max_row_per_key(non_null_ratings, RATING_KEY, ["rated_at", "rating"]).drop(
        "rated_at"
    )


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    batch_starts: Sequence[date] = BATCH_START_DATES,
    num_buckets: int = 16,
) -> DataFrame:
    """Load the initial ratings into a keyed table, upsert each later batch, and return each row with its `change_kind`."""
    table = (out or Workspace.fresh(spark)).table("current_ratings")
    rating_log = load_table(spark, data_dir, "ratings")
    rated_at = F.col("rated_at")
    is_initial_load = rated_at < batch_starts[0]
    batch_filters = [
        (rated_at >= start) & (rated_at < end) for start, end in pairwise(batch_starts)
    ]
    upsert(
        rating_log.filter(is_initial_load),
        table,
        RATING_KEY,
        RATING_VERSION_COLUMNS,
        num_buckets,
        replace=True,
    )
    for batch_filter in (*batch_filters, rated_at >= batch_starts[-1]):
        upserted = upsert(
            rating_log.filter(batch_filter), table, RATING_KEY, RATING_VERSION_COLUMNS
        )
    initial_keys = (
        rating_log.filter(is_initial_load)
        .select(*RATING_KEY, F.lit(True).alias("was_loaded"))
        .distinct()
    )
    change_kind = (
        F.when(is_initial_load, "kept")
        .when(F.col("was_loaded"), "replaced")
        .otherwise("inserted")
    )
    return upserted.join(initial_keys, RATING_KEY, "left").select(
        *upserted.columns, change_kind.alias("change_kind")
    )
