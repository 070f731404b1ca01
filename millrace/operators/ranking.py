"""Top-k and min/max row selection, globally or per group. Each task reduces its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank: str | None = None
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a 1-based row number in the column `rank` if given."""
    top_df = df.orderBy(*order_by).limit(k)
    # The unpartitioned window is safe because it runs on at most `k` rows.
    return (
        top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
        if rank
        else top_df
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in the column `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only `k` rows per group and task before
    the shuffle, so the size of a group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def top_ranks(
    df: DataFrame, score_col: str, k: int, rank: str, descending: bool = True
) -> DataFrame:
    """Return all rows whose rank by non-null `score_col` is at most `k`. Ties share a rank and leave gaps.

    Only the top `k` distinct scores are ranked and broadcast, so tied rows are not shuffled, however many there are.
    """
    sort_order = F.desc(score_col) if descending else F.asc(score_col)
    top_scores_df = top_k(
        df.filter(F.isnotnull(score_col)).groupBy(score_col).count(), [sort_order], k
    )
    preceding_count = F.sum("count").over(
        Window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = top_scores_df.select(
        score_col, (F.zeroifnull(preceding_count) + 1).alias(rank)
    ).filter(F.col(rank) <= k)
    return df.join(F.broadcast(ranks_df), score_col).select(
        *df.columns, F.col(rank).cast("int")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest."""
    return _row_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key. Nulls sort lowest."""
    return _row_per_key(df, keys, order_by, F.min)


def _row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    """Select one row per key with `agg_func`. The remaining columns break ties, so task retries are deterministic."""
    tiebreaker_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tiebreaker_cols)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)
