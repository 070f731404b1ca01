"""Content-based recommendations from item features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.nested import array_sum
from millrace.ml.matching import top_matches
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import number_rows
from millrace.operators.ranking import top_k_per_group
from millrace.plans.lineage import checkpoint


def recommend_by_content(
    ratings: DataFrame, items: DataFrame, user_col: str, item_col: str, k: int
) -> DataFrame:
    """Return each user's top `k` unrated items as `(user_col, item_col, score, rank)`, breaking ties by lowest item id.

    `ratings` has one `rating` per user and item, and `items` has a sorted array of distinct `features` per item. A
    user's weight for a feature is the sum of their ratings of items with that feature. An item's score is the sum of
    its feature weights divided by the user's total weight.

    Items with identical features have the same score, so only the first `k` unrated items in each such group can reach
    the top `k`. Each of those is among the group's first `k` items, or at most `k` positions after an item the user has
    rated. Only these two candidate sets are scored, which avoids scoring the full catalogue for every user.
    """
    indexed = checkpoint(
        number_rows(
            items.select(item_col, "features"), [item_col], "place", keys=["features"]
        )
    )
    rated = lookup_join(ratings, indexed, [item_col], how="inner")
    weights = rated.select(
        user_col, "rating", F.explode("features").alias("feature")
    ).groupBy(user_col, "feature")
    weights = weights.agg(F.sum("rating").cast("double").alias("weight")).groupBy(
        user_col
    )
    vector = F.map_from_entries(F.collect_list(F.struct("feature", "weight")))
    profiles = checkpoint(
        weights.agg(vector.alias("vector"), F.sum("weight").alias("total")).filter(
            "total > 0"
        )
    )

    indicators = F.map_from_arrays(
        "features", F.array_repeat(F.lit(1.0), F.size("features"))
    )
    head_items = indexed.filter(F.col("place") <= k).select(
        item_col, indicators.alias("vector")
    )
    head_matches = top_matches(
        profiles.drop("total"), head_items, k, excluded=ratings
    ).select(user_col, item_col)

    next_positions = rated.selectExpr(
        user_col, "features", f"explode(sequence(place + 1, place + {k})) AS place"
    )
    successors = lookup_join(
        next_positions.filter(F.col("place") > k),
        indexed,
        ["features", "place"],
        how="inner",
    )
    unrated_successors = (
        successors.select(user_col, item_col)
        .distinct()
        .join(ratings, [user_col, item_col], "left_anti")
    )

    candidates = lookup_join(
        lookup_join(head_matches.union(unrated_successors), indexed, [item_col]),
        profiles,
        [user_col],
        how="inner",
    )
    matched_weight = F.zeroifnull(
        array_sum(
            F.expr("transform(features, feature -> try_element_at(vector, feature))")
        )
    )
    scored = candidates.select(
        user_col, item_col, (matched_weight / F.col("total")).alias("score")
    )
    return top_k_per_group(scored, [user_col], [F.desc("score"), item_col], k)
