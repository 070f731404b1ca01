"""Graph traversal on DataFrames."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.lineage import checkpoint
from millrace.plans.shaping import broadcast_if_small


def propagate_min_labels(
    seeds: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    max_steps: int | None = None,
) -> DataFrame:
    """Propagate minimum labels, such as hop counts or arrival times, from `seeds` until convergence or `max_steps`.

    All DataFrames are `(node, label)`. `expand` maps the frontier (the nodes just updated) to candidate labels for
    their neighbours. Each step is checkpointed to truncate lineage, so losing an executor recomputes at most one step.
    """
    labels = checkpoint(
        seeds.groupBy("node").agg(
            F.min("label").alias("label"), F.lit(True).alias("improved")
        )
    )
    for _ in count() if max_steps is None else range(max_steps):
        frontier = labels.filter("improved").select("node", "label")
        frontier_size = frontier.count()
        if frontier_size == 0:
            break
        candidates = expand(broadcast_if_small(frontier, frontier_size)).selectExpr(
            "node", "label AS offer"
        )
        grouped = (
            labels.select("node", "label")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
        )
        labels = checkpoint(
            grouped.agg(
                F.expr("least(min(label), min(offer)) AS label"),
                F.expr(
                    "coalesce(min(offer) < min(label), min(label) IS NULL) AS improved"
                ),
            )
        )
    return labels.select("node", "label")
