"""Crossings of paths on a square grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import PrefixScan, prefix_scan

# Expand moves in chunks of this many steps, so a very long move is never materialised as a single array.
STEPS_PER_CHUNK = 4096


def expand_moves_to_points(
    moves: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Expand each key's moves from (0, 0) into the visited points `(x, y)`, with the cumulative number of `steps`.

    A move has a `direction` (R, U, L or D) and a positive `length`.
    """
    merged = (
        moves.filter("length > 0")
        .groupBy(*keys, *order_by, "direction")
        .agg(F.sum("length").alias("length"))
    )
    vectors = merged.selectExpr(
        "*",
        "decode(direction, 'R', 1, 'L', -1, 0) AS dx",
        "decode(direction, 'U', 1, 'D', -1, 0) AS dy",
    )
    deltas = {
        "x0": F.expr("dx * length"),
        "y0": F.expr("dy * length"),
        "steps0": "length",
    }
    with_offsets = prefix_scan(
        vectors,
        keys,
        [*order_by, "direction"],
        **{name: PrefixScan("sum", delta) for name, delta in deltas.items()},
    )
    return (
        with_offsets.fillna(0, list(deltas))
        .selectExpr("*", f"explode(sequence(1, length, {STEPS_PER_CHUNK})) AS piece")
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {STEPS_PER_CHUNK - 1}, length))) AS step",
        )
        .selectExpr(
            *keys,
            "x0 + dx * step AS x",
            "y0 + dy * step AS y",
            "steps0 + step AS steps",
        )
    )


def find_path_crossings(
    moves: DataFrame, keys: Sequence[str], is_first_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Find where each key's two paths, distinguished by the boolean `is_first_col`, cross, excluding the origin.

    Returns the number of `crossings`, their minimum Manhattan distance, and the minimum combined steps to reach one.
    """
    points = expand_moves_to_points(moves, [*keys, is_first_col], order_by).filter(
        "x != 0 OR y != 0"
    )
    combined_steps = F.expr(
        f"min(steps) FILTER (WHERE {is_first_col}) + min(steps) FILTER (WHERE NOT {is_first_col}) AS steps"
    )
    crossings = (
        points.groupBy(*keys, "x", "y").agg(combined_steps).filter("steps IS NOT NULL")
    )
    return crossings.groupBy(*keys).agg(
        F.count("*").alias("crossings"),
        F.expr("min(abs(x) + abs(y)) AS min_distance"),
        F.min("steps").alias("min_steps"),
    )
