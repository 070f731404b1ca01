"""Operations on rasters stored as one row per scanline: `scene_id`, `band`, `row_no` and an array of `pixels`.

Georeferenced rasters also have `north_lat`, `west_lon` and `cell_deg`, with the origin in the north-west corner.
Lines are exploded as late as possible, because a line is far cheaper to shuffle than its individual pixels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.geo import bounding_box
from millrace.functions.nested import array_sum
from millrace.operators.joins import box_join
from millrace.plans.shaping import with_column_computed_once

LINE_KEY = ["scene_id", "band", "row_no"]
GEOMETRY = ["north_lat", "west_lon", "cell_deg"]


def deduplicate_lines(lines_df: DataFrame, product: str) -> DataFrame:
    """Filter to one product and deduplicate its lines on `LINE_KEY`."""
    return lines_df.filter(F.col("product") == product).dropDuplicates(LINE_KEY)


def to_pixels(lines_df: DataFrame) -> DataFrame:
    """Explode lines into one row per `pixel`, cast to double, with its `col_no`."""
    pixels = F.posexplode(F.col("pixels").cast("array<double>")).alias(
        "col_no", "pixel"
    )
    return lines_df.select("*", pixels).drop("pixels")


def column_range_bbox(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the bounding box of a line's columns from `start` (inclusive) to `end` (exclusive)."""
    pixel_size = F.col("cell_deg")
    north = F.expr("north_lat - row_no * cell_deg")
    west = F.col("west_lon") + as_column(start) * pixel_size
    return bounding_box(
        north - pixel_size,
        north,
        west,
        west + (as_column(end) - as_column(start)) * pixel_size,
    )


def run_length_encode(lines_df: DataFrame) -> DataFrame:
    """Run-length encode each line into one row per run, with its `pixel`, `start_col` and exclusive `end_col`."""
    run_starts_expr = "transform(pixels, (pixel, i) -> IF(i > 0 AND pixel <=> get(pixels, i - 1), NULL, i))"
    run_starts_df = with_column_computed_once(
        lines_df, "_starts", F.array_compact(F.expr(run_starts_expr))
    )
    runs_expr = """inline(transform(_starts, (start, i) -> named_struct(
        'start_col', start,
        'end_col', coalesce(get(_starts, i + 1), size(pixels)),
        'pixel', double(pixels[start]))))"""
    return run_starts_df.selectExpr("*", runs_expr).drop("_starts", "pixels")


def join_nearby_pixels(
    lines_df: DataFrame,
    areas_df: DataFrame,
    bbox_col: str,
    cell_size: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each box in `bbox_col` to its intersecting pixels plus a small buffer. Callers apply the exact predicate.

    Lines are split into segments about as wide as a grid cell of `cell_size` degrees, so that no cell receives an
    entire wide line. Segments are joined on that grid, and only the pixels near the box are exploded.
    """
    width_expr = f"int(least(ceil({cell_size} / cell_deg), size(pixels))) AS _width"
    segments_df = lines_df.filter("cell_deg > 0 AND size(pixels) > 0").selectExpr(
        "*", width_expr
    )
    segments_df = segments_df.selectExpr(
        "*", "explode(sequence(0, size(pixels) - 1, _width)) AS _from"
    )
    segments_df = segments_df.withColumn(
        "pixels", F.expr("slice(pixels, _from + 1, _width)")
    ).drop("_width")
    segment_boxes_df = segments_df.withColumn(
        "_part", column_range_bbox("_from", F.col("_from") + F.size("pixels"))
    )
    matched_df = box_join(
        segment_boxes_df, "_part", areas_df, bbox_col, cell_size, keys
    ).selectExpr(
        "* EXCEPT (_part)",
        f"int(greatest(floor(({bbox_col}.west - west_lon) / cell_deg) - 1 - _from, 0)) AS _first",
        f"int(least(ceil(({bbox_col}.east - west_lon) / cell_deg) + 1 - _from, size(pixels))) AS _end",
    )
    clipped_df = to_pixels(
        matched_df.withColumn(
            "pixels", F.expr("slice(pixels, _first + 1, greatest(_end - _first, 0))")
        )
    )
    return clipped_df.withColumn("col_no", F.expr("col_no + _first + _from")).drop(
        "_first", "_end", "_from"
    )


def partial_patch_aggregates(
    lines_df: DataFrame, margin: int, stride: int
) -> DataFrame:
    """Compute each line's partial `total`, `count` and `peak` for the square patches centred at `(cy, cx)`.

    Lines must include the scene's `height` and `width` and the patch radius `reach`. Centres are `stride` apart and
    at least `margin` from the edges. Each horizontal strip is aggregated once and reused by all patches containing it.
    """
    eligible_df = lines_df.filter(
        f"height > {2 * margin} AND width > {2 * margin}"
    ).selectExpr(
        "*",
        f"{margin} + {stride} * int(ceil(greatest(row_no - reach - {margin}, 0) / {stride})) AS _top",
        f"least(row_no + reach, height - {margin} - 1) AS _bottom",
    )
    strips_df = eligible_df.filter("_top <= _bottom").selectExpr(
        "*", f"explode(sequence({margin}, width - {margin} - 1, {stride})) AS cx"
    )
    strips_df = strips_df.withColumn(
        "pixels", F.expr("array_compact(slice(pixels, cx - reach + 1, 2 * reach + 1))")
    )
    strip_stats_df = strips_df.withColumns(
        {
            "total": array_sum("pixels"),
            "count": F.array_size("pixels"),
            "peak": F.array_max("pixels").cast("double"),
        }
    )
    partials_df = strip_stats_df.drop("pixels").selectExpr(
        "*", f"explode(sequence(_top, _bottom, {stride})) AS cy"
    )
    return partials_df.drop("_top", "_bottom")
