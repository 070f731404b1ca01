"""Hourly storm scenes: patch features for lightning prediction, and image crops along storm tracks."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.geo import bounding_box_around
from millrace.functions.numeric import clip
from millrace.functions.times import floor_time
from millrace.operators.ordered import with_neighbour
from millrace.operators.rasters import (
    GEOMETRY,
    deduplicate_lines,
    partial_patch_aggregates,
    join_nearby_pixels,
)
from millrace.plans.lineage import checkpoint
from millrace.plans.shaping import before_expansion
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

# A patch has lightning when the sum of its `ltg` pixels exceeds this threshold.
LIGHTNING_THRESHOLD = 0.5

# Constants for converting this band's radiance to reflectance.
SUN_DISTANCE_FACTOR = 0.3
SOLAR_IRRADIANCE = 663.274497

TRACK_POINT_COLUMNS = ["track_site", "track_time", "track_lat", "track_lon"]
PIXEL_KEY = ["scene_id", "row_no", "col_no"]


def lightning_examples(
    raster_rows: DataFrame, small_radius: int, big_radius: int, stride: int
) -> DataFrame:
    """Compute small and big patch statistics for each centre near lightning, labelled by the next scene's lightning.

    Each example uses five patches: both sizes in both bands of its scene, and the small patch in the next scene's
    lightning band. Each raster line is joined to the patches it contributes to, so one aggregation builds the examples.
    """
    patch_specs = _get_scene_metadata(raster_rows).selectExpr(
        "scene_id",
        "height",
        "width",
        "next_scene IS NOT NULL AS has_next",
        f"""stack(5, 'rad_small', scene_id, 'rad', {small_radius}, 'rad_big', scene_id, 'rad', {big_radius},
                     'ltg_small', scene_id, 'ltg', {small_radius}, 'ltg_big', scene_id, 'ltg', {big_radius},
                     'ltg_next', next_scene, 'ltg', {small_radius}) AS (patch, source_scene, band, reach)""",
    )
    lines = deduplicate_lines(raster_rows, "storm").selectExpr(
        "scene_id AS source_scene", "band", "row_no", "pixels"
    )
    partial_aggs = partial_patch_aggregates(
        before_expansion(lines).join(patch_specs, ["source_scene", "band"]),
        big_radius + 1,
        stride,
    )

    def get_patch_metric(patch: str, metric: str) -> Column:
        return F.when(F.col("patch") == patch, F.col(metric))

    def sum_lightning(patch: str) -> Column:
        return F.zeroifnull(F.sum(get_patch_metric(patch, "total")))

    features = []
    for patch in ("rad_small", "rad_big"):
        mean = F.try_divide(
            F.sum(get_patch_metric(patch, "total")),
            F.sum(get_patch_metric(patch, "count")),
        )
        features += [
            mean.alias(f"mean_{patch}"),
            F.max(get_patch_metric(patch, "peak")).alias(f"max_{patch}"),
        ]
    features += [
        sum_lightning(patch).alias(patch) for patch in ("ltg_small", "ltg_big")
    ]
    label = F.when(
        F.bool_or("has_next"), sum_lightning("ltg_next") > LIGHTNING_THRESHOLD
    ).alias("has_ltg")
    return (
        partial_aggs.groupBy("scene_id", "cy", "cx")
        .agg(*features, label)
        .filter(F.col("ltg_big") > LIGHTNING_THRESHOLD)
    )


def crop_around_track_points(raster_rows: DataFrame, radius_deg: float) -> DataFrame:
    """Return the `brightness` of pixels within `radius_deg` degrees of each track point, from all scenes in its hour."""
    points = (
        raster_rows.filter("product = 'storm'")
        .select("site", "acquired_at", "track_lat", "track_lon")
        .toDF(*TRACK_POINT_COLUMNS)
    )
    crop_box = bounding_box_around("track_lat", "track_lon", radius_deg)
    points = (
        points.dropna()
        .distinct()
        .withColumns({"hour": floor_time("track_time", 3600), "crop": crop_box})
    )
    lines = deduplicate_lines(raster_rows.filter("band = 'rad'"), "storm")
    lines = lines.select(
        "scene_id",
        "row_no",
        "pixels",
        *GEOMETRY,
        floor_time("acquired_at", 3600).alias("hour"),
    )
    pixels = join_nearby_pixels(
        lines, points, "crop", 2 * radius_deg, ["hour"]
    ).selectExpr(
        "*",
        "north_lat - (row_no + 0.5D) * cell_deg AS lat",
        "west_lon + (col_no + 0.5D) * cell_deg AS lon",
    )
    cropped = pixels.filter(
        "lat >= crop.south AND lat < crop.north AND lon >= crop.west AND lon < crop.east"
    )
    reflectance = clip(
        F.col("pixel") * math.pi * SUN_DISTANCE_FACTOR / SOLAR_IRRADIANCE, 0.0, 1.0
    )
    return cropped.filter("pixel IS NOT NULL").select(
        *TRACK_POINT_COLUMNS, *PIXEL_KEY, F.sqrt(reflectance).alias("brightness")
    )


def lightning_patch_features(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    small_radius: int = 1,
    big_radius: int = 32,
    stride: int = 2,
) -> DataFrame:
    """Export cloud and lightning statistics around centres near lightning, labelled by lightning in the next scene."""
    raster_rows = load_table(spark, data_dir, "raster_rows")
    examples = checkpoint(
        lightning_examples(raster_rows, small_radius, big_radius, stride)
    )
    export(
        examples, (out or Workspace.fresh(spark)).folder("lightning_examples"), "csv"
    )
    return examples


def storm_track_crops(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    radius_deg: float = 10.0,
) -> DataFrame:
    """Export a brightness image around each storm track point, with the output clustered by track point."""
    folder = (out or Workspace.fresh(spark)).folder("storm_crops")
    crops = crop_around_track_points(
        load_table(spark, data_dir, "raster_rows"), radius_deg
    )
    export(
        crops.hint("rebalance", *TRACK_POINT_COLUMNS).sortWithinPartitions(
            *TRACK_POINT_COLUMNS, *PIXEL_KEY
        ),
        folder,
        "parquet",
    )
    return spark.read.parquet(folder)


def _get_scene_metadata(raster_rows: DataFrame) -> DataFrame:
    """Return each scene's radiance band `height` and `width`, and the `next_scene` at the same site."""
    lines_by_scene = raster_rows.filter("product = 'storm'").groupBy("scene_id")
    scenes = lines_by_scene.agg(
        F.min("site").alias("site"),
        F.min("acquired_at").alias("acquired_at"),
        F.expr("max(row_no) FILTER (WHERE band = 'rad') + 1 AS height"),
        F.expr("max(array_size(pixels)) FILTER (WHERE band = 'rad') AS width"),
    )
    return with_neighbour(
        scenes,
        ["site"],
        ["acquired_at", "scene_id"],
        "scene_id",
        "next_scene",
        following=True,
    )
