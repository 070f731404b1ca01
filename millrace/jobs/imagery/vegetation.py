"""A monthly vegetation index (NDVI) from the least cloudy satellite scenes over an area."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.geo import bounding_box, boxes_overlap
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import min_row_per_key
from millrace.operators.reshape import pivot_elements
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace


class BoundingBox(NamedTuple):
    """The bounds of an area of interest, in degrees."""

    south: float
    north: float
    west: float
    east: float


REUNION_ISLAND = BoundingBox(south=-21.5, north=-20.7, west=55.1, east=55.9)


def vegetation_index(red: Column, near_infrared: Column) -> Column:
    """Compute NDVI as a rounded integer percentage: 0 where negative, null where undefined."""
    ndvi = F.try_divide(near_infrared - red, near_infrared + red)
    return F.when(ndvi <= 0, 0).otherwise(F.floor(0.5 + 100 * ndvi)).try_cast("int")


def monthly_vegetation_index(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    area: BoundingBox = REUNION_ISLAND,
) -> DataFrame:
    """Select the least cloudy scene per month and footprint over `area`; export the scene list and per-pixel NDVI."""
    out = out or Workspace.fresh(spark)
    lines = load_table(spark, data_dir, "raster_rows").filter(
        "product = 'land' AND cloud_cover IS NOT NULL"
    )
    lines = lines.filter(
        boxes_overlap(
            bounding_box("south_lat", "north_lat", "west_lon", "east_lon"),
            bounding_box(*map(F.lit, area)),
        )
    )
    scenes = lines.selectExpr(
        "date_format(acquired_at, 'yyyy-MM') AS scene_month",
        "site",
        "scene_id",
        "cloud_cover",
    )
    clearest_scenes = checkpoint(
        min_row_per_key(scenes, ["scene_month", "site"], ["cloud_cover", "scene_id"])
    )
    export(clearest_scenes, out.folder("clearest_scenes"), "csv")

    selected_lines = lookup_join(
        lines.select("scene_id", "row_no", "band", "pixels"),
        clearest_scenes,
        ["scene_id"],
        how="inner",
    )
    line_key = ["scene_id", "row_no", "scene_month", "site"]
    pixel_values = F.col("pixels").cast("array<double>")
    bands = pivot_elements(
        selected_lines, line_key, "band", pixel_values, {"red": "red", "nir": "nir"}
    )
    pixels = bands.select(
        *line_key, "nir", F.posexplode("red").alias("col_no", "red")
    ).filter("col_no < size(nir)")
    ndvi = vegetation_index(F.col("red"), F.get("nir", "col_no")).alias("ndvi")
    pixel_ndvi = pixels.select(
        "scene_id", "row_no", "col_no", "scene_month", "site", ndvi
    )
    export(pixel_ndvi, out.folder("vegetation_index"), "parquet", by=["scene_month"])
    return (
        spark.read.schema(pixel_ndvi.schema)
        .parquet(out.folder("vegetation_index"))
        .select(pixel_ndvi.columns)
    )
