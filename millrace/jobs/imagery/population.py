"""Convert population rasters to georeferenced cells and rectangles, and compute zonal statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.geo import area_sqkm, box_intersection, boxes_overlap
from millrace.operators.rasters import (
    GEOMETRY,
    column_range_bbox,
    deduplicate_lines,
    join_nearby_pixels,
    to_pixels,
    run_length_encode,
)
from millrace.plans.shaping import before_expansion
from millrace.sources.catalog import replace_partitioned_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export, read_json
from millrace.workspace import Workspace

HAS_DATA_CONDITION = "pixel != -9999"
BOUNDING_BOX_COLUMNS = ["edges.north", "edges.south", "edges.west", "edges.east"]


def load_density_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated population density raster rows (people per square kilometre) with non-null geometry."""
    raster_rows = (
        load_table(spark, data_dir, "raster_rows")
        .filter("band = 'people'")
        .dropna(subset=GEOMETRY)
    )
    return deduplicate_lines(raster_rows, "density")


def compute_zonal_stats(
    raster_rows: DataFrame, regions: DataFrame, key: str, cell_size: float = 1.0
) -> DataFrame:
    """Compute the overlapping cell count, mean density and covered area for each region.

    `regions` must have a `key` column and a bounding box column named `region`. `cell_size` is the spatial join's
    grid size in degrees, and should be close to the size of a region.
    """
    cells = join_nearby_pixels(raster_rows, regions, "region", cell_size).filter(
        HAS_DATA_CONDITION
    )
    cells = cells.withColumn(
        "edges", column_range_bbox("col_no", F.col("col_no") + 1)
    ).filter(boxes_overlap("edges", "region"))
    return cells.groupBy(key).agg(
        F.count("*").alias("num_cells"),
        F.avg("pixel").alias("mean_density"),
        F.sum(area_sqkm(box_intersection("edges", "region"))).alias("area_sqkm"),
    )


def density_raster_cells(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Export raster cells as gzipped JSON, excluding NoData pixels, and load them into a table by year and tile."""
    out = out or Workspace.fresh(spark)
    pixels = to_pixels(before_expansion(load_density_rows(spark, data_dir))).filter(
        HAS_DATA_CONDITION
    )
    cells = pixels.withColumn(
        "edges", column_range_bbox("col_no", F.col("col_no") + 1)
    ).selectExpr(
        "year(acquired_at) AS year",
        "site AS tile",
        "scene_id",
        "row_no",
        "col_no",
        *BOUNDING_BOX_COLUMNS,
        "(edges.north + edges.south) / 2 AS center_lat",
        "(edges.west + edges.east) / 2 AS center_lon",
        "pixel AS population_density",
    )
    export(cells, out.folder("density_cells"), "json", compression="gzip")
    exported = read_json(spark, out.folder("density_cells"), cells.schema)
    table = replace_partitioned_table(
        exported,
        out.table("density_cells"),
        "year",
        ["tile", "scene_id", "row_no", "col_no"],
    )
    return table.drop("year", "tile")


def density_raster_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each raster row, merging adjacent pixels of equal density into rectangles."""
    runs = run_length_encode(load_density_rows(spark, data_dir)).filter(
        HAS_DATA_CONDITION
    )
    return runs.withColumn(
        "edges", column_range_bbox("start_col", "end_col")
    ).selectExpr(
        "scene_id",
        "row_no",
        "start_col",
        "end_col",
        *BOUNDING_BOX_COLUMNS,
        "pixel AS population_density",
    )
