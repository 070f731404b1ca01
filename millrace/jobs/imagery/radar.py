"""Detect radar ground clutter: strong, stationary echoes that drop off sharply at the next elevation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join, nearest_angle_join
from millrace.operators.rasters import LINE_KEY, deduplicate_lines, to_pixels
from millrace.operators.reshape import pivot_elements
from millrace.plans.lineage import checkpoint
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

# Clutter thresholds (exclusive): minimum reflectivity, maximum speed, and minimum reflectivity drop to the upper sweep.
STRONG, MOTIONLESS, SHALLOW = 35, 0.5, 20

COMPARED_SWEEPS = {"vel0": "velocity", "ref1": "upper_reflectivity"}


def align_sweeps(
    base_rays: DataFrame, rays: DataFrame, bands: dict[str, str]
) -> DataFrame:
    """Explode `base_rays` into range gates, and sample the same scene's other `bands` at each gate's position.

    `bands` maps band names to output columns. Each value comes from the band's nearest ray in azimuth, within half a
    beam width, and that ray's nearest gate in range. It is null if there is no such gate.
    """
    targets = base_rays.select(
        "scene_id", F.col("row_no").alias("base_row"), "azimuth", "beam_width"
    )
    targets = targets.withColumn("band", F.explode(F.lit(list(bands))))
    candidates = rays.filter(F.col("band").isin(*bands))
    nearest = nearest_angle_join(
        targets,
        candidates.select(*LINE_KEY, "azimuth"),
        "azimuth",
        ["scene_id", "band"],
    )
    ray_data = candidates.select(
        *LINE_KEY, F.struct("first_gate", "gate_size", "pixels").alias("ray")
    )
    matched = lookup_join(
        nearest.filter("angle_gap <= beam_width / 2"), ray_data, LINE_KEY, how="inner"
    )
    pivoted = pivot_elements(matched, ["scene_id", "base_row"], "band", "ray", bands)
    gates = to_pixels(
        base_rays.join(
            pivoted.withColumnRenamed("base_row", "row_no"),
            ["scene_id", "row_no"],
            "left",
        )
    )

    def nearest_gate_value_sql(ray_col: str) -> str:
        gate_index = (
            f"floor((range_m - {ray_col}.first_gate) / {ray_col}.gate_size + 0.5)"
        )
        return f"double(get({ray_col}.pixels, try_cast({gate_index} AS int)))"

    gates_with_range = gates.withColumn(
        "range_m", F.expr("first_gate + (col_no + 0.5D) * gate_size")
    )
    return gates_with_range.withColumns(
        {name: F.expr(nearest_gate_value_sql(name)) for name in bands.values()}
    )


def radar_anomalies(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Export the range gates in the lowest sweep that are classified as ground clutter."""
    out = out or Workspace.fresh(spark)
    raster_rows = load_table(spark, data_dir, "raster_rows").filter("gate_size > 0")
    rays = deduplicate_lines(
        raster_rows.dropna(subset=["azimuth", "beam_width", "first_gate"]), "radar"
    )
    gates = align_sweeps(
        rays.filter(f"band = 'ref0' AND array_max(pixels) > {STRONG}"),
        rays,
        COMPARED_SWEEPS,
    )
    is_clutter = f"pixel > {STRONG} AND abs(velocity) < {MOTIONLESS} AND pixel - upper_reflectivity > {SHALLOW}"
    gate_cols = [
        "scene_id",
        "row_no",
        "col_no AS gate_no",
        "site",
        "acquired_at",
        "azimuth",
        "range_m",
    ]
    clutter = checkpoint(
        gates.filter(is_clutter).selectExpr(
            *gate_cols, "pixel AS reflectivity", *COMPARED_SWEEPS.values()
        )
    )
    export(clutter, out.folder("radar_anomalies"), "csv")
    return clutter
