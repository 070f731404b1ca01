"""Jobs for satellite imagery, population rasters and radar sweeps."""

from millrace.jobs.imagery.population import (
    density_raster_cells,
    density_raster_rectangles,
)
from millrace.jobs.imagery.radar import radar_anomalies
from millrace.jobs.imagery.storms import lightning_patch_features, storm_track_crops
from millrace.jobs.imagery.vegetation import monthly_vegetation_index

__all__ = [
    "density_raster_cells",
    "density_raster_rectangles",
    "lightning_patch_features",
    "monthly_vegetation_index",
    "radar_anomalies",
    "storm_track_crops",
]
