"""Distances, bounding boxes and areas on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column, record
from millrace.functions.numeric import clip

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in km using the haversine formula, which stays accurate for nearby points."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(haversine, 0.0, 1.0)))


def bounding_box(
    south: ColumnOrName, north: ColumnOrName, west: ColumnOrName, east: ColumnOrName
) -> Column:
    """Build a bounding box struct from its four edges. Longitudes do not wrap at the antimeridian."""
    return record(south=south, north=north, west=west, east=east)


def bounding_box_around(
    lat: ColumnOrName, lon: ColumnOrName, buffer_degrees: float
) -> Column:
    """Build a bounding box extending `buffer_degrees` in each direction from a point."""
    lat, lon = as_column(lat), as_column(lon)
    return bounding_box(
        lat - buffer_degrees,
        lat + buffer_degrees,
        lon - buffer_degrees,
        lon + buffer_degrees,
    )


def boxes_overlap(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Check whether two bounding boxes overlap. Touching edges do not count."""
    a, b = as_column(a), as_column(b)
    return (
        (a["south"] < b["north"])
        & (a["north"] > b["south"])
        & (a["west"] < b["east"])
        & (a["east"] > b["west"])
    )


def box_intersection(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the intersection of two overlapping bounding boxes."""
    a, b = as_column(a), as_column(b)
    return bounding_box(
        F.greatest(a["south"], b["south"]),
        F.least(a["north"], b["north"]),
        F.greatest(a["west"], b["west"]),
        F.least(a["east"], b["east"]),
    )


def area_sqkm(bbox: ColumnOrName) -> Column:
    """Compute the area of a bounding box in square kilometers."""
    bbox = as_column(bbox)
    sin_lat_diff = F.sin(F.radians(bbox["north"])) - F.sin(F.radians(bbox["south"]))
    return EARTH_RADIUS_KM**2 * F.radians(bbox["east"] - bbox["west"]) * sin_lat_diff
