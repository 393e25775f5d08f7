"""Coordinates, distances and map tiles. Degrees stored as 32-bit floats are cast to double before any arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def is_missing(name: str) -> Column:
    return F.isnull(name) | F.isnan(name)


def has_valid_coordinates(lat: str, lon: str) -> Column:
    """Check that both coordinates are in range. NaN fails because Spark orders it above every number."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(_as_double(other_lat) - _as_double(lat)) / 2)
    sin_half_dlon = F.sin(F.radians(_as_double(other_lon) - _as_double(lon)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding discontinuities at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def tile_x(lon: str, zoom: int) -> Column:
    """Return the x index of the Web Mercator tile."""
    tiles_per_axis = 2**zoom
    return F.least(
        F.floor(tiles_per_axis * (_as_double(lon) + 180) / 360),
        F.lit(tiles_per_axis - 1),
    ).cast("int")


def tile_y(lat: str, zoom: int) -> Column:
    """Return the y index of the Web Mercator tile. Valid for latitudes from -85 to 85."""
    return F.floor(2**zoom * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2).cast(
        "int"
    )
