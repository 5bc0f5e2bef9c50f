"""Geospatial distance expressions. A position is a struct of `lat` and `lon` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def position(lat: str, lon: str) -> Column:
    """Build a position struct, or null if either coordinate is missing or out of range."""
    is_valid = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return F.when(is_valid, F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")))


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance in metres between two positions, or null if either is null."""
    sin_half_dlat = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(a["lat"]))
        * F.cos(F.radians(b["lat"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def distance_to_segment_m(point: Column, start: Column, end: Column) -> Column:
    """Return the point-to-segment distance in metres, using an equirectangular projection centred on the point."""

    def project(endpoint: Column) -> tuple[Column, Column]:
        dlon = F.pmod(endpoint["lon"] - point["lon"] + 180, F.lit(360)) - 180
        return F.radians(dlon) * F.cos(F.radians(point["lat"])), F.radians(
            endpoint["lat"] - point["lat"]
        )

    (x, y), (end_x, end_y) = project(start), project(end)
    dx, dy = end_x - x, end_y - y
    fraction = F.least(
        F.greatest(F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy), F.lit(0)),
        F.lit(1),
    )
    return EARTH_RADIUS_M * F.hypot(x + fraction * dx, y + fraction * dy)


def cartesian_m(point: Column) -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates in metres, which are continuous at the poles and antimeridian."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }
