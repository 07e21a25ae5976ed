"""Positions and bearings on a spherical Earth. Angles are in degrees, distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardigrid.schema import UNKNOWN_BEARING

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    in_range = lat.between(-90, 90) & lng.between(-180, 180)
    return F.coalesce(in_range & ((lat != 0) | (lng != 0)), F.lit(False))


def is_valid_bearing(bearing: Column) -> Column:
    """Check whether the bearing is in [0, 360] or is the ``UNKNOWN_BEARING`` sentinel."""
    return F.coalesce(
        bearing.between(0, 360) | (bearing == UNKNOWN_BEARING), F.lit(False)
    )


def in_heading_band(bearing: Column, centre: float, tolerance: float) -> Column:
    """Check whether a bearing in [0, 360] is within ``tolerance`` of ``centre``, inclusive.

    Uses plain range predicates so they can be pushed down and checked against Parquet statistics.
    """
    condition = F.lit(False)
    for wrap_offset in (-360, 0, 360):
        shifted_centre = centre % 360 + wrap_offset
        low = max(shifted_centre - tolerance, 0)
        high = min(shifted_centre + tolerance, 360)
        if low <= high:
            condition = condition | bearing.between(low, high)
    return condition


def angle_between(bearing_a: Column, bearing_b: Column) -> Column:
    """Return the smallest angle between two bearings."""
    return F.abs(F.pmod(bearing_a - bearing_b + 180, F.lit(360.0)) - 180)


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlng = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlng, 2)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def course(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Approximate the bearing from position A to position B. Valid for short distances."""
    east_offset = (F.pmod(lng_b - lng_a + 180, F.lit(360.0)) - 180) * F.cos(
        F.radians(lat_a)
    )
    return F.pmod(F.degrees(F.atan2(east_offset, lat_b - lat_a)), F.lit(360.0))


def to_ecef(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) x, y and z, continuous at the antimeridian and the poles."""
    parallel_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        parallel_radius * F.cos(F.radians(lng)),
        parallel_radius * F.sin(F.radians(lng)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )
