"""Geospatial distance functions using a spherical earth model."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Pads distance bounds to absorb floating-point error; also the minimum grid cell size.
TOLERANCE_KM = 1e-9


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two `longitude`/`latitude` structs given in degrees."""
    lat_term = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    lon_term = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.least(
        lat_term * lat_term + cos_product * lon_term * lon_term, F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def to_cartesian(location: Column) -> Column:
    """Convert a location to earth-centred Cartesian coordinates `x`, `y` and `z`.

    This avoids discontinuities at the poles and the antimeridian.
    """
    lon = F.radians(location["longitude"])
    lat = F.radians(location["latitude"])
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def to_grid_cell(xyz: Column, cell_size: float) -> Column:
    """Return the indices of the cubic grid cell that contains a Cartesian point."""
    return F.struct(*(F.floor(xyz[axis] / cell_size).alias(axis) for axis in AXES))


def bounding_box(xyz: Column) -> list[Column]:
    """Return aggregates for the `low` and `high` corners of the axis-aligned bounding box."""
    return [
        F.struct(*(agg_fn(xyz[axis]).alias(axis) for axis in AXES)).alias(corner)
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    ]


def box_distance_bounds(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> tuple[Column, Column]:
    """Return conservative bounds on the Euclidean distance between points in two bounding boxes."""
    gaps = [
        (low[axis] - other_high[axis], other_low[axis] - high[axis]) for axis in AXES
    ]
    min_distance = _vector_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in gaps
    )
    max_distance = _vector_norm(F.least(below, above) for below, above in gaps)
    return min_distance - TOLERANCE_KM, max_distance + TOLERANCE_KM


def is_within_radius(
    location: Column,
    xyz: Column,
    other_location: Column,
    other_xyz: Column,
    radius_km: float,
) -> Column:
    """Check whether two locations are within `radius_km` of each other.

    Compares chord lengths and falls back to the haversine distance for borderline cases.
    """
    chord = _vector_norm(xyz[axis] - other_xyz[axis] for axis in AXES)
    limit = chord_km(radius_km)
    is_inside = chord <= limit - TOLERANCE_KM
    is_candidate = chord <= limit + TOLERANCE_KM
    return is_inside | (
        is_candidate & (great_circle_km(location, other_location) <= radius_km)
    )


def _vector_norm(vector: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in vector))
