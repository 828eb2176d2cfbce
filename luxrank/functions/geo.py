"""Great-circle distance and the grid of cells used to find near assets.

Distances follow the haversine formula on a sphere of radius 6,371 km and are
reported in feet. For the nearest-asset search each point is also placed on
the 3-D sphere in metres and cut into cubic cells: a chord is never longer
than its arc, so an asset within the tolerance always lies within the
tolerance along every axis, which bounds the cells to search. Poles and the
±180° line need no special case because the cells live in 3-D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from luxrank.settings import EARTH_RADIUS_M, METRES_PER_FOOT

# Cells are packed into one long: 21 bits per axis, offset to be non-negative.
_AXIS_BITS = 21
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)
# The smallest cell edge that keeps every axis index within 21 bits.
MIN_CELL_EDGE_M = 8.0


def haversine_from_radians(
    phi1: Column, lam1: Column, cos_phi1: Column, phi2: Column, lam2: Column, cos_phi2: Column
) -> Column:
    """Distance in feet between points given in radians, with cos of latitude."""
    sin2_phi = F.pow(F.sin((phi2 - phi1) / F.lit(2.0)), F.lit(2.0))
    sin2_lam = F.pow(F.sin((lam2 - lam1) / F.lit(2.0)), F.lit(2.0))
    h = sin2_phi + cos_phi1 * cos_phi2 * sin2_lam
    central = F.lit(2.0) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))
    return central * F.lit(EARTH_RADIUS_M) / F.lit(METRES_PER_FOOT)


def haversine_ft(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in feet between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    return haversine_from_radians(
        phi1, F.radians(lon1), F.cos(phi1), phi2, F.radians(lon2), F.cos(phi2)
    )


def unit_vector_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Position on the sphere in metres, as x, y, z."""
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return (r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi))


def cell_edge_m(max_distance_ft: float) -> float:
    """Cell edge: twice the tolerance, so an asset touches at most 2 cells per axis."""
    return max(2.0 * search_radius_m(max_distance_ft), MIN_CELL_EDGE_M)


def search_radius_m(max_distance_ft: float) -> float:
    """The tolerance in metres, widened a little against floating-point error."""
    return max_distance_ft * METRES_PER_FOOT * (1.0 + 1e-9) + 1e-6


def axis_index(coord_m: Column, edge_m: float) -> Column:
    return F.floor(coord_m / F.lit(edge_m))


def pack_cell(ix: Column, iy: Column, iz: Column) -> Column:
    """Three axis indexes as one long key."""
    off = F.lit(_AXIS_OFFSET).cast("long")
    return (
        F.shiftleft(ix.cast("long") + off, 2 * _AXIS_BITS)
        + F.shiftleft(iy.cast("long") + off, _AXIS_BITS)
        + (iz.cast("long") + off)
    )


def cell_of(lat: Column, lon: Column, edge_m: float) -> Column:
    """The cell holding a point."""
    x, y, z = unit_vector_m(lat, lon)
    return pack_cell(axis_index(x, edge_m), axis_index(y, edge_m), axis_index(z, edge_m))
