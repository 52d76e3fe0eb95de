"""Point-in-polygon test over ring columns of STRUCT<x, y> vertices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ARRAY<STRUCT<xi, yi, xj, yj>>.

    Edge k runs from vertex k to vertex k-1; edge 0 is the closing edge from the
    last vertex back to the first.  Precomputing them once per polygon keeps the
    per-point test to one fold.
    """
    n = F.size(ring)
    return F.transform(
        ring,
        lambda v, i: F.struct(
            v["x"].alias("xi"),
            v["y"].alias("yi"),
            F.element_at(ring, F.when(i == 0, n).otherwise(i))["x"].alias("xj"),
            F.element_at(ring, F.when(i == 0, n).otherwise(i))["y"].alias("yj"),
        ),
    )


def point_in_edges(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule, half-open: left and bottom edges count in, right and top out.

    An edge (xi, yi) -> (xj, yj) crosses when (yi > y) differs from (yj > y) and
    x < (xj - xi) * (y - yi) / (yj - yi) + xi.  An odd number of crossings means
    inside.  The division only runs for edges that straddle y, so it never
    divides by zero.
    """

    def crosses(e: Column) -> Column:
        straddles = (e["yi"] > y) != (e["yj"] > y)
        return F.when(
            straddles,
            x < (e["xj"] - e["xi"]) * (y - e["yi"]) / (e["yj"] - e["yi"]) + e["xi"],
        ).otherwise(F.lit(False))

    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != crosses(e))


def point_in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd test of (x, y) against a ring (see point_in_edges)."""
    return point_in_edges(ring_edges(ring), x, y)


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance on a sphere of the earth's mean radius; coordinates in degrees."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))
