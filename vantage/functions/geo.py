"""Geometry as Column expressions: great-circle distance and point in polygon.

Everything here compiles to Spark SQL expressions, so it runs inside the JVM
with no Python per row. Polygons use the GeoJSON layout ``[lon, lat]`` with the
multipolygon nesting part → ring → vertex; the first ring of a part is its
outer boundary and the rest are holes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# Mean Earth radius in kilometres used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0
MERCATOR_RADIUS_M = 6378137.0  # of the sphere that Web Mercator projects


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km with the intermediate term capped at 1.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2); d = 2R · atan2(√a, √(1 − a)).
    Rounding can push ``a`` just above 1 for antipodal points, which would make
    √(1 − a) undefined, so it is capped.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = (F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_from_radians(p1: Column, l1: Column, cos1: Column, p2: Column, l2: Column,
                           cos2: Column) -> Column:
    """:func:`haversine_km` from precomputed radians and cosines of latitude.

    The arithmetic is the same, operation for operation, so the result is
    identical; pair searches compute the per-point terms once per point rather
    than once per pair.
    """
    a = F.pow(F.sin((p2 - p1) / 2), 2) + cos1 * cos2 * F.pow(F.sin((l2 - l1) / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The point's position on the unit sphere as (x, y, z)."""
    p = F.radians(lat)
    lmb = F.radians(lon)
    return [F.cos(p) * F.cos(lmb), F.cos(p) * F.sin(lmb), F.sin(p)]


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def mercator_to_degrees(vertex: Column) -> Column:
    """[lon, lat] in degrees of a Web Mercator vertex [x, y] in metres; further ordinates are kept."""
    lon = F.degrees(vertex[0] / MERCATOR_RADIUS_M)
    lat = F.degrees(F.atan(F.sinh(vertex[1] / MERCATOR_RADIUS_M)))
    return F.concat(F.array(lon, lat), F.slice(vertex, 3, F.size(vertex)))


def _ring_sql(ring: str, px: str, py: str) -> tuple[str, str]:
    """SQL for (crossings parity, on boundary) of a point against one ring.

    The ring is closed by pairing each vertex with the next one and the last
    with the first; for a ring already closed that adds a zero-length edge,
    which neither crosses the ray nor changes the boundary test.
    """
    edges = (f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), array({ring}[0])), "
             f"(a, b) -> named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1]))")
    crosses = (f"e -> CASE WHEN (e.y1 > {py}) != (e.y2 > {py}) "
               f"THEN {px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1 "
               f"ELSE false END")
    on_edge = (f"e -> (e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0 "
               f"AND {px} >= least(e.x1, e.x2) AND {px} <= greatest(e.x1, e.x2) "
               f"AND {py} >= least(e.y1, e.y2) AND {py} <= greatest(e.y1, e.y2)")
    inside = f"size(filter({edges}, {crosses})) % 2 = 1"
    boundary = f"exists({edges}, {on_edge})"
    return inside, boundary


def point_within_sql(parts: str, px: str, py: str) -> str:
    """SQL predicate: point strictly inside the multipolygon ``parts``.

    Inside means in the interior of some part's outer ring (even-odd rule) and
    neither inside nor on any hole of that part. Points on any edge or vertex are
    not within.
    """
    outer_in, outer_edge = _ring_sql("p[0]", px, py)
    hole_in, hole_edge = _ring_sql("h", px, py)
    return (f"exists({parts}, p -> ({outer_in}) AND NOT ({outer_edge}) AND "
            f"NOT exists(slice(p, 2, size(p)), h -> ({hole_in}) OR ({hole_edge})))")


def point_within(parts: str, lon: str, lat: str) -> Column:
    """Column form of :func:`point_within_sql` over named columns."""
    return F.expr(point_within_sql(f"`{parts}`", f"`{lon}`", f"`{lat}`"))
