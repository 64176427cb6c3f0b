"""Planar point-in-polygon, great-circle distance and grid cells as column expressions.

Polygons are ``array<array<struct<lon, lat>>>``: the outer ring first, then holes. A
point is inside when it is inside the outer ring, outside every hole, and on no ring's
boundary (boundary points are excluded). Ring membership uses ray casting; the edge
loop is a Spark higher-order function, so it runs in the JVM without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edges(ring: Column, fn) -> Column:
    """Apply ``fn(a, b)`` to every edge of a ring (last vertex back to the first)."""
    n = F.size(ring)
    return F.transform(F.sequence(F.lit(0), n - 1),
                       lambda i: fn(F.element_at(ring, i + 1), F.element_at(ring, F.pmod(i + 1, n) + 1)))


def _crossings(ring: Column, x: Column, y: Column) -> Column:
    def crosses(a, b):
        straddles = (a["lat"] > y) != (b["lat"] > y)
        at_x = (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        return F.when(straddles & (x < at_x), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(_edges(ring, crosses), F.lit(0), lambda acc, v: acc + v)


def _on_boundary(ring: Column, x: Column, y: Column) -> Column:
    def touches(a, b):
        cross = (b["lon"] - a["lon"]) * (y - a["lat"]) - (b["lat"] - a["lat"]) * (x - a["lon"])
        return ((cross == 0)
                & (x >= F.least(a["lon"], b["lon"])) & (x <= F.greatest(a["lon"], b["lon"]))
                & (y >= F.least(a["lat"], b["lat"])) & (y <= F.greatest(a["lat"], b["lat"])))

    return F.exists(_edges(ring, touches), lambda t: t)


def point_in_polygon(x_col, y_col, polygon_col) -> Column:
    """Strictly inside: in the outer ring, outside every hole, not on any boundary."""
    x, y, poly = _col(x_col), _col(y_col), _col(polygon_col)
    outer = F.element_at(poly, 1)
    holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
    in_outer = F.pmod(_crossings(outer, x, y), F.lit(2)) == 1
    out_of_holes = F.forall(holes, lambda ring: F.pmod(_crossings(ring, x, y), F.lit(2)) == 0)
    boundary = F.exists(poly, lambda ring: _on_boundary(ring, x, y))
    return (F.size(poly) > 0) & in_outer & out_of_holes & ~boundary


def polygon_bounds(polygon_col) -> Column:
    """Bounding box of the outer ring: struct(min_lon, max_lon, min_lat, max_lat)."""
    outer = F.element_at(_col(polygon_col), 1)
    lons = F.transform(outer, lambda p: p["lon"])
    lats = F.transform(outer, lambda p: p["lat"])
    return F.struct(F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
                    F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"))


def cell_of(x_col, y_col, cell_deg: float | Column) -> Column:
    """Grid cell of a point: struct(cx, cy) with square cells of ``cell_deg`` degrees."""
    return F.struct(F.floor(_col(x_col) / F.lit(cell_deg)).cast("long").alias("cx"),
                    F.floor(_col(y_col) / F.lit(cell_deg)).cast("long").alias("cy"))


def covering_cells(bounds: Column, cell_deg: float | Column) -> Column:
    """Every grid cell a bounding box touches, as an array of struct(cx, cy)."""
    c = F.lit(cell_deg)
    xs = F.sequence(F.floor(bounds["min_lon"] / c).cast("long"), F.floor(bounds["max_lon"] / c).cast("long"))
    ys = F.sequence(F.floor(bounds["min_lat"] / c).cast("long"), F.floor(bounds["max_lat"] / c).cast("long"))
    return F.flatten(F.transform(xs, lambda i: F.transform(ys, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


def usable_point(x_col, y_col) -> Column:
    x, y = _col(x_col), _col(y_col)
    infinite = F.lit(float("inf"))
    # NaN sorts above infinity, so one comparison leaves out both.
    return x.isNotNull() & y.isNotNull() & (F.abs(x) < infinite) & (F.abs(y) < infinite)


def great_circle_km(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def radius_degrees(radius_km: float) -> float:
    """Largest latitude difference of two points ``radius_km`` apart."""
    return math.degrees(radius_km / EARTH_RADIUS_KM)


def longitude_reach(lat_col, radius_km: float) -> Column:
    """Largest longitude difference (degrees) within ``radius_km`` of a point at a latitude.

    360 when the circle reaches a pole.
    """
    delta = radius_km / EARTH_RADIUS_KM
    lat = F.radians(_col(lat_col))
    polar = F.abs(lat) + F.lit(delta) >= F.lit(math.pi / 2)
    reach = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(delta)) / F.cos(lat))))
    return F.when(polar, F.lit(360.0)).otherwise(reach)
