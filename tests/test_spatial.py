"""Spatial pairing against brute-force evaluation on small hand-made inputs."""

from __future__ import annotations

import math
import random

from emberlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, point_in_polygon


def ring_contains(ring, x, y):
    inside = False
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return None  # on the boundary
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def brute_inside(poly, x, y):
    states = [ring_contains(r, x, y) for r in poly]
    if any(s is None for s in states):
        return False
    return states[0] and not any(states[1:])


def as_struct(poly):
    return [[{"lon": float(a), "lat": float(b)} for a, b in ring] for ring in poly]


def test_point_in_polygon_matches_brute_force(spark):
    square = [[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]]
    concave = [[(0, 0), (6, 0), (6, 6), (3, 2), (0, 6), (0, 0)]]
    rng = random.Random(3)
    pts = [(rng.uniform(-1, 7), rng.uniform(-1, 7)) for _ in range(400)]
    # Points on edges, vertices and inside holes.
    pts += [(0, 2), (4, 4), (1.5, 1.5), (1, 1.5), (2, 3), (3, 2), (6, 3), (3, 0)]
    rows = [(i, float(x), float(y), as_struct(p), p_id) for p_id, p in enumerate([square, concave])
            for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "i int, x double, y double, "
                                     "poly array<array<struct<lon:double,lat:double>>>, p int")
    got = {(r.p, r.i): r.inside for r in df.select("p", "i", point_in_polygon("x", "y", "poly").alias("inside"))
           .collect()}
    polys = [square, concave]
    for (p, i), inside in got.items():
        x, y = pts[i]
        assert inside == brute_inside(polys[p], float(x), float(y)), (p, pts[i])


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (179.9, 10.0, -179.9, 10.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - EARTH_RADIUS_KM * math.radians(1)) < 1e-6
    assert got[1] < 25


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))
