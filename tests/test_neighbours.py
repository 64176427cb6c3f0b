"""The nearest weather, and detections that other satellites confirm, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pytest

from emberlake.operators import nearest_weather
from emberlake.operators.weather import LATEST_LINKED_WEATHER_SQL

NOON = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)


def km(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_nearest_of_all_observations(spark):
    rng = random.Random(3)
    corners = [(180.0, 10.0), (-180.0, 10.0), (0.0, 90.0), (90.0, -90.0), (179.9, -89.5), (-179.9, 0.0)]

    def places(n):
        return corners + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(n)]

    def time():
        return NOON + dt.timedelta(minutes=rng.choice([0, 60, 90, 180, 181, 600, -180, -181, 5000]))

    detections = [(i, *p, time()) for i, p in enumerate(places(150))]
    detections.append((len(detections), 0.0, 0.0, NOON + dt.timedelta(days=30)))
    stations = places(12)[1:]  # The first two are one place.
    seen = [(i, *rng.choice(stations), time(), None, float(i), 1.0, 0.0) for i in range(60)]
    got = nearest_weather.nearest_observations(
        spark.createDataFrame(detections, "hotspot_id long, lon double, lat double, acquired_at timestamp"),
        spark.createDataFrame(seen, "weather_id long, lon double, lat double, observation_time timestamp, temperature_2m double, "
                                    "relative_humidity_2m double, wind_speed_10m double, precipitation double"), 3)
    want = {}
    for i, lon, lat, at in detections:
        near = [(round(km((lon, lat), o[1:3]), 6), abs(o[3] - at), o[3], o[0]) for o in seen if abs(o[3] - at) <= dt.timedelta(hours=3)]
        if near:
            want[i] = min(near)
    rows = {r.hotspot_id: r.nearest for r in got.collect()}
    assert set(rows) == set(want) and 0 < len(want) < len(detections)
    for i, found in rows.items():
        assert found.distance_km == pytest.approx(want[i][0], abs=1e-5) and found.weather_id == want[i][3]
        assert found.relative_humidity_2m == found.weather_id and found.temperature_2m is None


def test_searching_rows_hold_what_the_search_needs(spark, monkeypatch):
    places = [(1, 10.0, 20.0, NOON), (2, None, 20.0, NOON), (3, float("nan"), 20.0, NOON), (4, 10.0, 20.0, None), (None, 10.0, 20.0, NOON)]
    seen = [(7, 10.0, 21.0, NOON, None, 1.0, None, 0.0), (None, 10.0, 22.0, NOON, 1.0, 1.0, 1.0, 1.0), (8, None, 20.0, NOON, 1.0, 1.0, 1.0, 1.0)]
    staged, whole = [], nearest_weather.checkpointed
    monkeypatch.setattr(nearest_weather, "checkpointed", lambda df: staged.append(df.columns) or whole(df))
    got = nearest_weather.nearest_observations(
        spark.createDataFrame(places, "hotspot_id long, lon double, lat double, acquired_at timestamp"),
        spark.createDataFrame(seen, "weather_id long, lon double, lat double, observation_time timestamp, temperature_2m double, "
                                    "relative_humidity_2m double, wind_speed_10m double, precipitation double"), 3)
    # Detections without a position count as half the globe away from all observations.
    nearest = sorted((r.hotspot_id, r.nearest.weather_id, r.nearest.temperature_2m) for r in got.collect())
    assert nearest == [(1, 7, None), (2, None, 1.0), (3, None, 1.0)]
    assert staged[0] == ["hotspot_id", "lon", "lat", "acquired_at", "slot"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_only_detections_without_linked_weather(spark, folder, request):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("hotspots", "weather_data"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    want = con.execute(f"""
        SELECT DISTINCT h.id FROM hotspots h
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND id NOT IN (SELECT hotspot_id FROM ({LATEST_LINKED_WEATHER_SQL}))
          AND EXISTS (SELECT 1 FROM weather_data w WHERE w.observation_time BETWEEN h.acquired_at - INTERVAL 3 HOURS AND h.acquired_at + INTERVAL 3 HOURS)
        """).fetchall()
    ids = [r.hotspot_id for r in nearest_weather.nearest_weather(spark, tables).select("hotspot_id").collect()]
    assert sorted(ids) == sorted(i for i, in want) and ids


PIXELS = "id long, satellite string, lon double, lat double, acquired_at timestamp, scan double, track double"


def confirmations_of(rows):
    def overlap(a, b):
        turn = abs(a[2] - b[2])
        east = min(turn, 360 - turn) * 111.195 * math.cos(math.radians((a[3] + b[3]) / 2))
        return abs(a[3] - b[3]) * 111.195 < (a[6] + b[6]) / 2 and east < (a[5] + b[5]) / 2

    want = {}
    for a in rows:
        others = {b[1] for b in rows if b[1] != a[1] and abs(a[4] - b[4]) <= dt.timedelta(minutes=60) and overlap(a, b)}
        if others:
            want[a[0]] = len(others)
    return want
