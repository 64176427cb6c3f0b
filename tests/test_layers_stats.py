"""GeoJSON, estimates and zone pairing checked against direct evaluation."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from emberlake.operators import  stats, weather
from emberlake.operators.feed_parse import normalized_both
from emberlake.sources.tables import read_table

from .conftest import assert_same_rows, normalized_rows


def test_distinct_keys_estimate_within_five_percent(spark, small_dir):
    rows = normalized_both(spark, small_dir).filter(F.col("acq_date").isNotNull())
    exact = {r.acq_date: r.n for r in rows.groupBy("acq_date").agg(F.countDistinct("external_id").alias("n")).collect()}
    approx = {r.acq_date: r.approx_keys for r in stats.distinct_detections_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_risk_levels(spark):
    df = spark.createDataFrame([(v,) for v in [None, float("nan"), 0.0, 5.19, 5.2, 11.2, 21.3, 37.9, 38.0, 50.0, 99.0]],
                               "fwi double")
    got = [r[0] for r in df.select(weather.risk_level(F.col("fwi"))).collect()]
    assert got == [None, None, "very_low", "very_low", "low", "moderate", "high", "high", "very_high", "extreme",
                   "extreme"]


def test_dashboard_figures(spark, small_dir, duck):
    def inside(ring, x, y):
        edges = zip(ring, ring[1:] + ring[:1])
        return sum((a["lat"] > y) != (b["lat"] > y) and x < a["lon"] + (y - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
                   for a, b in edges) % 2 == 1

    day = "TIMESTAMPTZ '2025-07-30 12:00:00+00'"
    fires = duck.execute(f"""SELECT DISTINCT id, location.lon, location.lat FROM hotspots WHERE status = 'active'
        AND acquired_at > {day} - INTERVAL 24 HOUR AND acquired_at <= {day}""").fetchall()
    provinces = duck.execute("SELECT geometry FROM provinces").fetchall()
    affected = sum(any(inside(g[0], x, y) and not any(inside(h, x, y) for h in g[1:]) for _, x, y in fires) for (g,) in provinces)
    alerts = duck.execute("SELECT count(*) FROM alerts WHERE CAST(created_at AS DATE) = DATE '2025-07-30'").fetchone()[0]
    found = stats.dashboard_figures(spark, small_dir).collect()
    assert [(r.active_fires, r.alerts_today, r.provinces_affected) for r in found] == [(len(fires), alerts, affected)] and affected


def test_risk_zone_levels_follow_the_daily_index(spark, small_dir, tmp_path):
    import datetime as dt

    zones = weather.risk_zone_levels(spark, small_dir, out_path=str(tmp_path / "zones")).collect()
    daily = [r for r in weather.fire_weather_index(spark, small_dir).collect() if r.fwi is not None]
    weekly = {}
    for r in daily:
        monday = r.day - dt.timedelta(days=r.day.weekday())
        key = (r.lon, r.lat, monday)
        weekly[key] = max(weekly.get(key, float("-inf")), r.fwi)
    assert len(zones) == len(weekly)
    levels = [name for name, _ in weather.RISK_LEVELS]
    starts = [start for _, start in weather.RISK_LEVELS]
    stored_max = max(r.id for r in read_table(spark, small_dir, "risk_zones").collect())
    assert sorted(z.id for z in zones) == list(range(stored_max + 1, stored_max + 1 + len(zones)))
    for z in zones:
        ring = z.geometry[0]
        lon = (ring[0].lon + ring[2].lon) / 2
        lat = (ring[0].lat + ring[2].lat) / 2
        key = min(weekly, key=lambda k: abs(k[0] - lon) + abs(k[1] - lat) + abs((k[2] - z.valid_from.date()).days))
        assert abs(z.fwi_value - weekly[key]) < 1e-9
        assert z.risk_level == levels[max(i for i, s in enumerate(starts) if z.fwi_value >= s)]
        assert z.valid_to - z.valid_from == dt.timedelta(days=7) and z.valid_from.weekday() == 0


def test_fire_weather_index_matches_direct_daily_run(spark, small_dir):
    import pandas as pd

    raw = read_table(spark, small_dir, "weather_data").collect()
    readings = {}
    for r in sorted(raw, key=lambda r: r.id):
        key = (r.location.lon, r.location.lat, r.observation_time)
        readings.setdefault(key, r)
    days = {}
    for (lon, lat, t), r in readings.items():
        days.setdefault((lon, lat, t.date()), []).append((t, r))
    rows = []
    for (lon, lat, day), obs in days.items():
        noon = (12.0 - lon / 15.0) % 24.0

        def gap(t):
            d = abs(t.hour + t.minute / 60.0 - noon)
            return min(d, 24.0 - d)
        best = min(obs, key=lambda o: gap(o[0]))[1]
        rain = sum(o[1].precipitation for o in obs if o[1].precipitation is not None)
        rows.append((lon, lat, day, best.temperature_2m, best.relative_humidity_2m, best.wind_speed_10m, rain))
    frame = pd.DataFrame(rows, columns=["lon", "lat", "day", "temperature", "humidity", "wind", "rain"])
    want = {}
    for _, group in frame.groupby(["lon", "lat"]):
        alone = next(weather.fwi_series(iter([group.sort_values("day")])))
        for r in alone.itertuples(index=False):
            want[(r.lon, r.lat, r.day)] = r.fwi
    got = {(r.lon, r.lat, r.day): r.fwi for r in weather.fire_weather_index(spark, small_dir).collect()}
    assert set(got) == set(want)
    for key, value in got.items():
        other = want[key]
        assert (value is None and (other is None or other != other)) or abs(value - other) < 1e-9


def test_stored_fire_weather_gives_the_same_figures(spark, small_dir, tmp_path):
    path = str(tmp_path / "fire-weather")
    stored = weather.fire_weather_index(spark, small_dir, out_path=path)
    computed = weather.fire_weather_index(spark, small_dir)
    assert normalized_rows(stored.collect()) == normalized_rows(computed.collect())
    figures = stats.dashboard_figures(spark, small_dir).first()
    again = stats.dashboard_figures(spark, small_dir, fire_weather_path=path).first()
    assert figures.mean_fwi == pytest.approx(again.mean_fwi) and figures[:3] == again[:3]


def test_feed_latency(spark, small_dir, duck):
    assert assert_same_rows(stats.feed_latency(spark, small_dir), duck, stats.FEED_LATENCY_SQL) > 10
