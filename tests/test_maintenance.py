"""Audits, keyed updates, approximate statistics and fire events on small built tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from emberlake.operators import quality, stats, updates, weather
from emberlake.sources.tables import conform


def _users(spark):
    # Made-up users for the test, with broken fields on purpose.
    rows = [
        (1, "ana@example.org", "ana", "h", "viewer", True),
        (2, "ANA@example.org", "an", "h", "analyst", None),
        (3, "no-at-sign", "carlos", "h", "brigadier", False),
        (3, "dup@example.org", "dup", "h", "admin", True),
        (4, "x" * 300, "y" * 101, None, "viewer", True),
    ]
    df = spark.createDataFrame(rows, "id long, email string, username string, hashed_password string, "
                                     "role string, is_active boolean")
    return conform(df, "users", "2025-07-30T12:00:00Z")


def test_constraint_rules_find_injected_violations(spark):
    found = {(r.row_id, r.rule, r.column_name) for r in quality.constraint_rows(_users(spark), "users").collect()}
    assert (2, "min_length", "username") in found
    assert (3, "email_shape", "email") in found
    assert (4, "max_length", "email") in found and (4, "max_length", "username") in found
    assert (4, "not_null", "hashed_password") in found
    assert (4, "email_shape", "email") in found
    assert not any(r[0] == 1 for r in found)


def test_duplicates_report_every_row_of_a_repeated_value(spark):
    users = _users(spark)
    rows = quality.duplicate_rows(users, "users", ["id"], "id").collect()
    assert sorted(r.row_id for r in rows) == [3, 3]
    assert quality.duplicate_rows(users, "users", ["email"], "email").count() == 0


def test_orphans(spark):
    alerts = spark.createDataFrame([(10, 1), (11, 99), (12, None)], "id long, user_id long")
    got = {(r.row_id, r.column_name) for r in quality.orphan_rows(alerts, "alerts", "user_id", _users(spark)).collect()}
    assert got == {(11, "user_id")}


def test_mark_read_overwrites_and_reports_unknown(spark):
    t = dt.datetime(2025, 7, 1, 10, 0)
    alerts = spark.createDataFrame(
        [(1, "failed", None, t), (2, "read", t, t), (3, "pending", None, t)],
        "id long, status string, read_at timestamp, updated_at timestamp")
    marks = spark.createDataFrame(
        [(1, t + dt.timedelta(hours=1)), (1, t + dt.timedelta(hours=3)), (2, t + dt.timedelta(hours=2)),
         (2, t + dt.timedelta(hours=2)), (77, t)], "alert_id long, marked_at timestamp")
    got = {r.id: r for r in updates.mark_read(alerts, marks).collect()}
    assert got[1].status == "read" and got[1].read_at == t + dt.timedelta(hours=3)
    assert got[2].read_at == got[2].updated_at == t + dt.timedelta(hours=2)
    assert got[3].status == "pending" and got[3].read_at is None and got[3].updated_at == t
    assert [r.alert_id for r in updates.unknown_marks(alerts, marks).collect()] == [77]


def test_profile_requests_last_given_value_wins(spark):
    users = _users(spark)
    t = dt.datetime(2025, 7, 1)
    requests = spark.createDataFrame(
        [(1, t, "ana@example.org", "Ana A", None, None), (2, t + dt.timedelta(1), "ana@example.org", None, "admin", False),
         (3, t + dt.timedelta(2), "ana@example.org", "Ana B", None, None), (4, t, "nobody@example.org", "X", None, None)],
        "request_id long, requested_at timestamp, email string, full_name string, role string, is_active boolean")
    for c in ["phone", "telegram_chat_id"]:
        requests = requests.withColumn(c, F.lit(None).cast("string"))
    for c in ["notify_by_email", "notify_by_telegram", "notify_by_push"]:
        requests = requests.withColumn(c, F.lit(None).cast("boolean"))
    got = {r.id: r for r in updates.stamp_profiles(users, requests, "2025-08-01T00:00:00Z").collect()}
    assert got[1].full_name == "Ana B" and got[1].role == "admin" and got[1].is_active is False
    assert got[1].updated_at == dt.datetime(2025, 8, 1)
    assert got[2].updated_at != dt.datetime(2025, 8, 1) and got[2].role == "analyst"


def test_frp_quantiles_rank_error(spark, small_dir):
    got = {r.satellite: r for r in stats.frp_quantiles_approx(spark, small_dir).collect()}
    hs = spark.read.parquet(f"{small_dir}/hotspots.parquet").filter(F.col("frp").isNotNull() & ~F.isnan("frp"))
    for sat, values in hs.groupBy("satellite").agg(F.collect_list("frp").alias("v")).collect():
        values = sorted(values)
        n = len(values)
        row = got[sat]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_fwi_reference_day():
    # First day of the published FWI test series (start-up values, April, 17 C, 42% humidity,
    # 25 km/h wind, no rain): 87.7, 8.5, 19.0, 10.9, 8.5 and 10.1 to one decimal.
    ffmc = weather.ffmc_step(85.0, 17.0, 42.0, 25.0, 0.0)
    dmc = weather.dmc_step(6.0, 17.0, 42.0, 0.0, 4, 45.0)
    dc = weather.dc_step(15.0, 17.0, 0.0, 4, 45.0)
    isi = weather.isi_of(ffmc, 25.0)
    bui = weather.bui_of(dmc, dc)
    fwi = weather.fwi_of(isi, bui)
    assert round(ffmc, 1) == 87.7 and round(dmc, 1) == 8.5 and round(dc, 1) == 19.0
    assert round(isi, 1) == 10.9 and round(bui, 1) == 8.5 and round(fwi, 1) == 10.1
    assert all(math.isfinite(v) for v in (ffmc, dmc, dc, isi, bui, fwi))


def test_fwi_reference_week():
    """The first days of the published test series, as two points whose rows alternate."""
    readings = [(17.0, 42.0, 25.0, 0.0), (20.0, 21.0, 25.0, 2.4), (8.5, 40.0, 17.0, 0.0), (6.5, 25.0, 6.0, 0.0), (13.0, 34.0, 24.0, 0.0)]
    want = [(87.7, 8.5, 19.0, 10.9, 8.5, 10.1), (86.2, 10.4, 23.6, 8.8, 10.4, 9.3), (87.0, 11.8, 26.1, 6.5, 11.7, 7.6),
            (88.8, 13.2, 28.2, 4.9, 13.1, 6.2), (89.1, 15.4, 31.5, 12.6, 15.3, 14.8)]
    days = pd.DataFrame([(lon, 45.0, dt.date(2025, 4, 13 + i), *r) for i, r in enumerate(readings) for lon in (1.0, 2.0)],
                        columns=["lon", "lat", "day", "temperature", "humidity", "wind", "rain"])
    got = pd.concat(weather.fwi_series(iter([days[:3], days[3:]])))
    codes = ["ffmc", "dmc", "dc", "isi", "bui", "fwi"]
    for lon in (1.0, 2.0):
        assert [tuple(r) for r in got[got.lon == lon][codes].round(1).to_numpy()] == want


def _brute_components(points, cell, gap):
    nodes = {(math.floor(lon / cell), math.floor(lat / cell), day) for _, lon, lat, day in points}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for (x, y, d) in nodes:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dd in range(-gap, gap + 1):
                    other = (x + dx, y + dy, d + dt.timedelta(days=dd))
                    if other in parent:
                        parent[find(other)] = find((x, y, d))
    groups = {}
    for hid, lon, lat, day in points:
        groups.setdefault(find((math.floor(lon / cell), math.floor(lat / cell), day)), set()).add(hid)
    return sorted(sorted(g) for g in groups.values())
