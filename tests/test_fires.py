"""Fires day by day: perimeters, weekly figures per province, and follow-up alerts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from emberlake.operators import  followups
from emberlake.sources.tables import read_table
from emberlake.sources.versions import VersionedTable
from pyspark.sql import functions as F

DAY = dt.date(2025, 7, 1)


def turns(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def inside(ring, x, y):
    odd = False
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if (a.lat > y) != (b.lat > y) and x < (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat) + a.lon:
            odd = not odd
    return odd


def test_due_follow_ups(spark):
    def at(hour):
        return dt.datetime(2025, 7, 1, hour, tzinfo=dt.timezone.utc)

    fires = spark.createDataFrame([("a", 1, "active"), ("b", 2, "contained"), ("c", 3, "active")], "label string, fire_id long, status string")
    members = spark.createDataFrame([("a", 10, at(8)), ("a", 11, at(20)), ("b", 20, at(3)), ("c", 30, at(5)), ("c", 31, at(11))],
                                    "label string, hotspot_id long, acquired_at timestamp")
    users = spark.createDataFrame([(1, True), (2, True), (3, False), (4, None), (5, True)], "id long, is_active boolean")
    alerts = spark.createDataFrame([
        (1, 1, 10, "new_fire", at(7)), (2, 1, 11, "fire_update", at(21)), (3, 1, 20, "new_fire", at(4)), (4, 1, 20, "fire_contained", at(4)),
        (5, 2, 20, "fire_contained", at(4)), (6, 2, 20, "fire_update", at(5)), (7, 2, 30, "new_fire", at(11)), (8, 3, 20, "new_fire", at(4)),
        (9, 4, 20, "new_fire", at(4)), (10, 5, 31, "fire_contained", at(6)), (11, 5, 20, "high_risk_area", at(6)), (12, 5, 10, "new_fire", None),
        (13, None, 20, "new_fire", at(4)), (14, 5, 99, "new_fire", at(4))], "id long, user_id long, hotspot_id long, alert_type string, created_at timestamp")
    due = followups.due_alerts(fires, members, alerts, users, F.lit(at(12)))
    assert sorted(map(tuple, due.collect())) == [(1, 1, 10, "fire_update"), (2, 2, 20, "fire_contained"), (5, 3, 31, "fire_update")]


def test_follow_ups_are_stored_once(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("alerts", "users", "hotspots"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    root = VersionedTable.beside(folder, "alerts").root
    before = read_table(spark, folder, "alerts").agg({"id": "max", "*": "count"}).first()
    for _ in range(2):
        raised = followups.fire_followup_alerts(spark, folder, alerts_root=root).collect()
        assert raised and min(r.id for r in raised) > before[0] and len({(r.user_id, r.fire_id) for r in raised}) == len(raised)
        assert read_table(spark, folder, "alerts").count() == before[1] + len(raised)
    assert followups.fire_followup_alerts(spark, folder, as_of="2025-07-30T12:00:01Z", alerts_root=root).count() == 0
