"""Values at and beyond the edges: far positions, date lines, limits, damaged files.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from emberlake.operators import detections, quality
from emberlake.plans import ingest

HOTSPOT = "id long, location struct<lon:double,lat:double>, acq_date date, status string, acquired_at timestamp"
DAY = dt.date(2025, 7, 30)
NOON = dt.datetime(2025, 7, 30, 12, tzinfo=dt.timezone.utc)


def write_tables(spark, folder, points, users):
    rows = [(i, p, DAY, "active", NOON) for i, p in enumerate(points)]
    spark.createDataFrame(rows, HOTSPOT).write.parquet(f"{folder}/hotspots.parquet")
    schema = ("id long, role string, last_known_location struct<lon:double,lat:double>, "
              "area_of_interest array<array<struct<lon:double,lat:double>>>")
    spark.createDataFrame(users, schema).write.parquet(f"{folder}/users.parquet")


def test_email_shape_refuses_a_final_line_break(spark):
    shapes = spark.createDataFrame([("a@b.co",), ("a@b.co\n",), ("a b@c.de",)], "email string")
    assert [r[0] for r in shapes.select(F.col("email").rlike(quality.EMAIL_SHAPE)).collect()] == [True, False, False]


def test_session_clock_moves_every_job(spark, small_dir):
    spark.conf.set("emberlake.as_of", "2025-07-20T12:00:00Z")
    try:
        moved = detections.hotspots_total(spark, small_dir).collect()
    finally:
        spark.conf.unset("emberlake.as_of")
    assert moved == detections.hotspots_total(spark, small_dir, as_of="2025-07-20T12:00:00Z").collect()


def test_damaged_feed_fails_alone(spark, small_dir, tmp_path):
    """One VIIRS data file is overwritten in the middle; MODIS is still stored."""
    for name in ("hotspots", "modis_feed"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    damaged = tmp_path / "viirs_feed.parquet"
    shutil.copyfile(f"{small_dir}/viirs_feed.parquet", damaged)
    os.chmod(damaged, 0o644)
    size = damaged.stat().st_size
    with open(damaged, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * (size // 2))
    report = {r.sensor: r for r in ingest.ingest_all_sensors(spark, str(tmp_path)).collect()}
    modis = [r for s, r in report.items() if s.startswith("MODIS")]
    viirs = [r for s, r in report.items() if s.startswith("VIIRS")]
    assert viirs and not any(r.success for r in viirs) and all(r.success for r in modis)
