"""Field parsing and styling rules on small hand-made rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from emberlake.functions import fields as fx


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_read_number(spark):
    values = ["1.5", " 2 ", "-3e2", "+.5", "1.", "nan", "-Inf", "1d", "1,25", "n/a", "", None, "-", "1f"]
    got = _one(spark, fx.read_number, values)
    assert got[:5] == [1.5, 2.0, -300.0, 0.5, 1.0]
    assert math.isnan(got[5]) and got[6] == float("-inf")
    assert got[7:] == [None] * 7


def test_read_int(spark):
    assert _one(spark, fx.read_int, ["85", "0", "85.0", "high", " 7 ", "101", "", None]) == [
        85, 0, None, None, 7, 101, None, None]


def test_acquisition_date(spark):
    got = _one(spark, fx.acquisition_date, ["2025-07-04", "2025-7-4", "2025-02-30", "2025", "", None,
                                           " 2025-07-04", "0000-01-01", "2025-001-05", "07/04/2025"])
    assert [str(g) if g else None for g in got] == ["2025-07-04", "2025-07-04"] + [None] * 8


def test_acquisition_time(spark):
    got = _one(spark, fx.acquisition_time, ["0342", "0000", "034259", "342", "", "2400", "1260", "03:42",
                                           "2359", None])
    assert got == ["03:42:00", "00:00:00", "03:42:00", None, None, None, None, None, "23:59:00", None]


def test_short_times_can_be_padded(spark):
    df = spark.createDataFrame([("342",), ("7",), ("0342",), ("",), (None,), ("34a",)], "v string")
    got = [r[0] for r in df.select(fx.acquisition_time(F.col("v"), pad_short_times=True)).collect()]
    assert got == ["03:42:00", "00:07:00", "03:42:00", None, None, None]


def test_detection_key_rounding(spark):
    # Values whose 5-decimal rounding depends on the exact binary value.
    values = [-31.4, -64.2, -0.000005, 0.000005, 0.015625, 12.345675, -0.0, 1e10, float("nan")]
    got = _one(spark, fx.fixed5, values, "double")
    assert got == ["%.5f" % v for v in values]
    df = spark.createDataFrame([(-31.4, -64.2, "2025-01-05", "0342", "N")],
                               "lat double, lon double, d string, t string, s string")
    key = df.select(fx.detection_key("lat", "lon", "d", "t", "s")).first()[0]
    assert key == "-31.40000_-64.20000_2025-01-05_0342_N"


def test_fixed5_matches_python_on_many_values(spark):
    import random

    rng = random.Random(7)
    values = [round(rng.uniform(-180, 180), 6) for _ in range(3000)]
    values += [k / 64 for k in range(-500, 500)]
    values += [rng.choice((-1, 1)) * 10 ** rng.uniform(-7, 37.6) for _ in range(3000)]
    values += [1e23, 2.0 ** 53, 2.0 ** 63, -2.0 ** 64, 0.999995, 0.9999951, 1999.999999]
    got = _one(spark, fx.fixed5, values, "double")
    assert got == ["%.5f" % v for v in values]


def test_instrument_and_confidence(spark):
    df = spark.createDataFrame([(None, "Terra"), ("", "noaa21"), (None, "NOAA-20"), (None, "N"),
                                ("viirs ", "Aqua")], "i string, s string")
    assert [r[0] for r in df.select(fx.infer_instrument("i", "s")).collect()] == [
        "MODIS", "VIIRS", None, None, "viirs "]
    conf = spark.createDataFrame([("low", None), ("Nominal", None), ("HIGH", 0), ("n", None), (None, 85),
                                  (" high", None), ("", None)], "c string, p int")
    assert [r[0] for r in conf.select(fx.confidence_percent("c", "p")).collect()] == [
        30, 70, 95, None, 85, None, None]


def test_resolve_sensor(spark):
    got = _one(spark, fx.resolve_sensor, ["viirs_snpp_nrt", "VIIRS", "modis", "MODIS_NRT", "Other ", None])
    assert got == ["VIIRS_SNPP_NRT", "VIIRS_SNPP_NRT", "MODIS_NRT", "MODIS_NRT", "Other ", None]
