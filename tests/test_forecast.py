"""The fire risk forecast: better than a constant, blind to later rows, and complete."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.operators import forecast
from emberlake.sources.tables import read_table


@pytest.mark.parametrize("start,cutoff,horizon", [("2025-06-01", "2025-07-17", 14), ("2025-06-10", "2025-07-10", 5), ("2025-07-10", "2025-07-20", 7)])
def test_forecast_beats_the_constant_one(spark, small_dir, duck, tmp_path, start, cutoff, horizon):
    report = str(tmp_path / "report")
    rows = forecast.fire_risk_forecast(spark, small_dir, start, cutoff, horizon, report).collect()
    areas = {(int(a), int(b)) for a, b in duck.execute(
        f"SELECT DISTINCT floor(longitude), floor(latitude) FROM hotspots WHERE acq_date >= '{start}' AND acq_date < '{cutoff}'").fetchall()}
    seen = {(int(a), int(b), d) for a, b, d in duck.execute("SELECT DISTINCT floor(longitude), floor(latitude), acq_date FROM hotspots").fetchall()}
    days = [dt.date.fromisoformat(cutoff) + dt.timedelta(days=i) for i in range(horizon)]
    assert sorted((r.lon, r.lat, r.day) for r in rows) == sorted((*a, d) for a in areas for d in days)
    assert all(r.burned == ((r.lon, r.lat, r.day) in seen) and 0 <= r.probability <= 1 for r in rows)
    past = sum(1 for a, b, d in seen if start <= d.isoformat() < cutoff)
    share = past / len(areas) / (days[0] - dt.date.fromisoformat(start)).days
    found = spark.read.parquet(report).first()
    assert found.error == pytest.approx(sum((r.probability - r.burned) ** 2 for r in rows) / len(rows))
    assert found.constant_error == pytest.approx(sum((share - r.burned) ** 2 for r in rows) / len(rows))
    assert found.error < found.constant_error


def test_later_rows_change_no_probability(spark, small_dir, tmp_path):
    cutoff = "2025-07-17"
    read_table(spark, small_dir, "hotspots").filter(F.col("acq_date") < cutoff).write.parquet(str(tmp_path / "hotspots.parquet"))
    read_table(spark, small_dir, "weather_data").filter(F.col("observation_time") < F.lit(cutoff).cast("timestamp")) \
        .write.parquet(str(tmp_path / "weather_data.parquet"))

    def chances(folder):
        return {(r.lon, r.lat, r.day): r.probability for r in forecast.fire_risk_forecast(spark, folder, cutoff=cutoff).collect()}

    early, full = chances(str(tmp_path)), chances(small_dir)
    assert early.keys() == full.keys() and all(early[k] == pytest.approx(full[k], abs=1e-9) for k in full)
