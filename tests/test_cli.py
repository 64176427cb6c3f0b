"""The command-line runner finds jobs and passes parameters through."""

from __future__ import annotations

from emberlake.__main__ import jobs, main


def test_run_job_and_write(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["hotspots_summary", small_dir, "--days", "3", "--as_of", "2025-07-30T00:00:00Z", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.period_days for r in rows} == {3} and any(r.dimension == "total" for r in rows)
