"""Write paths: partitioned layout, partition rewrites, appends and exports."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from emberlake.operators import updates
from emberlake.plans.tables import hotspots_partitioned_write
from emberlake.sources.tables import read_table, table_path

from .conftest import normalized_rows


def test_partitioned_layout_reads_back_equal(spark, small_dir, tmp_path):
    out = str(tmp_path / "by_date")
    counts = {r.acq_date: r.n for r in hotspots_partitioned_write(spark, small_dir, out_path=out).collect()}
    original = read_table(spark, small_dir, "hotspots")
    assert sum(counts.values()) == original.count()
    back = spark.read.parquet(out).select(*original.columns)
    assert normalized_rows(back.collect()) == normalized_rows(original.collect())
    assert len(glob.glob(f"{out}/acq_date=*")) == original.select("acq_date").distinct().count()


def test_mark_read_rewrites_only_touched_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "alerts")
    updates.layout_alerts(read_table(spark, small_dir, "alerts"), path)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/created_date=*/*.parquet")}
    marks = spark.read.parquet(table_path(small_dir, "read_marks")).limit(3)
    marked_ids = [r.alert_id for r in marks.collect()]
    days = {str(r.created_date) for r in spark.read.parquet(path).filter(F.col("id").isin(marked_ids))
            .select("created_date").collect()}
    rewritten = updates.apply_read_marks(spark, path, marks, str(tmp_path / "unknown"))
    assert rewritten == len(days)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/created_date=*/*.parquet")}
    untouched = [p for p in before if not any(f"created_date={d}" in p for d in days)]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    rows = spark.read.parquet(path).filter(F.col("id").isin(marked_ids)).collect()
    assert rows and all(r.status == "read" and r.read_at is not None for r in rows)
    assert spark.read.parquet(path).count() == read_table(spark, small_dir, "alerts").count()
