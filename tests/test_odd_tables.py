"""Laws that must hold on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from emberlake.operators import alerts, detections, keys, updates
from emberlake.plans import ingest
from emberlake.sources.tables import read_table


def test_summaries_sum_to_totals(spark, odd_dir):
    for rows in (detections.hotspots_summary(spark, odd_dir, days=30).collect(),
                 alerts.alerts_summary(spark, odd_dir, days=30).collect()):
        total = [r.n for r in rows if r.dimension == "total"][0]
        for dim in {r.dimension for r in rows} - {"total"}:
            assert sum(r.n for r in rows if r.dimension == dim) == total


def test_batch_splits_into_stored_and_new(spark, odd_dir):
    batch = keys.feed_batch(spark, odd_dir)
    stored = read_table(spark, odd_dir, "hotspots")
    new_rows = keys.not_stored(batch, stored).count()
    old_rows = batch.join(keys.existing(batch, stored), keys.KEY, "left_semi").count()
    assert new_rows + old_rows == batch.count()


def test_ingest_report_laws(spark, odd_dir):
    for row in ingest.ingest_report(spark, odd_dir, sensors=["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT",
                                                             "VIIRS_NOAA21_NRT", "MODIS_NRT"]).collect():
        assert row.success
        assert min(row.fetched, row.inserted, row.duplicates, row.rejected, row.repeated) >= 0
        assert row.inserted + row.repeated <= row.fetched


def test_mark_read_keeps_every_alert(spark, odd_dir):
    before = read_table(spark, odd_dir, "alerts").count()
    after = updates.alerts_mark_read(spark, odd_dir)
    assert after.count() == before
    marked = spark.read.parquet(f"{odd_dir}/read_marks.parquet").select("alert_id").distinct()
    hit = after.join(marked, after["id"] == marked["alert_id"], "left_semi")
    assert hit.filter(F.col("status") != "read").count() == 0
