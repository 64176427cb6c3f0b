"""Ingest: report laws, replay safety, sensor order and a failing source."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from emberlake.plans import ingest
from emberlake.plans.tables import hotspots_append
from emberlake.operators import feed_parse, keys
from emberlake.session import checkpointed
from emberlake.sources.feeds import read_feed_csv
from emberlake.sources.tables import read_table, table_path

from .conftest import normalized_rows

SENSORS = ["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "MODIS_NRT"]


def test_report_laws_and_replay(spark, small_dir, tmp_path):
    append = str(tmp_path / "appended")
    first = ingest.ingest_all_sensors(spark, small_dir, sensors=SENSORS, append_path=append).collect()
    assert [r.rank for r in first] == [1, 2, 3, 4]
    stored = spark.read.parquet(append)
    assert stored.count() == sum(r.inserted for r in first)
    assert stored.select("acq_date", "external_id").distinct().count() == stored.count()
    base_max = spark.read.parquet(table_path(small_dir, "hotspots")).agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in stored.select("id").collect())
    assert ids == list(range(base_max + 1, base_max + 1 + len(ids)))
    again = ingest.ingest_all_sensors(spark, small_dir, sensors=SENSORS, append_path=append).collect()
    assert all(r.inserted == 0 for r in again)
    assert spark.read.parquet(append).count() == stored.count()
    for a, b in zip(first, again):
        assert a.fetched == b.fetched and a.rejected == b.rejected


def test_valid_rows_split_into_inserted_repeated_and_stored(spark, small_dir):
    report = {r.rank: r for r in ingest.ingest_report(spark, small_dir, sensors=SENSORS).collect()}
    assert all(r.success for r in report.values())
    # Recount valid rows per sensor from the feeds directly.
    sources = ingest.FeedSources.in_folder(small_dir)
    readable, failed = ingest.check_sources(spark, sources, list(enumerate(SENSORS, start=1)))
    assert not failed
    from emberlake.clock import resolve_ingest_as_of
    from emberlake.sources.tables import read_table

    classified = ingest.classify(spark, readable, read_table(spark, small_dir, "hotspots"), "ARG", 10,
                                 resolve_ingest_as_of())
    valid = classified.filter(~F.col("rejected") & F.col("acq_date").isNotNull())
    stored_rows = valid.filter(F.col("stored_before") | (F.col("first.rank") < F.col("rank")))
    for rank, row in report.items():
        n_valid = valid.filter(F.col("rank") == rank).count()
        n_stored = stored_rows.filter(F.col("rank") == rank).count()
        assert n_valid == row.inserted + row.repeated + n_stored


def test_batch_dates_prune_the_store_without_a_list(spark, tmp_path):
    days = spark.range(40).selectExpr("id", "date_add(date'2025-07-01', int(id)) AS acq_date")
    days.write.partitionBy("acq_date").parquet(str(tmp_path / "store"))
    stored = spark.read.parquet(str(tmp_path / "store"))
    batch = checkpointed(days.filter("id % 20 = 3").union(spark.sql("SELECT 0L, CAST(NULL AS date)")))
    found = keys.on_dates(stored.union(stored), batch)
    assert sorted(r.id for r in found.collect()) == [3, 3, 23, 23]
    plan = found._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan and "2025-07-04" not in plan
    assert keys.on_dates(stored, batch.limit(0)).count() == 0


def test_failing_source_does_not_stop_the_rest(spark, small_dir, tmp_path):
    bad = str(tmp_path / "bad_modis.parquet")
    spark.createDataFrame([("x",)], "something string").write.parquet(bad)
    sources = ingest.FeedSources(table_path(small_dir, "viirs_feed"), bad)
    result = ingest.ingest(spark, sources, [table_path(small_dir, "hotspots")], str(tmp_path / "app"),
                           sensors=["VIIRS_SNPP_NRT", "MODIS_NRT"], as_of="2025-08-03T12:00:00Z", write=False)
    rows = {r.sensor: r for r in result.report.collect()}
    assert rows["VIIRS_SNPP_NRT"].success and rows["VIIRS_SNPP_NRT"].error is None
    assert not rows["MODIS_NRT"].success and rows["MODIS_NRT"].fetched == 0 and rows["MODIS_NRT"].error


def test_totals_sum_the_report(spark, small_dir):
    t = ingest.ingest_totals(spark, small_dir).first()
    assert t.sensors_run == len(t.results) == 3
    assert t.inserted == sum(r.inserted for r in t.results)
    assert [r.rank for r in t.results] == [1, 2, 3]


def test_append_twice_writes_once(spark, small_dir, tmp_path):
    append = str(tmp_path / "app")
    first = hotspots_append(spark, small_dir, append_path=append).first().written
    assert first == keys.assign_ids(spark, small_dir).count()
    assert hotspots_append(spark, small_dir, append_path=append).first().written == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_append_sorts_new_rows_into_ranges_once(spark, folder, tmp_path, request, monkeypatch):
    tables, append = request.getfixturevalue(folder), str(tmp_path / "app")
    batch = keys.feed_batch(spark, tables, "2025-08-03T12:00:00Z")
    firsts = keys.first_per_key(batch, [c for c in feed_parse.NORMALIZED_COLUMNS if c not in keys.KEY])
    want = keys.not_stored(firsts, read_table(spark, tables, "hotspots")).select(*feed_parse.NORMALIZED_COLUMNS).collect()
    ranged, frame = [], type(batch)
    whole = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *by: ranged.append(df.columns) or whole(df, *by))
    assert hotspots_append(spark, tables, append_path=append, as_of="2025-08-03T12:00:00Z").first().written == len(want) > 0
    assert [sorted(columns) for columns in ranged] == [sorted(feed_parse.NORMALIZED_COLUMNS)]
    got = spark.read.parquet(append)
    assert normalized_rows(got.select(*feed_parse.NORMALIZED_COLUMNS).collect()) == normalized_rows(want)
    ordered = [r.id for r in got.orderBy(*keys.KEY).select("id").collect()]
    assert ordered == list(range(ordered[0], ordered[0] + len(want)))


def test_csv_reader_keeps_blank_and_missing_apart(spark, tmp_path):
    folder = tmp_path / "VIIRS_SNPP_NRT" / "ARG"
    os.makedirs(folder)
    header = ("latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,instrument,"
              "confidence,version,bright_ti5,frp,daynight")
    # Made-up feed lines for the test: a full line, a blank instrument and a cut-off line.
    lines = [header,
             "-31.4,-64.2,330.1,0.4,0.4,2025-01-05,0342,N,VIIRS,n,2.0NRT,290.1,5.5,N",
             "-31.5,-64.3,330.1,0.4,0.4,2025-01-05,0343,N,,n,2.0NRT,290.1,5.5,N",
             "-31.6,-64.4,330.1,0.4,0.4,2025-01-05"]
    (folder / "p00_20250105T0600.csv").write_text("\n".join(lines) + "\n")
    rows = read_feed_csv(spark, str(tmp_path / "*" / "*" / "*.csv"), "VIIRS").orderBy("latitude").collect()
    assert [r.sensor for r in rows] == ["VIIRS_SNPP_NRT"] * 3
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert rows[0].country == "ARG" and str(rows[0].landed_at) == "2025-01-05 06:00:00"
    assert rows[1].instrument == "" and rows[2].instrument is None and rows[2].acq_date == "2025-01-05"
    assert rows[2].acq_time is None


def test_csv_reader_rejects_wrong_header(spark, tmp_path):
    import pytest

    folder = tmp_path / "MODIS_NRT" / "ARG"
    os.makedirs(folder)
    (folder / "p00_20250105T0600.csv").write_text("lat,lon\n1,2\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, str(tmp_path / "*" / "*" / "*.csv"), "MODIS").collect()


def test_ingest_from_landed_csv_files(spark, tmp_path):
    header = ("latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,instrument,"
              "confidence,version,bright_ti5,frp,daynight")

    def land(folder, name, lines):
        os.makedirs(folder, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n")

    # Made-up landed feed files for the test.
    root = tmp_path / "landing"
    land(root / "VIIRS_SNPP_NRT" / "ARG", "p00_20250802T0600.csv", [
        header,
        "-31.40000,-64.20000,330.1,0.4,0.4,2025-08-01,0342,N,VIIRS,n,2.0NRT,290.1,5.5,N",
        "-31.40000,-64.20000,330.1,0.4,0.4,2025-08-01,0342,N,VIIRS,n,2.0NRT,290.1,5.5,N",
        "abc,-64.3,330.1,0.4,0.4,2025-08-01,0343,N,VIIRS,n,2.0NRT,290.1,5.5,N",
        "-31.6,-64.4,330.1,0.4,0.4,2025-02-30,0344,N,VIIRS,n,2.0NRT,290.1,5.5,N"])
    land(root / "viirs_noaa20_nrt" / "arg", "p00_20250802T0900.csv", [
        header,
        "-31.40000,-64.20000,330.1,0.4,0.4,2025-08-01,0342,N,VIIRS,n,2.0NRT,290.1,5.5,N",
        "-32.00000,-65.00000,331.0,0.4,0.4,2025-08-01,0400,N20,VIIRS,h,2.0NRT,291.0,7.5,N"])
    land(root / "MODIS_NRT" / "ARG", "p00_20250802T0600.csv", ["lat,lon", "1,2"])
    # Damaged files of another country and of an old date are not opened.
    land(root / "VIIRS_SNPP_NRT" / "BRA", "p00_20250802T0600.csv", ["lat,lon", "1,2"])
    land(root / "VIIRS_SNPP_NRT" / "ARG", "p00_20200802T0600.csv", ["lat,lon", "1,2"])
    store = str(tmp_path / "store.parquet")
    spark.range(1).selectExpr("CAST(5 AS BIGINT) AS id", "CAST(NULL AS DATE) AS acq_date",
                              "CAST(NULL AS STRING) AS external_id").write.parquet(store)
    append = str(tmp_path / "appended")
    result = ingest.ingest(spark, ingest.FeedSources.landed_csv(str(root)), [store], append, country="ARG",
                           days=3, as_of="2025-08-02T12:00:00Z",
                           sensors=["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "MODIS_NRT"])
    rows = {r.sensor: r for r in result.report.collect()}
    snpp, noaa20, modis = rows["VIIRS_SNPP_NRT"], rows["VIIRS_NOAA20_NRT"], rows["MODIS_NRT"]
    assert (snpp.fetched, snpp.rejected, snpp.inserted, snpp.repeated, snpp.duplicates) == (3, 1, 1, 1, 0)
    assert (noaa20.fetched, noaa20.inserted, noaa20.duplicates, noaa20.repeated) == (2, 1, 1, 0)
    assert not modis.success and modis.error
    stored = spark.read.parquet(append).orderBy("id").collect()
    assert [r.id for r in stored] == [6, 7]
    assert [r.external_id for r in stored] == ["-31.40000_-64.20000_2025-08-01_0342_N",
                                               "-32.00000_-65.00000_2025-08-01_0400_N20"]


def test_csv_line_numbers_across_splits(spark, tmp_path):
    folder = tmp_path / "VIIRS_NOAA20_NRT" / "BRA"
    os.makedirs(folder)
    header = ("latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,instrument,"
              "confidence,version,bright_ti5,frp,daynight")
    # Made-up feed lines for the test, enough to be read in several splits.
    lines = [f"-{10 + i / 1000:.5f},-50.00000,330.1,0.4,0.4,2025-08-01,0342,N20,VIIRS,n,2.0NRT,290.1,{i},N"
             for i in range(4000)]
    (folder / "p00_20250801T0600.csv").write_text("\n".join([header] + lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_feed_csv(spark, str(tmp_path / "*" / "*" / "*.csv"), "VIIRS")
        rows = df.select("line_no", "frp").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r.line_no for r in rows) == list(range(1, 4001))
    assert all(int(r.frp) == r.line_no - 1 for r in rows)
