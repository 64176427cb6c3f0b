"""Stored tables with several writers: commits, repeats, merges and readers of the folder."""

from __future__ import annotations

import datetime as dt

from emberlake.operators.alerts import alerts_page
from emberlake.session import literal_rows
from emberlake.sources.tables import conform
from emberlake.sources.versions import VersionedTable, newest_version


def detections(spark, *ids, day="2025-07-01"):
    return conform(literal_rows(spark, [(i, dt.date.fromisoformat(day), f"k{i}") for i in ids],
                                "id long, acq_date date, external_id string"), "hotspots")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_commits_repeats_and_merges(spark, tmp_path):
    base = str(tmp_path / "base.parquet")
    detections(spark, 1, 2).write.parquet(base)
    table = VersionedTable(str(tmp_path / "added"), "hotspots", (base,), "acq_date")
    assert ids(table.additions(spark)) == [] and ids(table.read(spark)) == [1, 2] and table.largest_id(spark) == 2
    assert table.commit(detections(spark, 3, 4), "a") == 2
    assert table.commit(detections(spark, 5, day="2025-07-02"), "b") == 1
    assert table.commit(detections(spark), "c") == 0
    assert ids(table.read(spark)) == [1, 2, 3, 4, 5] and ids(table.read(spark, without="a")) == [1, 2, 5]
    assert table.largest_id(spark) == 5 and table.largest_id(spark, without="b") == 4

    # A repeated label replaces its rows, also by none.
    table.commit(detections(spark, 3, 6), "a")
    assert ids(table.additions(spark)) == [3, 5, 6]
    table.commit(detections(spark), "b")
    assert ids(table.additions(spark)) == [3, 6]

    # An open reader keeps the version it saw.
    before = table.additions(spark)
    table.commit(detections(spark, 7), "d")
    table.commit(detections(spark, 8), "e")
    table.merge(spark, keep="e", at=2)
    entries = table.entries(spark)
    assert [(e.level, e.largest_id) for e in entries] == [(1, 7), (0, 8)] and ids(before) == [3, 6]
    assert ids(table.read(spark)) == [1, 2, 3, 6, 7, 8] and table.additions(spark).columns == before.columns


def test_an_incomplete_version_is_not_read(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), "hotspots")
    table.commit(detections(spark, 1), "a")
    (tmp_path / "t" / "versions" / "version=2").mkdir()
    assert newest_version(spark, f"{table.root}/versions").endswith("version=1")
    table.commit(detections(spark, 2), "b")
    assert ids(table.additions(spark)) == [1, 2]


def test_jobs_see_rows_committed_beside_a_table(spark, tmp_path):
    def alerts(*ids):
        return conform(literal_rows(spark, [(i, "new_fire", "low", "t", dt.datetime(2025, 7, 30)) for i in ids],
                                    "id long, alert_type string, severity string, title string, created_at timestamp"), "alerts")

    alerts(1).write.parquet(str(tmp_path / "alerts.parquet"))
    assert ids(alerts_page(spark, str(tmp_path))) == [1]
    VersionedTable.beside(str(tmp_path), "alerts").commit(alerts(2, 3), "more")
    assert ids(alerts_page(spark, str(tmp_path))) == [1, 2, 3]
