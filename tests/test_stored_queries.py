"""Stored-table queries compared with their reference SQL at the smallest scale."""

from __future__ import annotations

import pytest

from emberlake.operators import alerts as al
from emberlake.operators import detections as det
from emberlake.operators import users as us

from .conftest import assert_same_rows

CASES = [
    (det.hotspots_date_range, det.HOTSPOTS_IN_DEFAULT_RANGE_SQL),
    (det.hotspots_bbox, det.HOTSPOTS_IN_VIEWPORT_SQL),
    (det.hotspots_by_attributes, det.HOTSPOT_ATTRIBUTES_SQL),
    (det.hotspots_min_frp, det.HOTSPOTS_AT_LEAST_50_MW_SQL),
    (det.hotspot_by_id, det.HOTSPOT_1_SQL),
    (det.public_columns, det.HOTSPOTS_PUBLIC_SQL),
    (det.hotspots_page, det.HOTSPOTS_FIRST_PAGE_SQL),
    (det.hotspots_page_count, det.HOTSPOTS_PAGE_COUNT_SQL),
    (det.hotspots_search, det.HOTSPOTS_SEARCH_SQL),
    (det.hotspots_latest, det.NEWEST_5000_HOTSPOTS_SQL),
    (det.hotspots_total, det.HOTSPOTS_LAST_7_DAYS_SQL),
    (det.hotspots_by_satellite, det.HOTSPOTS_PER_SATELLITE_SQL),
    (det.hotspots_by_day, det.HOTSPOTS_PER_DAY_SQL),
    (det.hotspots_summary, det.HOTSPOTS_SUMMARY_SQL),
    (al.alerts_filter, al.ALERTS_LAST_7_DAYS_SQL),
    (al.alert_by_id, al.ALERT_1_SQL),
    (al.alerts_page, al.ALERTS_FIRST_PAGE_SQL),
    (al.alerts_total, al.ALERTS_TOTAL_SQL),
    (al.alerts_by_severity, al.ALERTS_PER_SEVERITY_SQL),
    (al.alerts_by_status, al.ALERTS_PER_STATUS_SQL),
    (al.alerts_summary, al.ALERTS_SUMMARY_SQL),
    (us.users_filter, us.USERS_SQL),
    (us.user_by_id, us.USER_1_SQL),
    (us.users_page, us.USERS_FIRST_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def test_summary_laws(spark, small_dir):
    rows = det.hotspots_summary(spark, small_dir).collect()
    total = [r.n for r in rows if r.dimension == "total"]
    assert len(total) == 1
    assert sum(r.n for r in rows if r.dimension == "satellite") == total[0]
    assert sum(r.n for r in rows if r.dimension == "day") == total[0]


def test_empty_summary_has_zero_total(spark, small_dir):
    rows = det.hotspots_summary(spark, small_dir, days=1, as_of="2100-01-01T00:00:00Z").collect()
    assert [(r.dimension, r.key, r.n) for r in rows] == [("total", None, 0)]


def test_pages_are_disjoint_and_cover(spark, small_dir):
    kwargs = dict(start_date="2025-07-01", end_date="2025-07-30")
    total = det.hotspots_page_count(spark, small_dir, page_size=7, **kwargs).first().total
    seen = []
    for page in range(1, total // 7 + 2):
        seen += [r.position for r in det.hotspots_page(spark, small_dir, page=page, page_size=7,
                                                        **kwargs).collect()]
    assert sorted(seen) == list(range(1, total + 1))


def test_slices_continue_each_other(spark, small_dir):
    hs = det.public(det.read_table(spark, small_dir, "hotspots"), "hotspots")
    whole = sorted(det.slice_ordered(hs, det.newest_first(), 0, 200_000).collect(), key=lambda r: r.position)
    assert len(whole) == hs.count()
    for skip, limit in ((0, 25), (40, 30), (600, 100)):
        part = sorted(det.slice_ordered(hs, det.newest_first(), skip, limit).collect(), key=lambda r: r.position)
        assert part == whole[skip:skip + limit]


def test_box_edges_and_errors(spark, small_dir):
    with pytest.raises(ValueError):
        det.hotspots_bbox(spark, small_dir, min_lat=1, max_lat=0, min_lon=0, max_lon=1)
    everything = det.hotspots_bbox(spark, small_dir, min_lat=None).count()
    assert everything == spark.read.parquet(f"{small_dir}/hotspots.parquet").count()


def test_page_count_rounding(spark):
    df = spark.range(101).withColumnRenamed("id", "x")
    assert det.page_count(df.limit(0), 1, 100).first().pages == 0
    assert det.page_count(df.limit(100), 1, 100).first().pages == 1
    assert det.page_count(df, 1, 100).first().pages == 2
