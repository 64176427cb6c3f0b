"""Map tiles, places that stay hot, people's findings, and warnings of high risk."""

from __future__ import annotations

import random

import pytest

from emberlake.operators import heat, risk_alerts, tiles, verification
from emberlake.operators.alerts import alerts_page
from emberlake.operators.updates import route_alerts
from emberlake.sources.tables import read_table
from emberlake.sources.versions import VersionedTable
from tests.conftest import assert_same_rows


def test_tiles(spark, small_dir, duck, tmp_path):
    out = str(tmp_path / "tiles")
    found = tiles.map_tile_pyramid(spark, small_dir, out_path=out)
    assert assert_same_rows(found, duck, tiles.TILES_SQL)
    totals = {r.zoom: r.n for r in found.groupBy("zoom").agg({"detections": "sum"}).toDF("zoom", "n").collect()}
    assert len(totals) == 13 and len(set(totals.values())) == 1
    assert tiles.read_zoom(spark, out, 0).first().detections == totals[0]


def test_corner_tiles(spark):
    corners = [(1, -180.0, 85.0511287798), (2, 180.0, -85.0511287798), (3, 0.0, 0.0), (4, 0.0, 86.0), (5, float("nan"), 0.0), (1, -180.0, 85.0511287798)]
    rows = spark.createDataFrame([(*c, float("nan"), None) for c in corners], "id long, longitude double, latitude double, frp double, acq_date date")
    assert {(r.x, r.y, r.detections, r.peak_frp) for r in tiles.detection_tiles(rows, 1).collect()} == {
        (0, 0, 1, None), (1, 1, 2, None)}


def test_heat_days(spark, small_dir, duck):
    assert_same_rows(heat.static_heat_sources(spark, small_dir, "2025-06-01", "2025-07-30"), duck, heat.HEAT_DAYS_SQL)


def test_heat_days_span_many_words(spark, small_dir, duck):
    sql = heat.HEAT_DAYS_SQL.replace("2025-06-01", "1970-01-01").replace("2025-07-30", "2030-01-01").replace(">= 10", ">= 3")
    assert_same_rows(heat.static_heat_sources(spark, small_dir, "1970-01-01", "2030-01-01", min_days=3), duck, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_findings(spark, folder, request, tmp_path):
    import duckdb

    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("hotspots", "users", "verifications"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    rejected = str(tmp_path / "rejected")
    assert_same_rows(verification.verify_detections(spark, tables, rejected_path=rejected), con, verification.VERIFIED_DETECTIONS_SQL)
    reasons = {r.reason: r["count"] for r in spark.read.parquet(rejected).groupBy("reason").count().collect()}
    invalid = con.execute("""SELECT count(*) FROM verifications WHERE hotspot_id NOT IN (SELECT id FROM hotspots) OR user_id IS NULL
        OR user_id NOT IN (SELECT id FROM users) OR new_status IS NULL
        OR new_status NOT IN ('active', 'contained', 'extinguished', 'false_alarm')""").fetchone()[0]
    assert set(reasons) <= {"unknown_detection", "unknown_user", "unknown_status"} and sum(reasons.values()) == invalid


def box(west, south, east, north):
    return [{"lon": x, "lat": y} for x, y in [(west, south), (east, south), (east, north), (west, north), (west, south)]]


def test_common_area():
    square = [box(0, 0, 4, 4)]
    assert risk_alerts.common_area(square, [box(1, 1, 2, 3)]) == pytest.approx(2)
    assert risk_alerts.common_area([box(1, 1, 2, 3)], square) == pytest.approx(2)
    assert risk_alerts.common_area(square, [box(4, 0, 6, 4)]) == 0 and risk_alerts.common_area(square, [box(4, 4, 5, 5)]) == 0
    assert risk_alerts.common_area(square, [box(3, 3, 9, 9)]) == pytest.approx(1)
    holed = [box(0, 0, 4, 4), box(1, 1, 3, 3)]
    assert risk_alerts.common_area(holed, [box(1, 1, 3, 3)]) < 1e-12 and risk_alerts.common_area(holed, [box(0, 0, 2, 2)]) == pytest.approx(3)
    triangle = [[{"lon": x, "lat": y} for x, y in [(0, 0), (3, 1), (1, 3)]]]
    other = [[{"lon": x, "lat": y} for x, y in [(3, 1), (1, 3), (4, 4)]]]
    assert risk_alerts.common_area(triangle, triangle) == pytest.approx(4) and risk_alerts.common_area(triangle, other) < 1e-12
    assert risk_alerts.common_area(square, [[{"lon": x, "lat": y} for x, y in [(-1, 2), (2, 5), (5, 2), (2, -1)]]]) == pytest.approx(14)


def test_overlapping_areas_lose_no_pair(spark):
    rng = random.Random(5)

    def boxes(n):
        found = []
        for _ in range(n):
            x, y, w, h = rng.randint(-20, 20) / 2, rng.randint(-20, 20) / 2, rng.choice([0.5, 1, 3, 17]), rng.choice([0.5, 2, 9])
            found.append((x, y, x + w, y + h))
        return found

    areas, zones = boxes(60), boxes(50)
    polygon = "array<array<struct<lon:double,lat:double>>>"

    def frame(rows, names):
        return spark.createDataFrame([(i, [[{k: float(v) for k, v in p.items()} for p in box(*b)]]) for i, b in enumerate(rows)], names)

    got = risk_alerts.overlapping_areas(frame(areas, f"user_id int, area {polygon}"), frame(zones, f"zone_id int, zone {polygon}"))
    want = {(i, j) for i, a in enumerate(areas) for j, z in enumerate(zones)
            if max(a[0], z[0]) < min(a[2], z[2]) and max(a[1], z[1]) < min(a[3], z[3])}
    rows = [(r.user_id, r.zone_id) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_high_risk_alerts_are_stored_alerts(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    for name in ("alerts", "users", "risk_zones"):
        read_table(spark, small_dir, name).write.parquet(str(folder / f"{name}.parquet"))
    root = VersionedTable.beside(str(folder), "alerts").root
    before = read_table(spark, str(folder), "alerts")
    largest, count = before.agg({"id": "max"}).first()[0], before.count()
    for _ in range(2):
        raised = risk_alerts.high_risk_alerts(spark, str(folder), alerts_root=root).collect()
        assert raised and min(r.id for r in raised) == largest + 1 and len({r.id for r in raised}) == len(raised)
        stored = read_table(spark, str(folder), "alerts")
        assert stored.count() == count + len(raised)
    added = stored.filter(f"id > {largest}")
    assert added.filter("hotspot_id IS NULL AND affected_area IS NOT NULL AND status = 'pending'").count() == len(raised)
    assert {r.id for r in alerts_page(spark, str(folder), alert_type="high_risk_area", limit=1000).collect()} >= {r.id for r in raised}
    assert route_alerts(added, read_table(spark, str(folder), "users")).count()
