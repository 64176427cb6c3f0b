"""Detections laid out by place, and stored detections corrected from their feed lines."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from emberlake.operators.feed_parse import NORMALIZED_ROWS_SQL
from emberlake.plans import layout, reprocess
from emberlake.sources.tables import conform, read_table
from tests.conftest import normalized_rows

DAY = dt.date(2025, 7, 1)


def scattered(rng):
    """Detections in uneven clusters, one place seen very often, and odd coordinates."""
    places = [(-64 + rng.gauss(0, 3), -32 + rng.gauss(0, 4)) for _ in range(1500)]
    places += [(135 + rng.gauss(0, 1), -20 + rng.gauss(0, 0.2)) for _ in range(700)]
    places += [(-60.0, -30.0)] * 500 + [(-60 + rng.gauss(0, 1e-4), -30 + rng.gauss(0, 1e-4)) for _ in range(300)]
    places += [(float("nan"), 1.0), (500.0, -95.0)]
    return [(i, x, y, DAY) for i, (x, y) in enumerate(places)] + [(1, 0.0, 0.0, dt.date(1970, 1, 1))] * 3


@pytest.mark.parametrize("block_rows", [1, 40, 170, 100_000])
def test_blocks_are_full_and_boxes_meet_few(spark, block_rows):
    rows = scattered(random.Random(4))
    frame = spark.createDataFrame(rows, "id long, longitude double, latitude double, acq_date date").repartition(3)
    laid = layout.in_blocks(frame, block_rows)
    assert normalized_rows(laid.drop("block").collect()) == normalized_rows(rows)
    bounds = layout.block_bounds(laid).collect()
    for day in {r[3] for r in rows}:
        points = np.array([r[1:3] for r in rows if r[3] == day])
        blocks = [b for b in bounds if b.acq_date == day]
        assert max(b.detections for b in blocks) <= block_rows and len(blocks) <= 2 * math.ceil(len(points) / block_rows)
        west, east, south, north = (np.array([math.nan if b[c] is None else b[c] for b in blocks]) for c in ("west", "east", "south", "north"))
        sizes = np.array([b.detections for b in blocks])
        for side in [0, 1e-4, 0.01, 0.3, 1, 3, 10, 40]:
            read = inside = 0
            for x, y in points:
                h = side / 2
                read += sizes[(west <= x + h) & (east >= x - h) & (south <= y + h) & (north >= y - h)].sum()
                inside += (np.abs(points - (x, y)) <= h).all(axis=1).sum()
            assert read <= 4 * (inside + block_rows * len(points)), side


def test_layout_is_the_stored_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "by-place")
    blocks = layout.hotspots_spatial_layout(spark, odd_dir, block_rows=25, out_path=out)
    stored = read_table(spark, odd_dir, "hotspots")
    assert blocks.agg({"detections": "sum"}).first()[0] == stored.count()
    back = conform(spark.read.parquet(out), "hotspots")
    assert normalized_rows(back.collect()) == normalized_rows(stored.collect())
    groups = [f.metadata.row_group(i).num_rows for f in map(pq.ParquetFile, glob.glob(f"{out}/*/*.parquet")) for i in range(f.metadata.num_row_groups)]
    assert max(groups) <= 25
    box = "longitude BETWEEN -65 AND -55 AND latitude BETWEEN -40 AND -25"
    assert layout.read_box(spark, out, -65, -40, -55, -25).count() == stored.filter(box).count() > 0


def test_reprocessed_detections(spark, odd_dir, tmp_path):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("hotspots", "viirs_feed", "modis_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    path = str(tmp_path / "detections")
    read_table(spark, odd_dir, "hotspots").write.partitionBy("acq_date").parquet(path)
    kept = ["id", "acq_date", "external_id", "status", "verified_by", "verified_at", "created_at"]
    before = conform(spark.read.parquet(path), "hotspots").select(kept).collect()
    first = reprocess.hotspots_reprocess(spark, odd_dir, as_of="2025-09-01", detections_path=path).collect()
    after = conform(spark.read.parquet(path), "hotspots").select(kept).collect()
    assert len(first) == len(after) == len(before)
    # Keys end in the time as the feed wrote it, then the satellite.
    short = con.execute(f"""
        SELECT DISTINCT h.id, lpad(split_part(h.external_id, '_', 4), 4, '0') FROM hotspots h JOIN ({NORMALIZED_ROWS_SQL}) n USING (acq_date, external_id)
        WHERE regexp_full_match(split_part(h.external_id, '_', 4), '[0-9]{{1,3}}')""").fetchall()
    times = {r.id: r.acq_time for r in first}
    assert short and all(times[i] == f"{t[:2]}:{t[2:]}:00" for i, t in short if t[:2] < "24" and t[2:] < "60")
    assert normalized_rows(before) == normalized_rows(after)
    again = reprocess.hotspots_reprocess(spark, odd_dir, as_of="2025-09-02", detections_path=path).collect()
    assert normalized_rows(again) == normalized_rows(first)
