"""Warnings for users whose area of interest overlaps a zone of high fire risk.

Areas and zones meet in grid cells. Cells double in size with each level and a polygon is
placed from the level of its own size on, so it touches four cells of a level at most and
two polygons meet where the larger one is placed. The pairs' common area is then measured
exactly: all corners and crossings cut the pair into horizontal strips, in each of which
the borders are straight and do not cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import resolve_as_of
from ..functions.geo import covering_cells, polygon_bounds, usable_point
from ..session import checkpointed, scratch_path
from ..sources.tables import read_table
from ..sources.versions import VersionedTable
from .keys import dense_ids
from .spatial import AREA_CELL_DEG, level_size

SEVERITY_BY_RISK = {"high": "medium", "very_high": "high", "extreme": "critical"}

# Common areas below this many square degrees are borders that touch.
MIN_COMMON_AREA = 5e-10


def _edges(polygon: list) -> tuple[np.ndarray, np.ndarray]:
    """Edges as rows ``lon, lat, lon, lat``, and the ring of each."""
    rings = [np.array([(p["lon"], p["lat"]) for p in ring], float).reshape(-1, 2) for ring in polygon]
    return (np.concatenate([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings]),
            np.repeat(np.arange(len(rings)), [len(r) for r in rings]))


def _inside(edges: np.ndarray, ring: np.ndarray, y: float, xs: np.ndarray) -> np.ndarray:
    """Which points of a horizontal line are in the first ring and outside all others."""
    spans = (edges[:, 1] > y) != (edges[:, 3] > y)
    a, of = edges[spans], ring[spans]
    left = (a[:, 0] + (y - a[:, 1]) * (a[:, 2] - a[:, 0]) / (a[:, 3] - a[:, 1]))[:, None] < xs
    odd = np.array([left[of == r].sum(axis=0) % 2 for r in range(ring.max() + 1)])
    return (odd[0] == 1) & ~odd[1:].any(axis=0)


def common_area(first: list, second: list) -> float:
    """The area of the points strictly inside both polygons, in square degrees."""
    (a, ring_a), (b, ring_b) = _edges(first), _edges(second)
    edges = np.vstack([a, b])
    way = edges[:, 2:] - edges[:, :2]
    apart = edges[None, :, :2] - edges[:, None, :2]
    cross = way[:, None, 0] * way[None, :, 1] - way[:, None, 1] * way[None, :, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        along = (apart[..., 0] * way[None, :, 1] - apart[..., 1] * way[None, :, 0]) / cross
    meets = (cross != 0) & (along > 0) & (along < 1)
    crossings = np.broadcast_to(edges[:, None, 1], meets.shape)[meets] + along[meets] * np.broadcast_to(way[:, None, 1], meets.shape)[meets]
    heights = np.unique(np.concatenate([edges[:, 1], crossings]))
    heights = heights[(heights >= max(a[:, 1].min(), b[:, 1].min())) & (heights <= min(a[:, 1].max(), b[:, 1].max()))]
    total = 0.0
    for low, high in zip(heights, heights[1:]):
        y = (low + high) / 2
        spans = edges[(edges[:, 1] > y) != (edges[:, 3] > y)]
        xs = np.sort(spans[:, 0] + (y - spans[:, 1]) * (spans[:, 2] - spans[:, 0]) / (spans[:, 3] - spans[:, 1]))
        if len(xs) > 1:
            middle = (xs[1:] + xs[:-1]) / 2
            both = _inside(a, ring_a, y, middle) & _inside(b, ring_b, y, middle)
            total += float((np.diff(xs)[both]).sum() * (high - low))
    return total


def _overlapping(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        first, second = (batch.column(names.index(c)).to_pylist() for c in ("area", "zone"))
        yield batch.filter(pa.array([common_area(a, z) > MIN_COMMON_AREA for a, z in zip(first, second)], pa.bool_()))


def _placed(polygons: DataFrame, geometry: str, levels: list[int], own: str) -> DataFrame:
    """Polygons under the cells they touch on their own level and those above it."""
    bounds = polygon_bounds(geometry)
    return (polygons.withColumn("level", F.explode(F.filter(F.array(*[F.lit(n) for n in levels]).cast("array<int>"),
                                                            lambda n: n >= F.col(own))))
            .withColumn("cell", F.explode(covering_cells(bounds, level_size("level", AREA_CELL_DEG)))))


def _sized(polygons: DataFrame, geometry: str, own: str) -> DataFrame:
    """Usable polygons with the level of their own size."""
    b = polygon_bounds(geometry)
    wide = F.greatest(b["max_lon"] - b["min_lon"], b["max_lat"] - b["min_lat"], F.lit(AREA_CELL_DEG))
    return (polygons.filter(F.col(geometry).isNotNull() & (F.size(geometry) > 0) & (F.size(F.element_at(geometry, 1)) > 2))
            .filter(usable_point(b["min_lon"], b["min_lat"]) & usable_point(b["max_lon"], b["max_lat"]))
            .withColumn(own, F.ceil(F.log2(wide / AREA_CELL_DEG)).cast("int")))


def overlapping_areas(areas: DataFrame, zones: DataFrame) -> DataFrame:
    """All pairs of ``areas`` (``user_id, area``) and ``zones`` (``zone_id, zone``, others)
    with a common area. Touching borders are none."""
    areas, zones = _sized(areas, "area", "area_level"), _sized(zones, "zone", "zone_level")
    # A handful: each level doubles the cell size.
    levels = sorted({r.level for r in areas.select(F.col("area_level").alias("level")).union(zones.select("zone_level")).distinct().collect()})
    if not levels:
        levels = [0]
    pairs = _placed(areas, "area", levels, "area_level").join(_placed(zones, "zone", levels, "zone_level"), ["level", "cell"])
    pairs = (pairs.filter(F.col("level") == F.greatest("area_level", "zone_level")).drop("level", "cell", "area_level", "zone_level")
             .dropDuplicates(["user_id", "zone_id"]))
    return pairs.mapInArrow(_overlapping, pairs.schema)


def high_risk_alerts(spark: SparkSession, tables_dir: str, as_of=None, alerts_root: str | None = None) -> DataFrame:
    """Alert active users about zones of high or greater risk that are valid at the clock.

    The alerts are added to the stored ones under ``alerts_root`` (see
    ``sources.versions``). Running again for the same instant replaces them.
    """
    clock = resolve_as_of(as_of, spark)
    now = F.lit(clock).cast("timestamp")
    zones = read_table(spark, tables_dir, "risk_zones").filter(
        (F.col("valid_from") <= now) & (now < F.col("valid_to")) & F.col("risk_level").isin(list(SEVERITY_BY_RISK))).select(
        F.col("id").alias("zone_id"), F.col("geometry").alias("zone"), "risk_level")
    areas = read_table(spark, tables_dir, "users").filter(F.col("is_active") & F.col("area_of_interest").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("area_of_interest").alias("area"))
    severity = F.create_map(*[F.lit(v) for pair in SEVERITY_BY_RISK.items() for v in pair])[F.col("risk_level")]
    table = VersionedTable.beside(tables_dir, "alerts", alerts_root or scratch_path(spark, "alerts-added"))
    label = f"high-risk-{clock.isoformat()}"
    found = overlapping_areas(areas, zones).select(
        "user_id", "zone_id", "risk_level", F.lit("high_risk_area").alias("alert_type"), severity.alias("severity"),
        F.concat(F.lit("Fire risk in your area: "), F.replace("risk_level", F.lit("_"), F.lit(" "))).alias("title"),
        F.col("zone").alias("affected_area"), F.lit("pending").alias("status"), now.alias("created_at"), now.alias("updated_at"))
    raised = checkpointed(dense_ids(found, ["user_id", "zone_id"], table.largest_id(spark, without=label)))
    table.commit(raised, label)
    return raised.select("id", "user_id", "zone_id", "risk_level", "alert_type", "severity", "status", "created_at")
