"""Stored detections summed up into web-map tiles, so a map can show the whole history.

Detections are counted per tile of the highest zoom once; every lower zoom is summed from
the tiles of the one above it, so each step reads about a quarter of the last one's rows.
Each zoom level is a folder of its own and can be read without the others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table

# Where Web Mercator ends: there the map is a square.
MAX_LATITUDE = 85.0511287798

_TILE = "x int, y int, detections bigint, peak_frp double, last_date date"


def detection_tiles(detections: DataFrame, zoom: int) -> DataFrame:
    """Distinct detections per tile of one zoom level; out-of-range positions have none."""
    side = 2 ** zoom
    latitude = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2

    def column(share):
        return F.greatest(F.least(F.floor(share * side), F.lit(side - 1)), F.lit(0)).cast("int")

    once = (detections.filter((F.abs("latitude") <= MAX_LATITUDE) & (F.abs("longitude") <= 180))
            .select("id", column(across).alias("x"), column(down).alias("y"),
                    F.when(~F.isnan("frp"), F.col("frp")).alias("frp"), "acq_date").dropDuplicates(["id"]))
    return once.groupBy("x", "y").agg(F.count(F.lit(1)).alias("detections"), F.max("frp").alias("peak_frp"),
                                      F.max("acq_date").alias("last_date"))


def lower_zoom(tiles: DataFrame) -> DataFrame:
    """The tiles of the zoom level below, each the sum of four."""
    return tiles.groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y")).agg(
        F.sum("detections").alias("detections"), F.max("peak_frp").alias("peak_frp"), F.max("last_date").alias("last_date"))


def read_zoom(spark: SparkSession, path: str, zoom: int) -> DataFrame:
    return spark.read.schema(_TILE).parquet(f"{path}/zoom={zoom}")


def map_tile_pyramid(spark: SparkSession, tables_dir: str, max_zoom: int = 12, out_path: str | None = None) -> DataFrame:
    """Write the tiles of zoom 0 to ``max_zoom`` under ``out_path``, and return them all."""
    if not 0 <= max_zoom <= 30:
        raise ValueError("max_zoom must be in 0..30")
    path = out_path or scratch_path(spark, "tiles")
    tiles = detection_tiles(read_table(spark, tables_dir, "hotspots"), max_zoom)
    for zoom in range(max_zoom, -1, -1):
        tiles.write.parquet(f"{path}/zoom={zoom}")
        tiles = lower_zoom(read_zoom(spark, path, zoom))
    return reduce(DataFrame.unionByName, [read_zoom(spark, path, zoom).select(F.lit(zoom).alias("zoom"), "*")
                                          for zoom in range(max_zoom + 1)])


TILES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) id, longitude, latitude, CASE WHEN NOT isnan(frp) THEN frp END AS frp, acq_date FROM hotspots
           WHERE abs(latitude) <= 85.0511287798 AND abs(longitude) <= 180),
     z AS (SELECT CAST(unnest(range(13)) AS INTEGER) AS zoom),
     t AS (SELECT zoom, frp, acq_date,
             least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1) AS x,
             greatest(least(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom),
                            2 ** zoom - 1), 0) AS y FROM d, z)
SELECT zoom, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, count(*) AS detections, max(frp) AS peak_frp, max(acq_date) AS last_date
FROM t GROUP BY ALL
"""
