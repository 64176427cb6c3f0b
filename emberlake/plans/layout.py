"""Detections laid out by place within each date, so that a search for a small box reads little.

The detections of a date are cut into strips from west to east and each strip into blocks
from south to north, by exact ranks: a block is full however densely a place burns, and a
place seen more often than a block can hold fills several. There are as many strips as make
the blocks about as wide as high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.keys import dense_ids
from ..session import scratch_path
from ..sources.tables import read_table


def _spread(column: str, limit: int):
    return F.stddev_pop(F.when(F.abs(column) <= limit, F.col(column)))


def in_blocks(detections: DataFrame, block_rows: int) -> DataFrame:
    """Detections with the ``block`` of their date, ordered by date and block."""
    dates = detections.groupBy("acq_date").agg(
        F.count(F.lit(1)).alias("rows"), _spread("longitude", 180).alias("wide"), _spread("latitude", 90).alias("high"))
    blocks = F.ceil(F.col("rows") / block_rows)
    square = F.when(F.col("high") > 0, F.round(F.sqrt(blocks * F.col("wide") / F.col("high")))).otherwise(blocks)
    strips = F.greatest(F.lit(1), F.least(blocks, F.coalesce(square, F.lit(1)))).cast("long")
    # One row per date.
    earlier = Window.orderBy("acq_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.select(F.col("acq_date").alias("date"), (F.ceil(blocks / strips) * block_rows).alias("strip_rows"),
                         F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    ranked = dense_ids(detections, ["acq_date", "longitude", "latitude", "id"], -1, id_col="rank")
    strip = F.floor((F.col("rank") - F.col("first")) / F.col("strip_rows"))
    stripped = ranked.join(F.broadcast(dates), F.col("acq_date") == F.col("date")).withColumn("strip", strip).drop("rank", "date")
    # Strips hold exact numbers of rows, so a rank tells the place within the strip.
    ranked = dense_ids(stripped, ["acq_date", "strip", "latitude", "longitude", "id"], -1, id_col="rank")
    within = F.floor((F.col("rank") - F.col("first") - F.col("strip") * F.col("strip_rows")) / block_rows)
    return ranked.withColumn("block", F.format_string("%06d-%06d", "strip", within)).select(*detections.columns, "block")


def block_bounds(rows: DataFrame) -> DataFrame:
    """A row per block with its number of detections and its bounds."""
    lon, lat = (F.when(~F.isnan(c), F.col(c)) for c in ("longitude", "latitude"))
    return rows.groupBy("acq_date", "block").agg(
        F.count(F.lit(1)).alias("detections"), F.min(lon).alias("west"), F.max(lon).alias("east"),
        F.min(lat).alias("south"), F.max(lat).alias("north"))


def read_box(spark: SparkSession, path: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """The detections in a box, borders included, from a table that ``hotspots_spatial_layout`` wrote.

    Parquet's statistics let the scan skip the blocks outside the box.
    """
    rows = spark.read.schema(schemas.schema_of("hotspots")).parquet(path)
    return rows.filter(F.col("longitude").between(west, east) & F.col("latitude").between(south, north))


def hotspots_spatial_layout(spark: SparkSession, tables_dir: str, block_rows: int = 100_000, out_path: str | None = None) -> DataFrame:
    """Write the stored detections in blocks of at most ``block_rows``; return the blocks' bounds.

    Files hold whole dates or parts of one, and their row groups are no larger than a block.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be 1 or more")
    out_path = out_path or scratch_path(spark, "hotspots-by-place")
    rows = in_blocks(read_table(spark, tables_dir, "hotspots"), block_rows)
    (rows.sortWithinPartitions("acq_date", "block").write.mode("errorifexists")
     .option("parquet.block.row.count.limit", block_rows).partitionBy("acq_date").parquet(out_path))
    return block_bounds(spark.read.schema(rows.schema).parquet(out_path))
