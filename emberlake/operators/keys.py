"""Detection keys against the stored table: dedup, lookups and id assignment.

A detection's key is ``(acq_date, external_id)``. The date is part of the key, so on a
store partitioned by ``acq_date`` the key joins prune to the batch's dates (``on_dates``
joins the store to them, and dynamic partition pruning picks the folders). Keys
themselves never go through the driver.

Within a batch one row per key survives: the lowest sensor rank, then the smallest
``source_file``, then the smallest ``line_no``. It is chosen with ``min`` over a struct
in a grouped aggregation, which combines map-side before the shuffle, so a key repeated
a million times costs no more shuffle than one seen once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import resolve_sensor, sensor_rank
from ..session import checkpointed
from ..sources.tables import read_table, table_path
from .feed_parse import NORMALIZED_ROWS_SQL as _NORMALIZED
from .feed_parse import normalized_both

KEY = ["acq_date", "external_id"]


def ranked(df: DataFrame) -> DataFrame:
    """Add the ingest rank of each row's resolved sensor folder."""
    return df.withColumn("rank", sensor_rank(resolve_sensor(F.col("sensor"))))


def dated(df: DataFrame) -> DataFrame:
    """Rows whose acquisition date was readable."""
    return df.filter(F.col("acq_date").isNotNull())


def first_per_key(df: DataFrame, carry: list[str]) -> DataFrame:
    """One row per key: the smallest (rank, source_file, line_no), with ``carry`` columns."""
    order = [F.col("rank"), F.col("source_file"), F.col("line_no")]
    packed = F.struct(*order, *[F.col(c) for c in carry if c not in ("rank", "source_file", "line_no")])
    best = df.groupBy(*KEY).agg(F.min(packed).alias("_first"))
    return best.select(*KEY, "_first.*")


def stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select(*KEY).filter(F.col("external_id").isNotNull())


def on_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows on the batch's acquisition dates only.

    A semi-join on the distinct dates: on a store partitioned by ``acq_date`` only those
    folders are read. That pruning needs a broadcast, which the number of days from year 1
    to 9999 bounds, and a comparison on the dates' side, which every date passes.
    """
    dates = batch.filter(F.col("acq_date") >= F.lit("0001-01-01").cast("date")).select(F.col("acq_date").alias("batch_date"))
    return stored.join(F.broadcast(dates.distinct()), F.col("acq_date") == F.col("batch_date"), "left_semi")


def existing(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct batch keys that are already stored."""
    return batch.select(*KEY).distinct().join(stored_keys(stored), KEY, "left_semi")


def not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored."""
    return batch.join(stored_keys(stored), KEY, "left_anti")


def max_id(stored: DataFrame) -> int:
    """The largest stored id, or 0 for an empty table (one aggregate, one value)."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value or 0)


_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_AGG_PUSHDOWN = "spark.sql.parquet.aggregatePushdown"


def footer_max(spark: SparkSession, path: str, column: str = "id"):
    """Largest value of a Parquet column, read from file footers when they carry statistics.

    Only this aggregate uses the V2 Parquet reader with aggregate pushdown, so a table of
    any size answers without scanning the column; without statistics it falls back to
    an ordinary scan.
    """
    saved = {key: spark.conf.get(key) for key in (_V1_SOURCES, _AGG_PUSHDOWN)}
    v1 = [s for s in saved[_V1_SOURCES].split(",") if s.strip().lower() != "parquet"]
    try:
        spark.conf.set(_V1_SOURCES, ",".join(v1))
        spark.conf.set(_AGG_PUSHDOWN, "true")
        return spark.read.parquet(path).agg(F.max(column)).first()[0]
    except Exception as exc:  # footers without statistics: scan the column instead
        if "statistic" not in str(exc).lower() and "min/max" not in str(exc).lower():
            raise
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path).agg(F.max(column)).first()[0]


def stored_max_id(spark: SparkSession, paths: list[str], column: str = "id") -> int:
    """The largest id over a store kept as several Parquet folders, or 0 when empty."""
    from ..session import path_exists

    values = [footer_max(spark, p, column) for p in paths if path_exists(spark, p)]
    values = [v for v in values if v is not None]
    return int(max(values)) if values else 0


def dense_ids(df: DataFrame, order: list, base: int, id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted on ``order``, staged with a reliable
    checkpoint (so both passes below see the same partitions, and a lost executor
    recomputes from the checkpoint), counted per partition, and offset by the counts of
    earlier partitions. Only one row per partition meets in one task. The result stays
    range-partitioned by ``order``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = checkpointed(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_mono", F.monotonically_increasing_id()))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part")
    new_id = F.lit(base) + F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(id_col, new_id.cast("long")).drop("_part", "_mono", "_first", "_offset")


def numbered_lists(df: DataFrame, order: list[str], items: str, base: int) -> DataFrame:
    """Rows with ``first_id``, so that the items of their lists have the ids ``base + 1, base + 2, ...`` in ``order``.

    As in ``dense_ids``, rows are staged in range partitions, and only one row per partition
    meets in one task.
    """
    staged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    size = F.size(items).cast("long")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy("_part").agg(F.sum(size).alias("_items")).select(
        "_part", F.coalesce(F.sum("_items").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    return (staged.withColumn("_before", F.coalesce(F.sum(size).over(before), F.lit(0))).join(F.broadcast(offsets), "_part")
            .withColumn("first_id", F.lit(base) + F.col("_offset") + F.col("_before") + F.lit(1)).drop("_part", "_mono", "_before", "_offset"))


# ---------------------------------------------------------------- jobs over tables

def feed_batch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Normalized rows of both feeds with a readable date, ranked by sensor."""
    return ranked(dated(normalized_both(spark, tables_dir, as_of)))


def batch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed row per detection key: earliest sensor in ingest order, then earliest line."""
    firsts = first_per_key(feed_batch(spark, tables_dir), ["sensor"])
    return firsts.select(*KEY, "sensor", "source_file", "line_no")


def existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of the feed batch that are already stored."""
    return existing(feed_batch(spark, tables_dir), read_table(spark, tables_dir, "hotspots"))


def new_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed batch rows whose key is not stored yet."""
    rows = not_stored(feed_batch(spark, tables_dir), read_table(spark, tables_dir, "hotspots"))
    return rows.select("source_file", "line_no", *KEY)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids above every stored id for the new keys, increasing with date and key."""
    stored = read_table(spark, tables_dir, "hotspots")
    keys = not_stored(feed_batch(spark, tables_dir).select(*KEY).distinct(), stored)
    base = stored_max_id(spark, [table_path(tables_dir, "hotspots")])
    return dense_ids(keys, KEY, base).select(*KEY, "id")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the normalized feed rows (see feed_parse) and the stored table.

_RANKED = f"""
WITH normalized AS ({_NORMALIZED}),
lines AS (SELECT source_file, line_no, sensor FROM viirs_feed UNION ALL
          SELECT source_file, line_no, sensor FROM modis_feed),
batch AS (
  SELECT DISTINCT n.*, l.sensor,
    CASE upper(l.sensor) WHEN 'VIIRS_SNPP_NRT' THEN 1 WHEN 'VIIRS' THEN 1 WHEN 'VIIRS_NOAA20_NRT' THEN 2
      WHEN 'VIIRS_NOAA21_NRT' THEN 3 WHEN 'MODIS_NRT' THEN 4 WHEN 'MODIS' THEN 4 ELSE 5 END AS rank
  FROM normalized n JOIN lines l USING (source_file, line_no) WHERE n.acq_date IS NOT NULL)
"""

FIRST_ROW_PER_KEY_SQL = _RANKED + """
SELECT acq_date, external_id, sensor, source_file, line_no FROM batch
QUALIFY row_number() OVER (PARTITION BY acq_date, external_id ORDER BY rank, source_file, line_no) = 1
"""

STORED_BATCH_KEYS_SQL = _RANKED + """
SELECT DISTINCT b.acq_date, b.external_id FROM batch b
WHERE EXISTS (SELECT 1 FROM hotspots h WHERE h.acq_date = b.acq_date AND h.external_id = b.external_id)
"""

NEW_BATCH_ROWS_SQL = f"""
WITH normalized AS ({_NORMALIZED})
SELECT source_file, line_no, acq_date, external_id FROM normalized n
WHERE acq_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM hotspots h WHERE h.acq_date = n.acq_date AND h.external_id = n.external_id)
"""

NEW_KEY_IDS_SQL = _RANKED + """
, fresh AS (SELECT DISTINCT acq_date, external_id FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM hotspots h WHERE h.acq_date = b.acq_date AND h.external_id = b.external_id))
SELECT acq_date, external_id,
       CAST((SELECT coalesce(max(id), 0) FROM hotspots)
            + row_number() OVER (ORDER BY acq_date, external_id) AS BIGINT) AS id
FROM fresh
"""
