"""Writes of the stored detection table: appends and the date-partitioned layout.

The detection table is laid out by ``acq_date`` so date filters read only matching
folders. Writers range-partition on ``(acq_date, key)`` before writing: every task
holds a contiguous slice of dates, so a busy date is spread over several tasks instead
of landing in one, and each task writes few files per date. Rows are sorted by
coordinates within a file so Parquet row-group statistics can skip on box filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import resolve_ingest_as_of
from ..session import literal_rows, scratch_path
from ..sources.tables import conform, read_store, read_table, table_path
from ..operators.keys import KEY, dense_ids, feed_batch, first_per_key, max_id, not_stored, stored_max_id
from ..operators.feed_parse import NORMALIZED_COLUMNS


def write_partitioned(df: DataFrame, path: str, mode: str = "append", tie: str = "id", in_ranges: bool = False) -> None:
    """Write detections partitioned by ``acq_date``, range-partitioned first.

    ``in_ranges`` says that each partition of ``df`` already holds a slice of ``(acq_date, tie)``,
    as after ``dense_ids`` in the order of keys, so that rows stay where they are.
    """
    if not in_ranges:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, F.col("acq_date"), F.col(tie))
    laid = df.sortWithinPartitions("acq_date", "longitude", "latitude")
    laid.write.mode(mode).partitionBy("acq_date").parquet(path)


def append_new(batch: DataFrame, stored: DataFrame, append_path: str, as_of, base_id: int | None = None) -> int:
    """Append batch rows whose key is not stored, with dense new ids; returns rows written.

    ``batch`` must hold one row per key. The new rows are staged (checkpointed) and
    counted before the write, so the count does not see the rows it wrote.
    """
    fresh = not_stored(batch, stored)
    base = max_id(stored) if base_id is None else base_id
    numbered = conform(dense_ids(fresh, KEY, base), "hotspots", as_of)
    written = numbered.count()
    if written:
        write_partitioned(numbered, append_path, in_ranges=True)
    return written


def hotspots_append(spark: SparkSession, tables_dir: str, append_path: str | None = None,
                    as_of=None) -> DataFrame:
    """Append the deduplicated feed batch to the stored detections; one row: written.

    The store is the stored snapshot plus ``append_path``; appending the same batch
    again writes 0.
    """
    as_of = resolve_ingest_as_of(as_of, spark)
    append_path = append_path or scratch_path(spark, "hotspots-appended")
    # What ordered the lines of a key is not stored, so it need not travel with the new rows.
    batch = first_per_key(feed_batch(spark, tables_dir, as_of),
                          [c for c in NORMALIZED_COLUMNS if c not in KEY]).select(*NORMALIZED_COLUMNS)
    paths = [table_path(tables_dir, "hotspots"), append_path]
    stored = read_store(spark, paths, "hotspots", as_of)
    written = append_new(batch, stored, append_path, as_of, stored_max_id(spark, paths))
    return literal_rows(spark, [(written,)], "written long")


def hotspots_partitioned_write(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the stored detections partitioned by date; per-date counts read back."""
    out_path = out_path or scratch_path(spark, "hotspots-by-date")
    stored = read_table(spark, tables_dir, "hotspots")
    write_partitioned(stored, out_path, mode="errorifexists")
    back = spark.read.schema(stored.schema).parquet(out_path)
    return back.groupBy("acq_date").agg(F.count(F.lit(1)).cast("long").alias("n"))


# ---------------------------------------------------------------- reference SQL

ROWS_PER_DATE_SQL = "SELECT acq_date, CAST(count(*) AS BIGINT) AS n FROM hotspots GROUP BY acq_date"


def _written_sql() -> str:
    from ..operators.keys import NEW_KEY_IDS_SQL

    return f"SELECT CAST(count(*) AS BIGINT) AS written FROM ({NEW_KEY_IDS_SQL})"


NEW_KEYS_WRITTEN_SQL = _written_sql()
