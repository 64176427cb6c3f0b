"""Queries over stored detections: filters, lookups, pages, counts and the summary.

Filters are plain predicates on scanned columns, so Parquet receives them as pushed
filters (and as partition filters on a table partitioned by ``acq_date``). Pages and
"newest k" use a global top-k (``TakeOrderedAndProject``) and number the 1-based
position only over the rows kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..clock import as_of_date, check_days, date_window
from ..session import literal_rows
from ..sources.tables import read_table

MAX_PAGE_SIZE = 1000
MAX_LATEST = 10000

# Default map viewport (latitude and longitude bounds) over Argentina, the home region.
DEFAULT_VIEWPORT = {"min_lat": -56.0, "max_lat": -21.0, "min_lon": -74.0, "max_lon": -53.0}


def newest_first() -> list[Column]:
    """Acquisition time descending with NULLs first, then id ascending as a tie-break."""
    return [F.col("acquired_at").desc_nulls_first(), F.col("id").asc()]


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Inclusive acquisition-date range; start after end keeps nothing."""
    return df.filter(F.col("acq_date").between(F.lit(start), F.lit(end)))


def check_box(min_lat, max_lat, min_lon, max_lon) -> bool:
    """True when all four bounds are given; raises if a minimum exceeds its maximum."""
    bounds = (min_lat, max_lat, min_lon, max_lon)
    if any(b is None for b in bounds):
        return False
    if min_lat > max_lat or min_lon > max_lon:
        raise ValueError("box minimum exceeds its maximum")
    return True


def box_predicate(min_lat, max_lat, min_lon, max_lon, lat="latitude", lon="longitude") -> Column | None:
    """Strictly inside the rectangle: edges excluded, NaN never inside."""
    if not check_box(min_lat, max_lat, min_lon, max_lon):
        return None
    la, lo = F.col(lat), F.col(lon)
    return ((la > F.lit(float(min_lat))) & (la < F.lit(float(max_lat)))
            & (lo > F.lit(float(min_lon))) & (lo < F.lit(float(max_lon)))
            & ~F.isnan(la) & ~F.isnan(lo))


def filter_bbox(df: DataFrame, min_lat=None, max_lat=None, min_lon=None, max_lon=None) -> DataFrame:
    """Keep points strictly inside the box; an incomplete box filters nothing."""
    predicate = box_predicate(min_lat, max_lat, min_lon, max_lon)
    return df if predicate is None else df.filter(predicate)


def _given(value) -> bool:
    return value is not None and value != ""


def filter_attributes(df: DataFrame, satellite=None, confidence=None, status=None) -> DataFrame:
    """Exact, case-sensitive matches; NULL or '' means no condition."""
    for name, value in (("satellite", satellite), ("confidence", confidence), ("status", status)):
        if _given(value):
            df = df.filter(F.col(name) == F.lit(value))
    return df


def filter_min_frp(df: DataFrame, min_frp=None) -> DataFrame:
    """Power at or above a threshold (0 applies); NULL never passes, NaN always does."""
    if min_frp is None:
        return df
    if min_frp < 0:
        raise ValueError("min_frp must be >= 0")
    return df.filter(F.col("frp") >= F.lit(float(min_frp)))


def list_filters(df: DataFrame, start: dt.date, end: dt.date, min_lat=None, max_lat=None,
                 min_lon=None, max_lon=None, satellite=None, confidence=None, status=None,
                 min_frp=None) -> DataFrame:
    """Every filter of the detection list, combined with AND."""
    df = filter_date_range(df, start, end)
    df = filter_bbox(df, min_lat, max_lat, min_lon, max_lon)
    df = filter_attributes(df, satellite, confidence, status)
    return filter_min_frp(df, min_frp)


def check_page(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be in 1..{MAX_PAGE_SIZE}")


def slice_ordered(df: DataFrame, order: list[Column], skip: int, limit: int) -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` in ``order`` with their 1-based overall position.

    Spark takes a top-k or, for deep slices, a distributed sort by itself
    (``spark.sql.execution.topKSortFallbackThreshold``); positions are numbered over the
    kept rows only.
    """
    kept = df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    numbered = kept.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")
                               + F.lit(skip))
    return numbered


def public(df: DataFrame, table: str) -> DataFrame:
    return df.select(*schemas.public_column_names(table))


def page_of(df: DataFrame, page: int = 1, page_size: int = 100) -> DataFrame:
    """One newest-first page of public detection rows, with positions."""
    check_page(page, page_size)
    rows = slice_ordered(public(df, "hotspots"), newest_first(), (page - 1) * page_size, page_size)
    return rows.select("position", *schemas.public_column_names("hotspots"))


def latest(df: DataFrame, k: int = 5000) -> DataFrame:
    """The newest k detections; k above the maximum is capped, negative is an error."""
    if k < 0:
        raise ValueError("k must be >= 0")
    k = min(k, MAX_LATEST)
    if k == 0:
        return df.select(F.lit(0).cast("long").alias("position"), "id", "acquired_at").limit(0)
    rows = slice_ordered(df.select("id", "acquired_at"), newest_first(), 0, k)
    return rows.select("position", "id", "acquired_at")


def page_count(df: DataFrame, page: int = 1, page_size: int = 100) -> DataFrame:
    """Matches before paging and the number of pages, rounded up."""
    check_page(page, page_size)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("long").alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.ceil(F.col("total") / F.lit(page_size)).cast("long").alias("pages"))


def recent(df: DataFrame, days: int, as_of) -> DataFrame:
    """Rows acquired on or after the clock's date minus ``days``; no upper bound."""
    cutoff = as_of_date(as_of) - dt.timedelta(days=check_days(days))
    return df.filter(F.col("acq_date") >= F.lit(cutoff))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"))


def dimension_counts(df: DataFrame, dims: list[tuple[str, Column]], period_days: int) -> DataFrame:
    """Total plus per-dimension counts in one scan and one (map-side combined) shuffle.

    Each row emits one (dimension, key) pair per dimension and one for the total; the
    grouped count is partially aggregated before the shuffle, so a hot key costs no
    more than a cold one. A zero total is added so an empty input still has a total.
    """
    pairs = [F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("key"))]
    pairs += [F.struct(F.lit(name).alias("dimension"), key.cast("string").alias("key"))
              for name, key in dims]
    exploded = df.select(F.inline(F.array(*pairs))).withColumn("n", F.lit(1).cast("long"))
    spark = df.sparkSession
    zero = literal_rows(spark, [("total", None, 0)], "dimension string, key string, n long")
    counted = (exploded.unionByName(zero).groupBy("dimension", "key")
               .agg(F.sum("n").cast("long").alias("n")))
    return counted.select("dimension", "key", "n", F.lit(period_days).cast("int").alias("period_days"))


def summarize(df: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Total, per satellite text and per acquisition date over the last ``days`` days."""
    rows = recent(df, days, as_of)
    return dimension_counts(rows, [("satellite", F.col("satellite")),
                                   ("day", F.date_format("acq_date", "yyyy-MM-dd"))], days)


# ---------------------------------------------------------------- jobs over tables

def _hotspots(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return read_table(spark, tables_dir, "hotspots", as_of)


def hotspots_date_range(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                        as_of=None) -> DataFrame:
    """Stored detections acquired in an inclusive date range (default: yesterday and today)."""
    start, end = date_window(start_date, end_date, as_of, spark)
    return filter_date_range(_hotspots(spark, tables_dir, as_of), start, end).select("id", "acq_date")


def hotspots_bbox(spark: SparkSession, tables_dir: str, min_lat=DEFAULT_VIEWPORT["min_lat"],
                  max_lat=DEFAULT_VIEWPORT["max_lat"], min_lon=DEFAULT_VIEWPORT["min_lon"],
                  max_lon=DEFAULT_VIEWPORT["max_lon"]) -> DataFrame:
    """Stored detections strictly inside a rectangle (default: the home viewport)."""
    df = filter_bbox(_hotspots(spark, tables_dir), min_lat, max_lat, min_lon, max_lon)
    return df.select("id", "latitude", "longitude")


def hotspots_by_attributes(spark: SparkSession, tables_dir: str, satellite=None, confidence=None,
                           status=None) -> DataFrame:
    """Stored detections matching exact satellite, confidence and status values."""
    df = filter_attributes(_hotspots(spark, tables_dir), satellite, confidence, status)
    return df.select("id", "satellite", "confidence", "status")


def hotspots_min_frp(spark: SparkSession, tables_dir: str, min_frp: float = 50.0) -> DataFrame:
    """Stored detections with power at or above ``min_frp`` MW."""
    return filter_min_frp(_hotspots(spark, tables_dir), min_frp).select("id", "frp")


def hotspot_by_id(spark: SparkSession, tables_dir: str, hotspot_id: int = 1) -> DataFrame:
    """One stored detection's public columns; whole repeated rows give one row."""
    df = _hotspots(spark, tables_dir).filter(F.col("id") == F.lit(hotspot_id))
    return public(df, "hotspots").dropDuplicates()


def public_columns(spark: SparkSession, tables_dir: str, table: str = "hotspots") -> DataFrame:
    """Every stored row of a table with only its public columns."""
    return public(read_table(spark, tables_dir, table), table)


def _listed(spark, tables_dir, start_date, end_date, min_lat, max_lat, min_lon, max_lon,
            satellite, confidence, status, min_frp, as_of) -> DataFrame:
    start, end = date_window(start_date, end_date, as_of, spark)
    return list_filters(_hotspots(spark, tables_dir, as_of), start, end, min_lat, max_lat,
                        min_lon, max_lon, satellite, confidence, status, min_frp)


def hotspots_page(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                  min_lat=None, max_lat=None, min_lon=None, max_lon=None, satellite=None,
                  confidence=None, status=None, min_frp=None, page: int = 1, page_size: int = 100,
                  as_of=None) -> DataFrame:
    """One newest-first page of the filtered detection list."""
    df = _listed(spark, tables_dir, start_date, end_date, min_lat, max_lat, min_lon, max_lon,
                 satellite, confidence, status, min_frp, as_of)
    return page_of(df, page, page_size)


def hotspots_page_count(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                        min_lat=None, max_lat=None, min_lon=None, max_lon=None, satellite=None,
                        confidence=None, status=None, min_frp=None, page: int = 1,
                        page_size: int = 100, as_of=None) -> DataFrame:
    """Matches of the list filters before paging, and the page count."""
    df = _listed(spark, tables_dir, start_date, end_date, min_lat, max_lat, min_lon, max_lon,
                 satellite, confidence, status, min_frp, as_of)
    return page_count(df, page, page_size)


def hotspots_search(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                    min_lat=None, max_lat=None, min_lon=None, max_lon=None, satellite=None,
                    confidence=None, status=None, min_frp=None, page: int = 1,
                    page_size: int = 100, as_of=None) -> DataFrame:
    """The served list: a page of rows, each carrying total matches and page count.

    The page (a top-k) and the count (a partial aggregate to one row) are joined on a
    constant key; the count side is one row, so it is broadcast and nothing shuffles.
    """
    df = _listed(spark, tables_dir, start_date, end_date, min_lat, max_lat, min_lon, max_lon,
                 satellite, confidence, status, min_frp, as_of)
    rows = page_of(df, page, page_size).select("position", "id", "acquired_at", "satellite",
                                               "frp", "status")
    counts = page_count(df, page, page_size).withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one").drop("_one")


def hotspots_latest(spark: SparkSession, tables_dir: str, k: int = 5000) -> DataFrame:
    """The newest k stored detections."""
    return latest(_hotspots(spark, tables_dir), k)


def hotspots_total(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    """Stored detections acquired on or after the clock's date minus ``days``."""
    return count_rows(recent(_hotspots(spark, tables_dir, as_of), days, as_of))


def hotspots_by_satellite(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    rows = recent(_hotspots(spark, tables_dir, as_of), days, as_of)
    return rows.groupBy("satellite").agg(F.count(F.lit(1)).cast("long").alias("n"))


def hotspots_by_day(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    rows = recent(_hotspots(spark, tables_dir, as_of), days, as_of)
    return rows.groupBy("acq_date").agg(F.count(F.lit(1)).cast("long").alias("n")).orderBy("acq_date")


def hotspots_summary(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    """Long-form statistics: the total, per satellite and per day."""
    return summarize(_hotspots(spark, tables_dir, as_of), days, as_of)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each job returns with its default parameters (clock
# 2025-07-30T12:00:00Z), over views named after the stored tables. Used by tests.

_HOTSPOT_PUBLIC = ", ".join(schemas.public_column_names("hotspots"))
_DEFAULT_RANGE = "acq_date BETWEEN DATE '2025-07-29' AND DATE '2025-07-30'"

HOTSPOTS_IN_DEFAULT_RANGE_SQL = f"SELECT id, acq_date FROM hotspots WHERE {_DEFAULT_RANGE}"

HOTSPOTS_IN_VIEWPORT_SQL = """
SELECT id, latitude, longitude FROM hotspots
WHERE latitude > -56.0 AND latitude < -21.0 AND longitude > -74.0 AND longitude < -53.0
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

HOTSPOT_ATTRIBUTES_SQL = "SELECT id, satellite, confidence, status FROM hotspots"

HOTSPOTS_AT_LEAST_50_MW_SQL = "SELECT id, frp FROM hotspots WHERE frp >= 50.0"

HOTSPOT_1_SQL = f"SELECT DISTINCT {_HOTSPOT_PUBLIC} FROM hotspots WHERE id = 1"

HOTSPOTS_PUBLIC_SQL = f"SELECT {_HOTSPOT_PUBLIC} FROM hotspots"

HOTSPOTS_FIRST_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY acquired_at DESC NULLS FIRST, id) AS BIGINT) AS position,
         {_HOTSPOT_PUBLIC}
  FROM hotspots WHERE {_DEFAULT_RANGE}) WHERE position <= 100
"""

HOTSPOTS_PAGE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(1 AS INTEGER) AS page,
       CAST(100 AS INTEGER) AS page_size, CAST(ceil(count(*) / 100.0) AS BIGINT) AS pages
FROM hotspots WHERE {_DEFAULT_RANGE}
"""

HOTSPOTS_SEARCH_SQL = f"""
WITH m AS (SELECT * FROM hotspots WHERE {_DEFAULT_RANGE}),
p AS (SELECT CAST(row_number() OVER (ORDER BY acquired_at DESC NULLS FIRST, id) AS BIGINT) AS position,
             id, acquired_at, satellite, frp, status FROM m),
c AS (SELECT CAST(count(*) AS BIGINT) AS total FROM m)
SELECT p.*, c.total, CAST(1 AS INTEGER) AS page, CAST(100 AS INTEGER) AS page_size,
       CAST(ceil(c.total / 100.0) AS BIGINT) AS pages
FROM p, c WHERE position <= 100
"""

NEWEST_5000_HOTSPOTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY acquired_at DESC NULLS FIRST, id) AS BIGINT) AS position,
         id, acquired_at FROM hotspots) WHERE position <= 5000
"""

_LAST_7_DAYS = "acq_date >= DATE '2025-07-23'"

HOTSPOTS_LAST_7_DAYS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n FROM hotspots WHERE {_LAST_7_DAYS}"

HOTSPOTS_PER_SATELLITE_SQL = f"""
SELECT satellite, CAST(count(*) AS BIGINT) AS n FROM hotspots WHERE {_LAST_7_DAYS} GROUP BY satellite
"""

HOTSPOTS_PER_DAY_SQL = f"""
SELECT acq_date, CAST(count(*) AS BIGINT) AS n FROM hotspots WHERE {_LAST_7_DAYS}
GROUP BY acq_date ORDER BY acq_date
"""

HOTSPOTS_SUMMARY_SQL = f"""
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n,
       CAST(7 AS INTEGER) AS period_days FROM hotspots WHERE {_LAST_7_DAYS}
UNION ALL
SELECT 'satellite', satellite, CAST(count(*) AS BIGINT), CAST(7 AS INTEGER)
FROM hotspots WHERE {_LAST_7_DAYS} GROUP BY satellite
UNION ALL
SELECT 'day', strftime(acq_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT), CAST(7 AS INTEGER)
FROM hotspots WHERE {_LAST_7_DAYS} GROUP BY acq_date
"""
