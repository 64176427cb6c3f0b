"""Landed feed lines: readers with a fixed all-text layout, and window selection.

A feed arrives as CSV files under ``<SENSOR>/<COUNTRY>/<tag>_<yyyyMMddTHHmm>.csv``. Two
stored forms are read:

* a line table (Parquet) holding one row per CSV data line with its landing metadata
  (``source_file``, ``line_no``, ``sensor``, ``country``, ``landed_at``) and every CSV
  field as text, one table per layout (``viirs_feed``, ``modis_feed``);
* the landed CSV files themselves (``read_feed_csv``).

Both are read with an explicit schema (never inferred) and fail on a header that does
not match the layout. Values are not parsed or trimmed here.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..clock import as_of_date, clamp_days
from ..functions.fields import (DEFAULT_SENSORS, SENSOR_ALIASES, SENSORS as SENSOR_ORDER, canonical_sensor,
                                read_number, resolve_sensor, sensor_family)
from ..session import ensure_utc
from .tables import table_path

FEED_TABLES = {"VIIRS": "viirs_feed", "MODIS": "modis_feed"}

RAW_COLUMNS = [name for name, _ in schemas.FEED_META] + schemas.ALL_FEED_FIELDS


class FeedLayoutError(ValueError):
    """A feed source whose columns do not match its layout."""


def check_layout(columns: list[str], layout: str, with_meta: bool = True) -> None:
    expected = set(schemas.LAYOUTS[layout])
    if with_meta:
        expected |= {name for name, _ in schemas.FEED_META}
    actual = set(columns)
    if actual != expected:
        missing = sorted(expected - actual)
        extra = sorted(actual - expected)
        raise FeedLayoutError(f"{layout} feed layout mismatch: missing {missing}, unexpected {extra}")


def read_feed_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a feed line table with the layout's explicit schema, checking its columns."""
    ensure_utc(spark)
    check_layout(spark.read.parquet(path).columns, layout)
    return spark.read.schema(schemas.feed_line_schema(layout)).parquet(path)


def read_feed_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read landed CSV files of one layout into the line-table shape.

    The header of every file is checked against the layout (``enforceSchema`` off). A
    blank field reads as '' and a field missing from a cut-off line as NULL: lines the
    parser marks as short are split again to see how many fields they carried. Sensor
    and country come from the folder names, the landing time from the file name's
    ``yyyyMMddTHHmm`` stamp, and ``line_no`` is the 1-based data line (``number_lines``).
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    return csv_lines(number_lines(_csv_reader(spark.read, layout).csv(path)), layout)


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``_line``, the 1-based data line of each row within its file.

    A file may be read in several splits. Rows keep file order within a split, so a
    row's place in its split comes from ``monotonically_increasing_id``; the rows of
    earlier splits of the same file are added from a table with one row per split.
    Blank lines, which the CSV reader skips, are not counted. ``raw`` is a file scan, or
    rows already carrying ``_file`` and ``_split`` in scan order.
    """
    if "_file" not in raw.columns:
        raw = (raw.withColumn("_file", F.col("_metadata.file_path"))
               .withColumn("_split", F.col("_metadata.file_block_start")))
    tagged = raw.withColumn("_mono", F.monotonically_increasing_id())
    splits = tagged.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_split"])
    return numbered.withColumn("_line", (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long")) \
        .withColumnRenamed("_file", "_path").drop("_split", "_mono", "_first", "_offset")


def _csv_reader(reader, layout: str):
    """A batch or stream reader set up for one layout's CSV files."""
    fields = schemas.LAYOUTS[layout]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField("_corrupt_record", T.StringType())])
    return (reader.schema(schema)
            .option("header", True).option("enforceSchema", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("nullValue", "\u0000").option("emptyValue", ""))


def csv_lines(raw: DataFrame, layout: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of a CSV scan (batch or stream) in the line-table shape (plus ``keep``)."""
    fields = schemas.LAYOUTS[layout]
    if "_path" not in raw.columns:
        raw = raw.withColumn("_path", F.col("_metadata.file_path"))
    line_no = F.col("_line") if "_line" in raw.columns else F.lit(None).cast("long")
    carried = F.when(F.col("_corrupt_record").isNull(), F.lit(len(fields))).otherwise(
        F.size(F.split(F.col("_corrupt_record"), ",")))
    cols = [F.when(F.col(f).isNull() & (F.lit(i) < carried), F.lit("")).otherwise(F.col(f)).alias(f)
            for i, f in enumerate(fields)]
    parts = F.split(F.col("_path"), "/")
    n = F.size(parts)
    stamp = F.regexp_extract(F.element_at(parts, -1), r"_([0-9]{8}T[0-9]{4})\.csv$", 1)
    return raw.select(
        F.concat_ws("/", F.element_at(parts, n - 2), F.element_at(parts, n - 1),
                    F.element_at(parts, -1)).alias("source_file"),
        line_no.alias("line_no"),
        F.element_at(parts, n - 2).alias("sensor"),
        F.element_at(parts, n - 1).alias("country"),
        F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmm")).alias("landed_at"),
        *cols, *[F.col(c) for c in keep or []])


def any_case(name: str) -> str:
    """Glob of a folder name in any letter case; signs with a meaning in globs match any character."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() and len(c.lower() + c.upper()) == 2
                   else c if c.isalnum() or c in "_- " else "?" for c in name)


def sensor_csv_glob(root: str, sensor: str | list[str], country: str | None = None,
                    landed: tuple[dt.datetime, dt.datetime] | None = None) -> str:
    """Glob of sensors' landed CSV files: their folders in any letter case, aliases too.

    With a ``country`` and the bounds of a ``landing_window``, files of other countries
    and landing dates are not matched, so they are never opened.
    """
    names = []
    for one in [sensor] if isinstance(sensor, str) else sensor:
        canon = canonical_sensor(one)
        names += [canon] + [alias for alias, target in SENSOR_ALIASES.items() if target == canon]
    files = "*.csv"
    if landed is not None:
        days = [landed[0] + dt.timedelta(days=i) for i in range((landed[1] - landed[0]).days)]
        files = f"*_{{{','.join(day.strftime('%Y%m%d') for day in days)}}}T????.csv"
    folder = "*" if country is None else any_case(country)
    return f"{root.rstrip('/')}/{{{','.join(map(any_case, names))}}}/{folder}/{files}"


def csv_landing_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed CSV lines of both layouts, with a ``layout`` column.

    Files are found under ``<root>/<SENSOR>/<COUNTRY>/``; each layout's sensor folders
    are read with that layout's fixed all-text schema and header check. Rows carry their
    file and split (``_file``, ``_split``) so each micro-batch can number its lines with
    ``number_lines``.
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    parts = []
    for layout in ("VIIRS", "MODIS"):
        sensors = [s for s in SENSOR_ORDER if sensor_family(s) == layout]
        reader = _csv_reader(spark.readStream, layout)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        raw = reader.csv(sensor_csv_glob(root, sensors))
        raw = (raw.withColumn("_path", F.col("_metadata.file_path"))
               .withColumn("_split", F.col("_metadata.file_block_start")))
        lines = csv_lines(raw, layout, keep=["_path", "_split"])
        present = set(lines.columns)
        parts.append(lines.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                                    for c in RAW_COLUMNS],
                                  F.lit(layout).alias("layout"), F.col("_path").alias("_file"), "_split"))
    return parts[0].unionByName(parts[1])


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a file-system glob matches at least one path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0


def feed_table(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    return read_feed_lines(spark, table_path(tables_dir, FEED_TABLES[layout]), layout)


def as_raw(lines: DataFrame) -> DataFrame:
    """Lines of either layout with every CSV field column; the other layout's are NULL."""
    present = set(lines.columns)
    return lines.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                          for c in RAW_COLUMNS])


def all_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both feed tables, in the raw shape."""
    return as_raw(feed_table(spark, tables_dir, "VIIRS")).unionByName(
        as_raw(feed_table(spark, tables_dir, "MODIS")))


def country_predicate(country: str) -> Column:
    """Country folder equal to ``country`` ignoring case."""
    return F.upper(F.col("country")) == F.lit(country.upper())


def landing_window(days: int, as_of) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants bounding ``days`` landing dates ending on the clock's date."""
    end = as_of_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return lo, hi


def in_landing_window(days: int, as_of) -> Column:
    lo, hi = landing_window(days, as_of)
    return (F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi))


def select_sensors_lines(lines: DataFrame, sensors: list[str], days: int, as_of,
                         country: str | None = None) -> DataFrame:
    """Lines of the given sensors (folder resolved) landed in the window, optionally one country."""
    df = lines.filter(in_landing_window(days, as_of))
    if country is not None:
        df = df.filter(country_predicate(country))
    return df.filter(resolve_sensor(F.col("sensor")).isin([canonical_sensor(s) for s in sensors]))


def select_sensor_lines(lines: DataFrame, sensor: str, days: int, as_of, country: str | None = None) -> DataFrame:
    """Lines of one sensor (folder resolved) landed in the window, optionally one country."""
    return select_sensors_lines(lines, [sensor], days, as_of, country)


def sensor_lines(spark: SparkSession, tables_dir: str, sensor: str, days: int, as_of,
                 country: str | None = None) -> DataFrame:
    layout = sensor_family(sensor)
    return select_sensor_lines(feed_table(spark, tables_dir, layout), sensor, days, as_of, country)


# ---------------------------------------------------------------- jobs over tables

def feed_read_country(spark: SparkSession, tables_dir: str, sensor: str = "VIIRS_SNPP_NRT",
                      country: str = "ARG", days: int = 10, as_of=None) -> DataFrame:
    """One sensor's raw lines for one country over ``days`` landing dates (clamped 1..10)."""
    days = clamp_days(days)
    return as_raw(sensor_lines(spark, tables_dir, sensor, days, as_of, country))


def feed_read_area(spark: SparkSession, tables_dir: str, min_lat: float = -56.0, max_lat: float = -21.0,
                   min_lon: float = -74.0, max_lon: float = -53.0, sensor: str = "VIIRS_SNPP_NRT",
                   days: int = 10, as_of=None) -> DataFrame:
    """One sensor's raw lines in a rectangle (edges included), every country."""
    days = clamp_days(days)
    lines = sensor_lines(spark, tables_dir, sensor, days, as_of)
    lat, lon = read_number("latitude"), read_number("longitude")
    kept = lines.filter(lat.between(F.lit(float(min_lat)), F.lit(float(max_lat)))
                        & lon.between(F.lit(float(min_lon)), F.lit(float(max_lon))))
    return as_raw(kept)


def unique_sensors(sensors: list[str] | None) -> list[tuple[int, str]]:
    """Canonical sensors with their 1-based rank; a repeat keeps its first rank."""
    ranked, seen = [], set()
    for i, name in enumerate(sensors or DEFAULT_SENSORS, start=1):
        canon = canonical_sensor(name)
        if canon not in seen:
            seen.add(canon)
            ranked.append((i, canon))
    return ranked


def union_sensors(spark: SparkSession, tables_dir: str, country: str, days: int, as_of,
                  sensors: list[str] | None = None) -> DataFrame:
    """Raw lines of each listed sensor tagged with its resolved name and list rank.

    Each feed table is scanned once for all its listed sensors.
    """
    listed = unique_sensors(sensors)
    parts = []
    for layout in ("VIIRS", "MODIS"):
        mine = [(rank, name) for rank, name in listed if sensor_family(name) == layout]
        if not mine:
            continue
        resolved = resolve_sensor(F.col("sensor"))
        rank = F.lit(None).cast("int")
        for r, name in mine:
            rank = F.when(resolved == F.lit(name), F.lit(r)).otherwise(rank)
        lines = select_sensors_lines(feed_table(spark, tables_dir, layout), [n for _, n in mine], days, as_of,
                                     country)
        parts.append(as_raw(lines).withColumn("rank", rank.cast("int")).withColumn("sensor", resolved))
    return reduce(lambda a, b: a.unionByName(b), parts)


def feed_union_sensors(spark: SparkSession, tables_dir: str, country: str = "ARG", days: int = 10,
                       as_of=None, sensors: list[str] | None = None) -> DataFrame:
    """The listed sensors' lines for one country, tagged, repeats kept."""
    days = clamp_days(days)
    df = union_sensors(spark, tables_dir, country, days, as_of, sensors)
    return df.select("sensor", "rank", "source_file", "line_no", "acq_date", "latitude", "longitude")


def resolve_sensor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sensor folder name of both feeds with its canonical name."""
    names = (feed_table(spark, tables_dir, "VIIRS").select("sensor")
             .unionByName(feed_table(spark, tables_dir, "MODIS").select("sensor")).distinct())
    return names.select("sensor", resolve_sensor(F.col("sensor")).alias("resolved"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default parameters: VIIRS_SNPP_NRT, ARG, 10 landing dates ending on
# 2025-07-30, and the home viewport for the area read.

def sql_stripped(c: str) -> str:
    """DuckDB SQL: text with surrounding white space removed."""
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def sql_number(c: str) -> str:
    """DuckDB SQL: text read as a number by the rule of ``read_number``, else NULL."""
    s = sql_stripped(c)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '[+-]?inf(inity)?') THEN "
            f"(CASE WHEN {s} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)")


def _sql_resolved(c: str = "sensor") -> str:
    known = ", ".join(f"'{s}'" for s in ("VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "MODIS_NRT"))
    return (f"(CASE WHEN upper({c}) IN ({known}) THEN upper({c}) WHEN upper({c}) = 'VIIRS' THEN 'VIIRS_SNPP_NRT' "
            f"WHEN upper({c}) = 'MODIS' THEN 'MODIS_NRT' ELSE {c} END)")


_SQL_WINDOW = ("landed_at >= TIMESTAMPTZ '2025-07-21 00:00:00+00' "
               "AND landed_at < TIMESTAMPTZ '2025-07-31 00:00:00+00'")

_SQL_VIIRS_RAW = """source_file, line_no, sensor, country, landed_at, latitude, longitude, bright_ti4,
  bright_ti5, CAST(NULL AS VARCHAR) AS brightness, CAST(NULL AS VARCHAR) AS bright_t31, scan, track,
  acq_date, acq_time, satellite, instrument, confidence, version, frp, daynight, CAST(NULL AS VARCHAR) AS type"""

_SQL_MODIS_RAW = """source_file, line_no, sensor, country, landed_at, latitude, longitude,
  CAST(NULL AS VARCHAR) AS bright_ti4, CAST(NULL AS VARCHAR) AS bright_ti5, brightness, bright_t31, scan,
  track, acq_date, acq_time, satellite, instrument, confidence, version, frp, daynight, type"""

COUNTRY_FEED_LINES_SQL = f"""
SELECT {_SQL_VIIRS_RAW} FROM viirs_feed
WHERE upper(country) = 'ARG' AND {_SQL_WINDOW} AND {_sql_resolved()} = 'VIIRS_SNPP_NRT'
"""


def _area_sql() -> str:
    return f"""
SELECT {_SQL_VIIRS_RAW} FROM viirs_feed
WHERE {_SQL_WINDOW} AND {_sql_resolved()} = 'VIIRS_SNPP_NRT'
  AND {sql_number('latitude')} BETWEEN -56.0 AND -21.0 AND {sql_number('longitude')} BETWEEN -74.0 AND -53.0
"""


AREA_FEED_LINES_SQL = _area_sql()

SENSOR_UNION_SQL = f"""
SELECT {_sql_resolved()} AS sensor,
       CAST(CASE {_sql_resolved()} WHEN 'VIIRS_SNPP_NRT' THEN 1 ELSE 2 END AS INTEGER) AS rank,
       source_file, line_no, acq_date, latitude, longitude
FROM viirs_feed WHERE upper(country) = 'ARG' AND {_SQL_WINDOW}
  AND {_sql_resolved()} IN ('VIIRS_SNPP_NRT', 'VIIRS_NOAA20_NRT')
UNION ALL
SELECT 'MODIS_NRT', CAST(3 AS INTEGER), source_file, line_no, acq_date, latitude, longitude
FROM modis_feed WHERE upper(country) = 'ARG' AND {_SQL_WINDOW} AND {_sql_resolved()} = 'MODIS_NRT'
"""

RESOLVED_SENSORS_SQL = f"""
SELECT sensor, {_sql_resolved()} AS resolved FROM (
  SELECT sensor FROM viirs_feed UNION SELECT sensor FROM modis_feed)
"""
