"""Feed lines to parsed rows to stored-detection rows.

``parse_lines`` types one layout's text fields and names the reason a line cannot become
a detection; ``normalize`` derives the stored columns (date, time, instant, instrument,
confidence, key, point, audit fields). Both are single projections that stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import resolve_as_of
from ..session import scratch_path
from ..functions import fields as fx
from ..sources.feeds import as_raw, feed_table
from ..sources.feeds import sql_number as _sql_num
from ..sources.feeds import sql_stripped as _sql_strip

# Columns of a parsed feed row, after the landing metadata.
PARSED_COLUMNS = ["latitude", "longitude", "bright_ti4", "bright_ti5", "brightness", "bright_t31",
                  "scan", "track", "frp", "acq_date", "acq_time", "satellite", "instrument",
                  "confidence", "confidence_pct", "version", "daynight", "type"]

META = ["source_file", "line_no", "sensor", "country", "landed_at"]
RAW_TEXT = set(schemas.ALL_FEED_FIELDS)

# Reject reasons, in the order the checks apply.
REJECT_REASONS = ["bad_latitude", "bad_longitude", "missing_acq_date", "missing_acq_time",
                  "missing_satellite"]


def reject_reason() -> Column:
    """Why a raw line cannot become a detection, or NULL when it can.

    A coordinate must read as a number; date, time and satellite must be present (a
    NULL means the line was cut short; blank text is not a rejection).
    """
    return (F.when(fx.read_number("latitude").isNull(), F.lit("bad_latitude"))
            .when(fx.read_number("longitude").isNull(), F.lit("bad_longitude"))
            .when(F.col("acq_date").isNull(), F.lit("missing_acq_date"))
            .when(F.col("acq_time").isNull(), F.lit("missing_acq_time"))
            .when(F.col("satellite").isNull(), F.lit("missing_satellite")))


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def typed_fields(layout: Column) -> dict[str, Column]:
    """Parsed-row expressions over raw text columns; ``layout`` is 'VIIRS' or 'MODIS'.

    VIIRS keeps its confidence label as text; MODIS reads it as an integer percentage
    and also reads ``type``. Fields a layout does not carry are NULL in the raw shape.
    """
    num = fx.read_number
    viirs = layout == F.lit("VIIRS")
    modis = layout == F.lit("MODIS")
    return {
        "latitude": num("latitude"), "longitude": num("longitude"),
        "bright_ti4": F.when(viirs, num("bright_ti4")), "bright_ti5": F.when(viirs, num("bright_ti5")),
        "brightness": F.when(modis, num("brightness")), "bright_t31": F.when(modis, num("bright_t31")),
        "scan": num("scan"), "track": num("track"), "frp": num("frp"),
        "acq_date": F.col("acq_date"), "acq_time": F.col("acq_time"),
        "satellite": F.col("satellite"), "instrument": F.col("instrument"),
        "confidence": F.when(viirs, F.col("confidence")),
        "confidence_pct": F.when(modis, fx.read_int("confidence")),
        "version": F.col("version"), "daynight": F.col("daynight"),
        "type": F.when(modis, fx.read_int("type")),
    }


def with_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Raw-shaped lines tagged with their layout; extra columns are kept."""
    present = set(lines.columns)
    return lines.select(*lines.columns,
                        *[F.lit(None).cast("string").alias(c) for c in schemas.ALL_FEED_FIELDS
                          if c not in present], F.lit(layout).alias("layout"))


def parse_tagged(lines: DataFrame) -> DataFrame:
    """Typed rows plus ``reject_reason`` from raw lines carrying a ``layout`` column.

    One projection serves both layouts, so a union of feeds is parsed (and code
    generated) once. Extra columns of ``lines`` (such as a sensor rank) are carried.
    """
    extra = [c for c in lines.columns if c not in META and c not in RAW_TEXT and c != "layout"]
    typed = typed_fields(F.col("layout"))
    return lines.select(*META, *extra, *[typed[c].alias(c) for c in PARSED_COLUMNS],
                        reject_reason().alias("reject_reason"))


def parse_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Typed rows of one layout plus ``reject_reason`` (NULL for lines that are kept)."""
    return parse_tagged(with_layout(lines, layout))


def kept(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "sensor", F.col("reject_reason").alias("reason"))


def parse_feed(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    return parse_tagged(with_layout(feed_table(spark, tables_dir, layout), layout))


def parse_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows (with reject reasons) of both feed tables, parsed in one projection."""
    tagged = [with_layout(as_raw(feed_table(spark, tables_dir, layout)), layout) for layout in ("VIIRS", "MODIS")]
    return parse_tagged(tagged[0].unionByName(tagged[1]))


def normalize(parsed: DataFrame, as_of=None, pad_short_times: bool = False) -> DataFrame:
    """Stored-detection columns from parsed rows; landing metadata and extras are kept.

    The key is built from the raw date, time and satellite texts before they are typed
    (so padding a short time changes the time, not the key).
    """
    clock = resolve_as_of(as_of)
    acq_date = fx.acquisition_date("acq_date")
    acq_time = fx.acquisition_time("acq_time", pad_short_times)
    carried = [c for c in parsed.columns if c not in PARSED_COLUMNS]
    with_parts = parsed.select(
        *carried, *[c for c in PARSED_COLUMNS],
        acq_date.alias("_date"), acq_time.alias("_time"),
        fx.detection_key("latitude", "longitude", "acq_date", "acq_time", "satellite").alias("_key"))
    return with_parts.select(
        *carried,
        "latitude", "longitude",
        fx.point("longitude", "latitude").alias("location"),
        "satellite",
        fx.infer_instrument("instrument", "satellite").alias("instrument"),
        F.col("_date").alias("acq_date"),
        F.col("_time").alias("acq_time"),
        fx.acquisition_timestamp("_date", "_time").alias("acquired_at"),
        "brightness", "bright_t31", "bright_ti4", "bright_ti5", "frp", "confidence",
        fx.confidence_percent("confidence", "confidence_pct").alias("confidence_pct"),
        "type", "daynight",
        F.lit("FIRMS").alias("source_system"),
        F.col("_key").alias("external_id"),
        "scan", "track", "version",
        F.lit("active").alias("status"),
        F.lit(clock).cast("timestamp").alias("created_at"),
        F.lit(clock).cast("timestamp").alias("updated_at"),
    )


NORMALIZED_COLUMNS = ["latitude", "longitude", "location", "satellite", "instrument", "acq_date",
                      "acq_time", "acquired_at", "brightness", "bright_t31", "bright_ti4",
                      "bright_ti5", "frp", "confidence", "confidence_pct", "type", "daynight",
                      "source_system", "external_id", "scan", "track", "version", "status",
                      "created_at", "updated_at"]


def normalized_both(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Normalized kept rows of both feeds (bad dates included)."""
    return normalize(kept(parse_both(spark, tables_dir)), as_of)


# ---------------------------------------------------------------- jobs over tables

def feed_parse_viirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept VIIRS lines typed into parsed rows."""
    return kept(parse_feed(spark, tables_dir, "VIIRS")).select(
        "source_file", "line_no", "latitude", "longitude", "bright_ti4", "bright_ti5", "brightness",
        "bright_t31", "scan", "track", "frp", "acq_date", "acq_time", "satellite", "instrument",
        "confidence", "confidence_pct", "version", "daynight", "type")


def feed_parse_modis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept MODIS lines typed into parsed rows."""
    return kept(parse_feed(spark, tables_dir, "MODIS")).select(
        "source_file", "line_no", "latitude", "longitude", "brightness", "bright_t31", "bright_ti4",
        "bright_ti5", "scan", "track", "frp", "acq_date", "acq_time", "satellite", "instrument",
        "confidence", "confidence_pct", "version", "daynight", "type")


def feed_reject_malformed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines of both feeds that cannot become a detection, with the reason.

    They are written to ``quarantine_path`` (partitioned by reason), apart from the kept
    lines, and returned as read back.
    """
    quarantine_path = quarantine_path or scratch_path(spark, "feed-rejects")
    rows = rejected(parse_both(spark, tables_dir))
    rows.write.mode("errorifexists").partitionBy("reason").parquet(quarantine_path)
    return spark.read.schema(rows.schema).parquet(quarantine_path).select("source_file", "line_no", "sensor", "reason")


def feed_drop_invalid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows whose acquisition date reads as a calendar date."""
    parsed = kept(parse_both(spark, tables_dir))
    dated = parsed.select("source_file", "line_no", fx.acquisition_date("acq_date").alias("acq_date"))
    return dated.filter(F.col("acq_date").isNotNull())


def _all_lines(spark, tables_dir) -> DataFrame:
    return as_raw(feed_table(spark, tables_dir, "VIIRS")).unionByName(
        as_raw(feed_table(spark, tables_dir, "MODIS")))


def acquisition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_lines(spark, tables_dir).select(
        "source_file", "line_no", F.col("acq_date").alias("acq_date_text"),
        fx.acquisition_date("acq_date").alias("acq_date"))


def acquisition_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_lines(spark, tables_dir).select(
        "source_file", "line_no", F.col("acq_time").alias("acq_time_text"),
        fx.acquisition_time("acq_time").alias("acq_time"))


def acquisition_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_lines(spark, tables_dir).select(
        "source_file", "line_no",
        fx.acquisition_timestamp(fx.acquisition_date("acq_date"),
                                 fx.acquisition_time("acq_time")).alias("acquired_at"))


def infer_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _all_lines(spark, tables_dir).filter(F.col("satellite").isNotNull())
    return lines.select("source_file", "line_no",
                        fx.infer_instrument("instrument", "satellite").alias("instrument"))


def confidence_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = kept(parse_both(spark, tables_dir))
    return parsed.select("source_file", "line_no", "confidence",
                         fx.confidence_percent("confidence", "confidence_pct").alias("confidence_pct"))


def detection_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = kept(parse_both(spark, tables_dir))
    return parsed.select("source_file", "line_no",
                         fx.detection_key("latitude", "longitude", "acq_date", "acq_time",
                                          "satellite").alias("external_id"))


def point_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = kept(parse_both(spark, tables_dir))
    return parsed.select("source_file", "line_no", fx.point("longitude", "latitude").alias("location"),
                         fx.point_wkt("longitude", "latitude").alias("wkt"))


def normalize_detections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Parsed rows of both feeds as stored-detection rows (bad dates included)."""
    return normalized_both(spark, tables_dir, as_of).select("source_file", "line_no",
                                                            *NORMALIZED_COLUMNS)



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the parsing rules independently of the Spark expressions. The
# helpers below write one SQL expression each; the constants are complete queries
# over the views ``viirs_feed`` and ``modis_feed``.

def _sql_int(c: str) -> str:
    s = _sql_strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _sql_date(c: str) -> str:
    y, m, d = (f"TRY_CAST(split_part({c}, '-', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {y} >= 1 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)")


def _sql_time(c: str) -> str:
    h, m = f"substr({c}, 1, 2)", f"substr({c}, 3, 2)"
    return (f"(CASE WHEN length({c}) >= 4 AND regexp_full_match({h}, '[0-9]{{2}}') "
            f"AND regexp_full_match({m}, '[0-9]{{2}}') AND TRY_CAST({h} AS INTEGER) <= 23 "
            f"AND TRY_CAST({m} AS INTEGER) <= 59 THEN {h} || ':' || {m} || ':00' END)")


def _sql_instant(date_sql: str, time_sql: str) -> str:
    minutes = (f"coalesce(TRY_CAST(substr({time_sql}, 1, 2) AS INTEGER) * 60 "
               f"+ TRY_CAST(substr({time_sql}, 4, 2) AS INTEGER), 0)")
    return (f"(CASE WHEN {date_sql} IS NOT NULL THEN timezone('UTC', CAST({date_sql} AS TIMESTAMP) "
            f"+ to_minutes(CAST({minutes} AS BIGINT))) END)")


def _sql_instrument(instrument: str, satellite: str) -> str:
    u = f"upper({satellite})"
    return (f"(CASE WHEN {instrument} IS NULL OR {instrument} = '' THEN (CASE "
            f"WHEN contains({u}, 'VIIRS') THEN 'VIIRS' WHEN contains({u}, 'MODIS') THEN 'MODIS' "
            f"WHEN contains({u}, 'TERRA') OR contains({u}, 'AQUA') THEN 'MODIS' "
            f"WHEN contains({u}, 'SNPP') OR contains({u}, 'NOAA20') OR contains({u}, 'NOAA21') "
            f"THEN 'VIIRS' END) ELSE {instrument} END)")


def _sql_confidence(label: str, pct: str) -> str:
    return (f"(CASE WHEN {label} IS NOT NULL AND {label} <> '' AND ({pct} IS NULL OR {pct} = 0) "
            f"THEN (CASE lower({label}) WHEN 'low' THEN 30 WHEN 'nominal' THEN 70 "
            f"WHEN 'high' THEN 95 END) ELSE {pct} END)")


def _sql_key(lat: str, lon: str, date: str, time: str, sat: str) -> str:
    return (f"concat_ws('_', printf('%.5f', {lat}), printf('%.5f', {lon}), coalesce({date}, ''), "
            f"coalesce({time}, ''), coalesce({sat}, ''))")


def _sql_reason() -> str:
    return (f"(CASE WHEN {_sql_num('latitude')} IS NULL THEN 'bad_latitude' "
            f"WHEN {_sql_num('longitude')} IS NULL THEN 'bad_longitude' "
            "WHEN acq_date IS NULL THEN 'missing_acq_date' WHEN acq_time IS NULL THEN 'missing_acq_time' "
            "WHEN satellite IS NULL THEN 'missing_satellite' END)")


_SQL_LINES = """
SELECT source_file, line_no, sensor, country, landed_at, latitude, longitude, bright_ti4,
       bright_ti5, CAST(NULL AS VARCHAR) AS brightness, CAST(NULL AS VARCHAR) AS bright_t31,
       scan, track, acq_date, acq_time, satellite, instrument, confidence, version, frp,
       daynight, CAST(NULL AS VARCHAR) AS type, 'VIIRS' AS layout FROM viirs_feed
UNION ALL
SELECT source_file, line_no, sensor, country, landed_at, latitude, longitude,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), brightness, bright_t31, scan, track,
       acq_date, acq_time, satellite, instrument, confidence, version, frp, daynight, type,
       'MODIS' FROM modis_feed
"""

_SQL_PARSED = f"""
SELECT source_file, line_no, sensor, country, landed_at,
  {_sql_num('latitude')} AS latitude, {_sql_num('longitude')} AS longitude,
  {_sql_num('bright_ti4')} AS bright_ti4, {_sql_num('bright_ti5')} AS bright_ti5,
  {_sql_num('brightness')} AS brightness, {_sql_num('bright_t31')} AS bright_t31,
  {_sql_num('scan')} AS scan, {_sql_num('track')} AS track, {_sql_num('frp')} AS frp,
  acq_date, acq_time, satellite, instrument,
  CASE WHEN layout = 'VIIRS' THEN confidence END AS confidence,
  CASE WHEN layout = 'MODIS' THEN {_sql_int('confidence')} END AS confidence_pct,
  version, daynight,
  CASE WHEN layout = 'MODIS' THEN {_sql_int('type')} END AS type
FROM lines WHERE {_sql_reason()} IS NULL
"""

_SQL_WITH = f"WITH lines AS ({_SQL_LINES}), parsed AS ({_SQL_PARSED})\n"

PARSED_VIIRS_SQL = _SQL_WITH + """
SELECT p.source_file, p.line_no, p.latitude, p.longitude, p.bright_ti4, p.bright_ti5, p.brightness,
       p.bright_t31, p.scan, p.track, p.frp, p.acq_date, p.acq_time, p.satellite, p.instrument,
       p.confidence, p.confidence_pct, p.version, p.daynight, p.type
FROM parsed p JOIN (SELECT DISTINCT source_file FROM viirs_feed) v USING (source_file)
"""

PARSED_MODIS_SQL = _SQL_WITH + """
SELECT p.source_file, p.line_no, p.latitude, p.longitude, p.brightness, p.bright_t31, p.bright_ti4,
       p.bright_ti5, p.scan, p.track, p.frp, p.acq_date, p.acq_time, p.satellite, p.instrument,
       p.confidence, p.confidence_pct, p.version, p.daynight, p.type
FROM parsed p JOIN (SELECT DISTINCT source_file FROM modis_feed) m USING (source_file)
"""

REJECTED_LINES_SQL = f"""
WITH lines AS ({_SQL_LINES})
SELECT source_file, line_no, sensor, {_sql_reason()} AS reason FROM lines
WHERE {_sql_reason()} IS NOT NULL
"""

VALID_DATED_ROWS_SQL = _SQL_WITH + f"""
SELECT source_file, line_no, {_sql_date('acq_date')} AS acq_date FROM parsed
WHERE {_sql_date('acq_date')} IS NOT NULL
"""

LINE_DATES_SQL = f"""
WITH lines AS ({_SQL_LINES})
SELECT source_file, line_no, acq_date AS acq_date_text, {_sql_date('acq_date')} AS acq_date FROM lines
"""

LINE_TIMES_SQL = f"""
WITH lines AS ({_SQL_LINES})
SELECT source_file, line_no, acq_time AS acq_time_text, {_sql_time('acq_time')} AS acq_time FROM lines
"""

LINE_INSTANTS_SQL = f"""
WITH lines AS ({_SQL_LINES})
SELECT source_file, line_no, {_sql_instant(_sql_date('acq_date'), _sql_time('acq_time'))} AS acquired_at
FROM lines
"""

LINE_INSTRUMENTS_SQL = f"""
WITH lines AS ({_SQL_LINES})
SELECT source_file, line_no, {_sql_instrument('instrument', 'satellite')} AS instrument FROM lines
WHERE satellite IS NOT NULL
"""

CONFIDENCE_PERCENT_SQL = _SQL_WITH + f"""
SELECT source_file, line_no, confidence,
       CAST({_sql_confidence('confidence', 'confidence_pct')} AS INTEGER) AS confidence_pct FROM parsed
"""

DETECTION_KEYS_SQL = _SQL_WITH + f"""
SELECT source_file, line_no,
       {_sql_key('latitude', 'longitude', 'acq_date', 'acq_time', 'satellite')} AS external_id
FROM parsed
"""

POINTS_SQL = _SQL_WITH + """
SELECT source_file, line_no, struct_pack(lon := longitude, lat := latitude) AS location,
       'SRID=4326;POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS wkt
FROM parsed
"""

NORMALIZED_ROWS_SQL = _SQL_WITH + f"""
SELECT source_file, line_no, latitude, longitude,
  struct_pack(lon := longitude, lat := latitude) AS location, satellite,
  {_sql_instrument('instrument', 'satellite')} AS instrument,
  {_sql_date('acq_date')} AS acq_date, {_sql_time('acq_time')} AS acq_time,
  {_sql_instant(_sql_date('acq_date'), _sql_time('acq_time'))} AS acquired_at,
  brightness, bright_t31, bright_ti4, bright_ti5, frp, confidence,
  CAST({_sql_confidence('confidence', 'confidence_pct')} AS INTEGER) AS confidence_pct,
  type, daynight, 'FIRMS' AS source_system,
  {_sql_key('latitude', 'longitude', 'acq_date', 'acq_time', 'satellite')} AS external_id,
  scan, track, version, 'active' AS status,
  TIMESTAMPTZ '2025-07-30 12:00:00+00' AS created_at, TIMESTAMPTZ '2025-07-30 12:00:00+00' AS updated_at
FROM parsed
"""
