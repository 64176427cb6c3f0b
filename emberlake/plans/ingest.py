"""Feed ingest: landed lines to new stored detections, with a per-sensor report.

One run ingests several sensors for one country in list order. The order matters only
for who stores a key first and who counts it as a duplicate, so all sensors are
classified in one pass instead of one pass per sensor:

1. Each sensor's source is checked on its own (layout and readability); a failing
   source is reported and left out, the others go on.
2. The readable sensors' lines are parsed, malformed lines set aside with a reason,
   and the rest normalized. Rows with an unreadable date are counted, then dropped.
3. A key stored before the run is a duplicate for every sensor. Among the other rows
   of a key the first one (sensor rank, file, line) is stored; a later sensor with the
   key counts it as a duplicate, and further rows of the storing sensor are repeats.
4. The classified batch is staged (checkpointed) before anything is written, so the
   report is not recomputed against the table it changed.
5. New keys get dense ids above the stored maximum (range-partitioned numbering) and
   are appended partitioned by ``acq_date``. A replay finds every key stored and
   appends nothing.

The stored detection table is read as a base snapshot plus appended folders; new rows
go to ``append_path``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import check_days, resolve_ingest_as_of
from ..session import checkpointed, checkpointed_in_small_methods, literal_rows, scratch_path
from .. import schemas
from ..sources.feeds import (FEED_TABLES, RAW_COLUMNS, FeedLayoutError, glob_matches, landing_window, read_feed_csv,
                             read_feed_lines, select_sensors_lines, sensor_csv_glob, unique_sensors)
from ..sources.tables import conform, read_store, table_path
from ..sources.versions import VersionedTable
from ..functions.fields import resolve_sensor, sensor_family
from ..operators.feed_parse import normalize, parse_tagged, with_layout
from ..operators.keys import KEY, dense_ids, on_dates, stored_max_id

REPORT_FIELDS = ["rank", "sensor", "fetched", "inserted", "duplicates", "rejected", "repeated", "success"]


# What a read of damaged or missing data raises.
SPARK_ERRORS = (PySparkException, Py4JError)


@dataclass
class FeedSources:
    """Where landed lines are read from: one line table per layout, or a folder of
    landed CSV files laid out ``<SENSOR>/<COUNTRY>/<file>.csv`` (``csv_root``)."""

    viirs: str | None = None
    modis: str | None = None
    csv_root: str | None = None

    @classmethod
    def in_folder(cls, tables_dir: str) -> "FeedSources":
        return cls(table_path(tables_dir, FEED_TABLES["VIIRS"]), table_path(tables_dir, FEED_TABLES["MODIS"]))

    @classmethod
    def landed_csv(cls, root: str) -> "FeedSources":
        return cls(csv_root=root)

    def path(self, layout: str) -> str:
        return self.viirs if layout == "VIIRS" else self.modis


def _read_sensor(spark: SparkSession, sources: FeedSources, name: str, layout: str, country: str | None,
                 landed: tuple | None) -> DataFrame:
    """One sensor's landed lines. For CSV, only files of the country and landing dates are
    read, a sensor without any has no lines, and headers are checked as files are read."""
    if sources.csv_root is None:
        return read_feed_lines(spark, sources.path(layout), layout)
    pattern = sensor_csv_glob(sources.csv_root, name, country, landed)
    if not glob_matches(spark, pattern):
        return literal_rows(spark, [], ", ".join(
            [f"{n} {t.simpleString()}" for n, t in schemas.FEED_META] + [f"{f} string" for f in schemas.LAYOUTS[layout]]))
    return read_feed_csv(spark, pattern, layout)


def root_cause(exc: Exception) -> str:
    """The innermost cause that an error names, in full."""
    lines = [line.strip() for line in str(exc).splitlines() if line.strip()]
    causes = [line.removeprefix("Caused by: ") for line in lines if line.startswith("Caused by: ")]
    return f"{type(exc).__name__}: {(causes or lines or [''])[-1 if causes else 0]}"


def stage_readable(readable: list, stage) -> tuple[DataFrame | None, list]:
    """``stage(readable)``, and the sources left out of it as ``(rank, sensor, error)``.

    Damaged data shows only while it is read. Where the run fails, each source is staged
    alone to find the damaged ones, and the others are staged without them.
    """
    try:
        return stage(readable), []
    except SPARK_ERRORS:
        sound, failed = [], []
        for source in readable:
            try:
                stage([source])
                sound.append(source)
            except SPARK_ERRORS as exc:
                failed.append((source[0], source[1], root_cause(exc)))
        if not failed:
            raise
        return stage(sound), failed


def check_sources(spark: SparkSession, sources: FeedSources, sensors: list[tuple[int, str]],
                  country: str | None = None, landed: tuple | None = None):
    """Split listed sensors into readable ones (with their lines) and failures.

    Each source is checked on its own, so one unreadable source fails only its sensor.
    """
    readable, failed = [], []
    for rank, name in sensors:
        layout = sensor_family(name)
        try:
            lines = _read_sensor(spark, sources, name, layout, country, landed)
        except (FeedLayoutError, OSError, ValueError, RuntimeError) as exc:
            failed.append((rank, name, root_cause(exc)))
            continue
        except SPARK_ERRORS as exc:
            failed.append((rank, name, root_cause(exc)))
            continue
        readable.append((rank, name, layout, lines))
    return readable, failed


def as_raw_with(lines: DataFrame, extra: list[str]) -> DataFrame:
    """Lines in the raw shape (absent fields NULL), keeping the ``extra`` columns."""
    present = set(lines.columns)
    return lines.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                          for c in RAW_COLUMNS], *extra)


def classify(spark: SparkSession, readable, stored: DataFrame, country: str, days: int, as_of,
             sources_are_tables: bool = True) -> DataFrame:
    """Every read line of the run with its fate.

    Columns: rank, sensor, the stored-detection columns, ``source_file``, ``line_no``,
    ``rejected`` (bool), ``stored_before`` (bool) and ``first`` (the storing row's
    (rank, source_file, line_no) for keys not stored before).
    """
    parts = []
    for layout in ("VIIRS", "MODIS"):
        mine = [(rank, name, lines) for rank, name, lay, lines in readable if lay == layout]
        if not mine:
            continue
        # One scan per layout serves every listed sensor of that layout.
        resolved = resolve_sensor(F.col("sensor"))
        rank = F.lit(None).cast("int")
        for r, name, _ in mine:
            rank = F.when(resolved == F.lit(name), F.lit(r)).otherwise(rank)
        if sources_are_tables:
            source = mine[0][2]
        else:
            source = mine[0][2]
            for _, _, more in mine[1:]:
                source = source.unionByName(more)
        chosen = select_sensors_lines(source, [name for _, name, _ in mine], days, as_of, country)
        chosen = chosen.withColumn("rank", rank.cast("int")).withColumn("sensor", resolved)
        parts.append(with_layout(as_raw_with(chosen, ["rank"]), layout))
    if not parts:
        return None
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    parsed = parse_tagged(lines)
    # Staged once: the batch feeds three branches below (hits, first rows, report).
    rows = checkpointed_in_small_methods(normalize(parsed, as_of).withColumn("rejected", F.col("reject_reason").isNotNull()))
    valid = rows.filter(~F.col("rejected") & F.col("acq_date").isNotNull())
    hits = (on_dates(stored, valid).select(*KEY).join(valid.select(*KEY), KEY, "left_semi").distinct()
            .withColumn("stored_before", F.lit(True)))
    candidates = valid.join(hits, KEY, "left_anti")
    firsts = candidates.groupBy(*KEY).agg(
        F.min(F.struct("rank", "source_file", "line_no")).alias("first"))
    return (rows.join(hits, KEY, "left").join(firsts, KEY, "left")
            .withColumn("stored_before", F.coalesce(F.col("stored_before"), F.lit(False))))


def report_rows(classified: DataFrame, sensors: list[tuple[int, str]], failed) -> DataFrame:
    """Per-sensor counts from a staged classified batch, zeros for sensors with nothing."""
    spark = classified.sparkSession
    valid = ~F.col("rejected") & F.col("acq_date").isNotNull()
    earlier = valid & (F.col("stored_before") | (F.col("first.rank") < F.col("rank")))
    own = valid & ~F.col("stored_before") & (F.col("first.rank") == F.col("rank"))
    winner = own & (F.col("first.source_file") == F.col("source_file")) & (
        F.col("first.line_no").eqNullSafe(F.col("line_no")))
    counts = classified.groupBy("rank").agg(
        F.count(F.when(~F.col("rejected"), 1)).alias("fetched"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count_distinct(F.when(earlier, F.struct(*KEY))).alias("duplicates"),
        F.count(F.when(own, 1)).alias("own"),
        F.count_distinct(F.when(winner, F.struct(*KEY))).alias("inserted"))
    failed_ranks = {rank: error for rank, _, error in failed}
    listed = literal_rows(spark, 
        [(rank, name, rank not in failed_ranks, failed_ranks.get(rank)) for rank, name in sensors],
        "rank int, sensor string, success boolean, error string")
    zero = F.lit(0).cast("long")
    joined = listed.join(counts, "rank", "left")
    return joined.select(
        "rank", "sensor",
        F.coalesce(F.col("fetched"), zero).cast("long").alias("fetched"),
        F.coalesce(F.col("inserted"), zero).cast("long").alias("inserted"),
        F.coalesce(F.col("duplicates"), zero).cast("long").alias("duplicates"),
        F.coalesce(F.col("rejected"), zero).cast("long").alias("rejected"),
        (F.coalesce(F.col("own"), zero) - F.coalesce(F.col("inserted"), zero)).cast("long").alias("repeated"),
        "success", "error").orderBy("rank")


def new_rows(classified: DataFrame) -> DataFrame:
    """The storing row of every key not stored before (one per key)."""
    winner = (~F.col("rejected") & F.col("acq_date").isNotNull() & ~F.col("stored_before")
              & (F.col("first.rank") == F.col("rank")) & (F.col("first.source_file") == F.col("source_file"))
              & F.col("first.line_no").eqNullSafe(F.col("line_no")))
    return classified.filter(winner).dropDuplicates(KEY)


@dataclass
class IngestResult:
    report: DataFrame
    inserted_rows: int
    append_path: str
    rejects_path: str | None


def ingest(spark: SparkSession, sources: FeedSources, store_paths: list[str], append_path: str,
           country: str = "ARG", days: int = 10, as_of=None, sensors: list[str] | None = None,
           write: bool = True, quarantine_path: str | None = None,
           table: VersionedTable | None = None) -> IngestResult:
    """Run an ingest of ``sensors`` for ``country`` over ``days`` landing dates.

    New detections are appended to ``append_path``, or committed to ``table``, which may
    have other writers; ``store_paths`` and ``append_path`` then have no use.
    """
    days = check_days(days, 1, 10)
    listed = unique_sensors(sensors)
    readable, failed = check_sources(spark, sources, listed, country, landing_window(days, as_of))
    stored = table.read(spark, as_of=as_of) if table else read_store(spark, store_paths + [append_path], "hotspots", as_of)

    def stage(chosen: list) -> DataFrame | None:
        rows = classify(spark, chosen, stored, country, days, as_of, sources.csv_root is None)
        return None if rows is None else checkpointed(rows)

    classified, damaged = stage_readable(readable, stage)
    failed += damaged
    if classified is None:
        empty = literal_rows(spark, [], "rank int, rejected boolean, stored_before boolean, "
                                          "acq_date date, external_id string, source_file string, "
                                          "line_no bigint, first struct<rank:int,source_file:string,line_no:bigint>")
        staged = empty
    else:
        staged = classified
    report = checkpointed(report_rows(staged, listed, failed))
    rejects = None
    if classified is not None and quarantine_path:
        (staged.filter(F.col("rejected")).select("source_file", "line_no", "sensor", "rank",
                                                 F.col("reject_reason").alias("reason"))
         .write.mode("append").parquet(quarantine_path))
        rejects = quarantine_path
    written = 0
    if write and classified is not None:
        written = int(report.agg(F.sum("inserted")).first()[0] or 0)
    if written:
        fresh = new_rows(staged)
        base = table.largest_id(spark) if table else stored_max_id(spark, store_paths + [append_path])
        out = conform(dense_ids(fresh, KEY, base), "hotspots", as_of)
        if table:
            table.commit(out, f"ingest-{uuid.uuid4().hex}")
        else:
            out.write.mode("append").partitionBy("acq_date").parquet(append_path)
    return IngestResult(report, written, append_path, rejects)


# ---------------------------------------------------------------- jobs over tables

def _run(spark, tables_dir, country, days, as_of, sensors, append_path, write):
    as_of = resolve_ingest_as_of(as_of, spark)
    append_path = append_path or scratch_path(spark, "hotspots-appended")
    run_dir = scratch_path(spark, "ingest-run") if write else None
    result = ingest(spark, FeedSources.in_folder(tables_dir), [table_path(tables_dir, "hotspots")],
                    append_path, country, days, as_of, sensors, write=write,
                    quarantine_path=f"{run_dir}/rejects" if write else None)
    if write:
        write_run_report(result.report, run_dir)
    return result


def ingest_into(spark: SparkSession, tables_dir: str, table: VersionedTable, country: str = "ARG", days: int = 10,
                as_of=None, sensors: list[str] | None = None) -> DataFrame:
    """Ingest the folder's feed tables into a stored table that has other writers; the report."""
    return ingest(spark, FeedSources.in_folder(tables_dir), [], "", country, days, resolve_ingest_as_of(as_of, spark),
                  sensors, table=table).report


def write_run_report(report: DataFrame, run_dir: str) -> None:
    """Keep a run's per-sensor report and its totals next to its quarantined lines."""
    report.write.mode("errorifexists").parquet(f"{run_dir}/report")
    totals(report.select(*REPORT_FIELDS)).write.mode("errorifexists").parquet(f"{run_dir}/totals")


def ingest_all_sensors(spark: SparkSession, tables_dir: str, country: str = "ARG", days: int = 10,
                       as_of=None, sensors: list[str] | None = None,
                       append_path: str | None = None) -> DataFrame:
    """Ingest the listed sensors for one country and report per sensor (with rank)."""
    result = _run(spark, tables_dir, country, days, as_of, sensors, append_path, True)
    return result.report.select(
        "rank", "sensor", F.lit(country).alias("country"), F.lit(days).cast("int").alias("days"),
        "fetched", "inserted", "duplicates", "rejected", "repeated", "success", "error")


def ingest_sensor(spark: SparkSession, tables_dir: str, sensor: str = "VIIRS_SNPP_NRT",
                  country: str = "ARG", days: int = 10, as_of=None,
                  append_path: str | None = None) -> DataFrame:
    """Ingest one sensor's feed for one country and report its counts."""
    result = _run(spark, tables_dir, country, days, as_of, [sensor], append_path, True)
    return result.report.select(
        "sensor", F.lit(country).alias("country"), F.lit(days).cast("int").alias("days"),
        "fetched", "inserted", "duplicates", "rejected", "repeated", "success", "error")


def ingest_report(spark: SparkSession, tables_dir: str, country: str = "ARG", days: int = 10,
                  as_of=None, sensors: list[str] | None = None) -> DataFrame:
    """The per-sensor report of an ingest, from the classified batch, writing nothing."""
    result = _run(spark, tables_dir, country, days, as_of, sensors, None, False)
    return result.report.select(*REPORT_FIELDS)


QUARANTINE_SCHEMA = "source_file string, line_no bigint, sensor string, rank int, reason string"


def ingest_quarantine(spark: SparkSession, tables_dir: str, country: str = "ARG", days: int = 10,
                      as_of=None, sensors: list[str] | None = None,
                      append_path: str | None = None) -> DataFrame:
    """Run an ingest and return the malformed lines it set aside, as written, with reasons."""
    result = _run(spark, tables_dir, country, days, as_of, sensors, append_path, True)
    if result.rejects_path is None:
        return literal_rows(spark, [], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(result.rejects_path)


def totals(report: DataFrame) -> DataFrame:
    """One row summing a per-sensor report, with the report rows in rank order."""
    sums = [F.sum(c).cast("long").alias(c) for c in ["fetched", "inserted", "duplicates", "rejected", "repeated"]]
    entry = F.struct(*[F.col(c) for c in REPORT_FIELDS])
    agg = report.agg(
        F.count(F.lit(1)).cast("int").alias("sensors_run"),
        F.count(F.when(F.col("success"), 1)).cast("int").alias("sensors_ok"),
        *sums,
        F.sort_array(F.collect_list(entry)).alias("results"))
    return agg


def ingest_totals(spark: SparkSession, tables_dir: str, country: str = "ARG", days: int = 10,
                  as_of=None, sensors: list[str] | None = None) -> DataFrame:
    """Totals of an ingest run with the list of per-sensor results."""
    result = _run(spark, tables_dir, country, days, as_of, sensors, None, False)
    return totals(result.report.select(*REPORT_FIELDS))



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL of the per-sensor report for the default run: ARG, 10 landing dates ending
# on 2025-08-03, and the given sensor list in order.

def _report_sql(sensors: list[str]) -> str:
    from ..operators.feed_parse import _SQL_LINES, _sql_date, _sql_key, _sql_reason
    from ..sources.feeds import _sql_resolved, sql_number

    ranks = " ".join(f"WHEN '{name}' THEN {i}" for i, name in enumerate(sensors, start=1))
    listed = ", ".join(f"'{name}'" for name in sensors)
    listed_rows = " UNION ALL ".join(f"SELECT {i} AS rank, '{name}' AS sensor" for i, name in enumerate(sensors, 1))
    key = _sql_key(sql_number("latitude"), sql_number("longitude"), "acq_date", "acq_time", "satellite")
    return f"""
WITH lines AS ({_SQL_LINES}),
sel AS (
  SELECT *, CASE {_sql_resolved()} {ranks} END AS rank FROM lines
  WHERE upper(country) = 'ARG' AND landed_at >= TIMESTAMPTZ '2025-07-25 00:00:00+00'
    AND landed_at < TIMESTAMPTZ '2025-08-04 00:00:00+00' AND {_sql_resolved()} IN ({listed})),
typed AS (
  SELECT rank, source_file, line_no, {_sql_reason()} AS reason, {_sql_date('acq_date')} AS d, {key} AS k FROM sel),
valid AS (
  SELECT t.*, EXISTS (SELECT 1 FROM hotspots h WHERE h.acq_date = t.d AND h.external_id = t.k) AS stored
  FROM typed t WHERE reason IS NULL AND d IS NOT NULL),
firsts AS (
  SELECT d, k, min({{'r': rank, 's': source_file, 'l': line_no}}) AS f FROM valid WHERE NOT stored GROUP BY d, k),
fate AS (SELECT v.*, f.f FROM valid v LEFT JOIN firsts f USING (d, k)),
counts AS (
  SELECT s.rank,
    (SELECT count(*) FROM typed t WHERE t.rank = s.rank AND t.reason IS NULL) AS fetched,
    (SELECT count(*) FROM typed t WHERE t.rank = s.rank AND t.reason IS NOT NULL) AS rejected,
    (SELECT count(DISTINCT (d, k)) FROM fate x WHERE x.rank = s.rank AND (x.stored OR x.f.r < x.rank)) AS duplicates,
    (SELECT count(*) FROM fate x WHERE x.rank = s.rank AND NOT x.stored AND x.f.r = x.rank) AS own,
    (SELECT count(DISTINCT (d, k)) FROM fate x WHERE x.rank = s.rank AND NOT x.stored AND x.f.r = x.rank
       AND x.f.s = x.source_file AND x.f.l = x.line_no) AS inserted
  FROM ({listed_rows}) s)
SELECT CAST(s.rank AS INTEGER) AS rank, s.sensor, CAST(c.fetched AS BIGINT) AS fetched,
       CAST(c.inserted AS BIGINT) AS inserted, CAST(c.duplicates AS BIGINT) AS duplicates,
       CAST(c.rejected AS BIGINT) AS rejected, CAST(c.own - c.inserted AS BIGINT) AS repeated, true AS success
FROM ({listed_rows}) s JOIN counts c USING (rank)
"""


INGEST_REPORT_SQL = _report_sql(["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "MODIS_NRT"])

INGEST_ALL_SENSORS_SQL = f"""
SELECT rank, sensor, 'ARG' AS country, CAST(10 AS INTEGER) AS days, fetched, inserted, duplicates, rejected,
       repeated, success, CAST(NULL AS VARCHAR) AS error FROM ({INGEST_REPORT_SQL})
"""

INGEST_ONE_SENSOR_SQL = f"""
SELECT sensor, 'ARG' AS country, CAST(10 AS INTEGER) AS days, fetched, inserted, duplicates, rejected,
       repeated, success, CAST(NULL AS VARCHAR) AS error FROM ({_report_sql(["VIIRS_SNPP_NRT"])})
"""

INGEST_TOTALS_SQL = f"""
SELECT CAST(count(*) AS INTEGER) AS sensors_run, CAST(count(*) FILTER (WHERE success) AS INTEGER) AS sensors_ok,
       CAST(sum(fetched) AS BIGINT) AS fetched, CAST(sum(inserted) AS BIGINT) AS inserted,
       CAST(sum(duplicates) AS BIGINT) AS duplicates, CAST(sum(rejected) AS BIGINT) AS rejected,
       CAST(sum(repeated) AS BIGINT) AS repeated,
       list({{'rank': rank, 'sensor': sensor, 'fetched': fetched, 'inserted': inserted, 'duplicates': duplicates,
              'rejected': rejected, 'repeated': repeated, 'success': success}} ORDER BY rank) AS results
FROM ({INGEST_REPORT_SQL})
"""


def _quarantine_sql() -> str:
    from ..operators.feed_parse import _SQL_LINES, _sql_reason
    from ..sources.feeds import _sql_resolved

    sensors = ["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "MODIS_NRT"]
    ranks = " ".join(f"WHEN '{name}' THEN {i}" for i, name in enumerate(sensors, start=1))
    listed = ", ".join(f"'{name}'" for name in sensors)
    return f"""
WITH lines AS ({_SQL_LINES}),
sel AS (
  SELECT *, CASE {_sql_resolved()} {ranks} END AS rank, {_sql_resolved()} AS resolved FROM lines
  WHERE upper(country) = 'ARG' AND landed_at >= TIMESTAMPTZ '2025-07-25 00:00:00+00'
    AND landed_at < TIMESTAMPTZ '2025-08-04 00:00:00+00' AND {_sql_resolved()} IN ({listed}))
SELECT source_file, line_no, resolved AS sensor, CAST(rank AS INTEGER) AS rank, {_sql_reason()} AS reason
FROM sel WHERE {_sql_reason()} IS NOT NULL
"""


QUARANTINED_LINES_SQL = _quarantine_sql()
