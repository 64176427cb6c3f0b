"""Monitoring statistics: approximate distinct keys, FRP percentiles, dashboard figures.

Approximate aggregates keep a fixed-size sketch per group (HyperLogLog++ for distinct
counts, a quantile summary for percentiles) that merges map-side, so their cost does not
depend on how many rows a group holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import resolve_as_of
from ..functions.fields import resolve_sensor
from ..sources.feeds import RESOLVED_SENSORS_SQL
from ..sources.tables import read_table
from .feed_parse import NORMALIZED_ROWS_SQL, normalized_both
from .spatial import points_in_polygons
from .weather import fwi_daily, stored_fire_weather

# Relative standard deviation of the distinct-count sketch (estimates stay well within 5%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def distinct_detections_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct detection keys per acquisition date in the landed feeds."""
    rows = normalized_both(spark, tables_dir).filter(F.col("acq_date").isNotNull())
    return rows.groupBy("acq_date").agg(
        F.approx_count_distinct("external_id", DISTINCT_RSD).cast("long").alias("approx_keys"))


def frp_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of FRP per satellite text."""
    hs = read_table(spark, tables_dir, "hotspots")
    rows = hs.filter(F.col("frp").isNotNull() & ~F.isnan("frp"))
    agg = rows.groupBy("satellite").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("frp", QUANTILES, PERCENTILE_ACCURACY).alias("q"))
    return agg.select("satellite", "n", *[F.col("q")[i].alias(f"p{int(q * 100)}")
                                          for i, q in enumerate(QUANTILES)])


# A feed line is late when it lands this many days or more after its acquisition.
LATE_AFTER_DAYS = 3


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed delivery delay per sensor and landing date, for feed monitoring.

    Over kept, dated lines of both feeds: lines, late lines (landed ``LATE_AFTER_DAYS``
    or more days after acquisition) and the approximate median and 95th percentile of
    hours from acquisition to landing.
    """
    rows = normalized_both(spark, tables_dir).filter(F.col("acquired_at").isNotNull())
    hours = (F.unix_timestamp("landed_at") - F.unix_timestamp("acquired_at")) / 3600.0
    late = hours >= LATE_AFTER_DAYS * 24
    return (rows.select(resolve_sensor(F.col("sensor")).alias("sensor"),
                        F.to_date("landed_at").alias("landed_date"), hours.alias("hours"), late.alias("late"))
            .groupBy("sensor", "landed_date")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count(F.when(F.col("late"), 1)).cast("long").alias("late_lines"),
                 F.percentile_approx("hours", [0.5, 0.95], PERCENTILE_ACCURACY).alias("q"))
            .select("sensor", "landed_date", "lines", "late_lines",
                    F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p95_hours")))


def dashboard_figures(spark: SparkSession, tables_dir: str, as_of=None, fire_weather_path: str | None = None) -> DataFrame:
    """Headline figures for the clock's day.

    ``active_fires``: stored detections with status 'active' acquired in the 24 hours up
    to the clock; ``alerts_today``: alerts created on the clock's UTC date;
    ``mean_fwi``: mean daily FWI over observation points on that date;
    ``provinces_affected``: provinces that hold one of those active detections.

    With ``fire_weather_path``, values stored by ``fire_weather_index`` are read for that day
    alone; else the index is computed from all readings.
    """
    clock = resolve_as_of(as_of)
    day = clock.date()
    start = clock - dt.timedelta(hours=24)
    hs = read_table(spark, tables_dir, "hotspots").filter(
        (F.col("status") == "active") & (F.col("acquired_at") > F.lit(start)) & (F.col("acquired_at") <= F.lit(clock)))
    fires = hs.agg(F.count_distinct("id").cast("long").alias("active_fires"))
    provinces = read_table(spark, tables_dir, "provinces").select(F.col("id").alias("province_id"), "geometry")
    affected = points_in_polygons(hs.select(F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat")), provinces,
                                  "geometry").agg(F.count_distinct("province_id").cast("long").alias("provinces_affected"))
    alerts = read_table(spark, tables_dir, "alerts").filter(F.to_date("created_at") == F.lit(day)).agg(
        F.count(F.lit(1)).cast("long").alias("alerts_today"))
    daily = stored_fire_weather(spark, fire_weather_path) if fire_weather_path else fwi_daily(read_table(spark, tables_dir, "weather_data"))
    fwi = daily.filter(F.col("day") == F.lit(day)).agg(
        F.avg("fwi").alias("mean_fwi"))
    one = F.lit(1)
    return (fires.withColumn("_k", one).join(alerts.withColumn("_k", one), "_k")
            .join(fwi.withColumn("_k", one), "_k").join(affected.withColumn("_k", one), "_k")
            .select(F.lit(day).alias("as_of_date"), "active_fires", "alerts_today", "mean_fwi",
                    "provinces_affected"))


# ---------------------------------------------------------------- reference SQL

FEED_LATENCY_SQL = f"""
WITH landed AS (
  SELECT source_file, line_no, sensor, landed_at FROM viirs_feed
  UNION SELECT source_file, line_no, sensor, landed_at FROM modis_feed),
delays AS (
  SELECT resolved AS sensor, CAST(landed_at AS DATE) AS landed_date,
         (floor(epoch(landed_at)) - floor(epoch(acquired_at))) / 3600.0 AS hours
  FROM ({NORMALIZED_ROWS_SQL}) JOIN landed USING (source_file, line_no) JOIN ({RESOLVED_SENSORS_SQL}) USING (sensor)
  WHERE acquired_at IS NOT NULL)
SELECT sensor, landed_date, count(*) AS lines, count(*) FILTER (hours >= {LATE_AFTER_DAYS * 24}) AS late_lines,
       quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.95) AS p95_hours
FROM delays GROUP BY ALL
"""
