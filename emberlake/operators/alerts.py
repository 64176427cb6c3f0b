"""Queries over the alert log: filters, lookups, pages and statistics.

The look-back is a rolling window of ``days`` x 24 hours ending at the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import check_days, resolve_as_of
from ..sources.tables import read_table
from .detections import count_rows, dimension_counts, public, slice_ordered

MAX_LIMIT = 1000


def _given(value) -> bool:
    return value is not None and value != ""


def window_start(days: int, as_of) -> dt.datetime:
    return resolve_as_of(as_of) - dt.timedelta(hours=24 * check_days(days))


def recent_alerts(df: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Alerts created at or after the clock minus ``days`` x 24 hours; NULL never passes."""
    return df.filter(F.col("created_at") >= F.lit(window_start(days, as_of)))


def filter_alerts(df: DataFrame, days: int = 7, as_of=None, alert_type=None, severity=None,
                  status=None, user_id=None) -> DataFrame:
    """The look-back window plus optional exact conditions; ``user_id`` 0 is applied."""
    df = recent_alerts(df, days, as_of)
    for name, value in (("alert_type", alert_type), ("severity", severity), ("status", status)):
        if _given(value):
            df = df.filter(F.col(name) == F.lit(value))
    if user_id is not None:
        df = df.filter(F.col("user_id") == F.lit(int(user_id)))
    return df


def newest_alerts_first():
    return [F.col("created_at").desc_nulls_first(), F.col("id").asc()]


def check_slice(skip: int, limit: int) -> None:
    if skip < 0:
        raise ValueError("skip must be >= 0")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be in 1..{MAX_LIMIT}")


def _alerts(spark, tables_dir, as_of=None) -> DataFrame:
    return read_table(spark, tables_dir, "alerts", as_of)


def alerts_filter(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None, alert_type=None,
                  severity=None, status=None, user_id=None) -> DataFrame:
    """Alerts of the last ``days`` x 24 hours matching the given conditions."""
    df = filter_alerts(_alerts(spark, tables_dir, as_of), days, as_of, alert_type, severity,
                       status, user_id)
    return df.select("id", "created_at")


def alert_by_id(spark: SparkSession, tables_dir: str, alert_id: int = 1) -> DataFrame:
    """One alert's public columns, or no rows."""
    return public(_alerts(spark, tables_dir).filter(F.col("id") == F.lit(alert_id)), "alerts")


def alerts_page(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None, alert_type=None,
                severity=None, status=None, user_id=None, skip: int = 0, limit: int = 100) -> DataFrame:
    """A newest-first slice of the filtered alerts with public columns."""
    check_slice(skip, limit)
    df = filter_alerts(_alerts(spark, tables_dir, as_of), days, as_of, alert_type, severity,
                       status, user_id)
    rows = slice_ordered(public(df, "alerts"), newest_alerts_first(), skip, limit)
    return rows.select("position", *schemas.public_column_names("alerts"))


def alerts_total(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    return count_rows(recent_alerts(_alerts(spark, tables_dir, as_of), days, as_of))


def alerts_by_severity(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    rows = recent_alerts(_alerts(spark, tables_dir, as_of), days, as_of)
    return rows.groupBy("severity").agg(F.count(F.lit(1)).cast("long").alias("n"))


def alerts_by_status(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    rows = recent_alerts(_alerts(spark, tables_dir, as_of), days, as_of)
    return rows.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("n"))


def alerts_summary(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    """Long-form statistics: total, per severity and per status (NULL status as 'null')."""
    rows = recent_alerts(_alerts(spark, tables_dir, as_of), days, as_of)
    return dimension_counts(rows, [("severity", F.col("severity")),
                                   ("status", F.coalesce(F.col("status"), F.lit("null")))], days)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default parameters (7 days before 2025-07-30T12:00:00Z).

_ALERT_PUBLIC = ", ".join(schemas.public_column_names("alerts"))
_ALERT_WINDOW = "created_at >= TIMESTAMPTZ '2025-07-23 12:00:00+00'"

ALERTS_LAST_7_DAYS_SQL = f"SELECT id, created_at FROM alerts WHERE {_ALERT_WINDOW}"

ALERT_1_SQL = f"SELECT {_ALERT_PUBLIC} FROM alerts WHERE id = 1"

ALERTS_FIRST_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS BIGINT) AS position,
         {_ALERT_PUBLIC}
  FROM alerts WHERE {_ALERT_WINDOW}) WHERE position <= 100
"""

ALERTS_TOTAL_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n FROM alerts WHERE {_ALERT_WINDOW}"

ALERTS_PER_SEVERITY_SQL = f"""
SELECT severity, CAST(count(*) AS BIGINT) AS n FROM alerts WHERE {_ALERT_WINDOW} GROUP BY severity
"""

ALERTS_PER_STATUS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS n FROM alerts WHERE {_ALERT_WINDOW} GROUP BY status
"""

ALERTS_SUMMARY_SQL = f"""
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n,
       CAST(7 AS INTEGER) AS period_days FROM alerts WHERE {_ALERT_WINDOW}
UNION ALL
SELECT 'severity', severity, CAST(count(*) AS BIGINT), CAST(7 AS INTEGER)
FROM alerts WHERE {_ALERT_WINDOW} GROUP BY severity
UNION ALL
SELECT 'status', coalesce(status, 'null'), CAST(count(*) AS BIGINT), CAST(7 AS INTEGER)
FROM alerts WHERE {_ALERT_WINDOW} GROUP BY coalesce(status, 'null')
"""
