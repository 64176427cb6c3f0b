"""Places that stay hot for weeks, such as industry and volcanoes, told from fires.

A place is a small square. Its active days are kept as bits, one word per 63 days, which
combine before the shuffle: a chimney seen a million times sends a few rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import as_of_date, to_date
from ..functions.geo import usable_point
from ..sources.tables import read_table

CELLS_PER_DEGREE = 64
DEFAULT_DAYS = 60
_WORD_DAYS = 63


def place(column: str):
    """The square's row or column; unusable positions share one."""
    return F.when(usable_point("longitude", "latitude"), F.floor(F.col(column) * CELLS_PER_DEGREE)).otherwise(F.lit(-(1 << 40)))


def active_days(detections: DataFrame, start: dt.date) -> DataFrame:
    """``px, py, heat_days``: the number of days on which each place was hot."""
    day = F.date_diff("acq_date", F.lit(start))
    words = detections.groupBy("px", "py", F.floor(day / _WORD_DAYS).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(date_diff(acq_date, DATE'{start}'), {_WORD_DAYS}) AS INT))")).alias("days"))
    return words.groupBy("px", "py").agg(F.sum(F.bit_count("days")).cast("long").alias("heat_days"))


def static_heat_sources(spark: SparkSession, tables_dir: str, start_date=None, end_date=None, min_days: int = 10,
                        as_of=None) -> DataFrame:
    """Each detection of the date range with how many days its place was hot: ``id,
    heat_days, static_source``.

    The range includes both dates and defaults to the 60 days up to the clock's date.
    """
    end = to_date(end_date) or as_of_date(as_of, spark)
    start = to_date(start_date) or end - dt.timedelta(days=DEFAULT_DAYS - 1)
    chosen = (read_table(spark, tables_dir, "hotspots").filter(F.col("acq_date").between(F.lit(start), F.lit(end)))
              .select("id", "acq_date", place("longitude").alias("px"), place("latitude").alias("py")))
    days = active_days(chosen, start)
    return chosen.dropDuplicates(["id"]).join(days, ["px", "py"]).select(
        "id", "heat_days", (F.col("heat_days") >= min_days).alias("static_source"))


HEAT_DAYS_SQL = """
WITH d AS (SELECT id, acq_date, floor(longitude * 64) AS px, floor(latitude * 64) AS py FROM hotspots
           WHERE acq_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-30'),
     c AS (SELECT px, py, count(DISTINCT acq_date) AS heat_days FROM d GROUP BY px, py)
SELECT DISTINCT id, heat_days, heat_days >= 10 AS static_source FROM d JOIN c USING (px, py)
"""
