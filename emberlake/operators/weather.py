"""Weather joined to detections, the daily Fire Weather Index, and graded risk zones.

* ``weather_for_detection`` is an as-of join: linked observations are equi-joined on
  the detection id and the latest one at or before the acquisition is kept with a
  grouped ``max`` over a struct (map-side combined, no window).
* ``fire_weather_index`` computes the Canadian FWI System codes (Van Wagner 1987) per
  observation point. Daily noon values are aggregated in Spark. Each day starts from the
  previous day's codes, so a partition holds whole points with its rows in the order of
  days, and all its points advance a day together. Only their latest codes are held.
* ``risk_zone_levels`` grades weekly maxima of the daily FWI into six risk levels and
  writes them as dated risk zones around each observation point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..clock import resolve_as_of
from ..session import scratch_path
from ..sources.tables import read_table
from .keys import dense_ids

# Start-up values of the moisture codes (FFMC, DMC, DC).
FFMC_START, DMC_START, DC_START = 85.0, 6.0, 15.0

# Effective day length (hours) by month, January first, for the DMC, by latitude band.
DMC_DAY_LENGTH = {
    "north": [6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0],
    "north_tropic": [7.9, 8.4, 8.9, 9.5, 9.9, 10.2, 10.1, 9.7, 9.1, 8.6, 8.1, 7.8],
    "equator": [9.0] * 12,
    "south_tropic": [10.1, 9.6, 9.1, 8.5, 8.1, 7.8, 7.9, 8.3, 8.9, 9.4, 9.9, 10.2],
    "south": [11.5, 10.5, 9.2, 7.9, 6.8, 6.2, 6.5, 7.4, 8.7, 10.0, 11.2, 11.8],
}

# Day-length adjustment by month, January first, for the DC, by latitude band.
DC_DAY_FACTOR = {
    "north": [-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6],
    "equator": [1.4] * 12,
    "south": [6.4, 5.0, 2.4, 0.4, -1.6, -1.6, -1.6, -1.6, -1.6, 0.9, 3.8, 5.8],
}

# Risk levels and the FWI value each starts at.
RISK_LEVELS = [("very_low", 0.0), ("low", 5.2), ("moderate", 11.2), ("high", 21.3),
               ("very_high", 38.0), ("extreme", 50.0)]

FWI_SCHEMA = ("lon double, lat double, day date, temperature double, humidity double, wind double, "
              "rain double, ffmc double, dmc double, dc double, isi double, bui double, fwi double")


def _dmc_day_length(month: int, lat):
    hours = {band: by_month[month - 1] for band, by_month in DMC_DAY_LENGTH.items()}
    return np.select([lat > 30, lat > 10, lat >= -10, lat >= -30],
                     [hours["north"], hours["north_tropic"], hours["equator"], hours["south_tropic"]], hours["south"])


def _dc_day_factor(month: int, lat):
    factor = {band: by_month[month - 1] for band, by_month in DC_DAY_FACTOR.items()}
    return np.select([lat > 20, lat >= -20], [factor["north"], factor["equator"]], factor["south"])


# The steps take arrays with a value per point. Both sides of a choice are computed, so
# amounts are held at the bound that the side not chosen would pass.

def ffmc_step(prev, temp, rh, wind, rain):
    mo = 147.2 * (101.0 - prev) / (59.5 + prev)
    rf = np.maximum(rain - 0.5, 1e-9)
    gain = 42.5 * rf * np.exp(-100.0 / (251.0 - mo)) * (1.0 - np.exp(-6.93 / rf))
    gain = gain + 0.0015 * np.maximum(mo - 150.0, 0.0) ** 2 * np.sqrt(rf)
    mo = np.where(rain > 0.5, np.minimum(mo + gain, 250.0), mo)
    warmth = 0.18 * (21.1 - temp) * (1.0 - np.exp(-0.115 * rh))
    ed = 0.942 * rh ** 0.679 + 11.0 * np.exp((rh - 100.0) / 10.0) + warmth
    ew = 0.618 * rh ** 0.753 + 10.0 * np.exp((rh - 100.0) / 10.0) + warmth

    def rate(share):
        k = 0.424 * (1.0 - share ** 1.7) + 0.0694 * np.sqrt(wind) * (1.0 - share ** 8)
        return 10.0 ** (-k * 0.581 * np.exp(0.0365 * temp))

    drying = ed + (mo - ed) * rate(rh / 100.0)
    wetting = ew - (ew - mo) * rate((100.0 - rh) / 100.0)
    m = np.where(mo > ed, drying, np.where(mo < ew, wetting, mo))
    return np.clip(59.5 * (250.0 - m) / (147.2 + m), 0.0, 101.0)


def dmc_step(prev, temp, rh, rain, month: int, lat):
    rk = 1.894 * (np.maximum(temp, -1.1) + 1.1) * (100.0 - rh) * _dmc_day_length(month, lat) * 1e-6
    rw = 0.92 * np.maximum(rain, 1.5) - 1.27
    wmi = 20.0 + np.exp(5.6348 - prev / 43.43)
    log = np.log(np.maximum(prev, 33.0))
    b = np.where(prev <= 33.0, 100.0 / (0.5 + 0.3 * prev), np.where(prev <= 65.0, 14.0 - 1.3 * log, 6.2 * log - 17.2))
    wmr = wmi + 1000.0 * rw / (48.77 + b * rw)
    wet = np.maximum(43.43 * (5.6348 - np.log(wmr - 20.0)), 0.0)
    return np.maximum(np.where(rain > 1.5, wet, prev) + 100.0 * rk, 0.0)


def dc_step(prev, temp, rain, month: int, lat):
    pe = np.maximum((0.36 * (np.maximum(temp, -2.8) + 2.8) + _dc_day_factor(month, lat)) / 2.0, 0.0)
    rw = 0.83 * np.maximum(rain, 2.8) - 1.27
    wet = np.maximum(prev - 400.0 * np.log(1.0 + 3.937 * rw / (800.0 * np.exp(-prev / 400.0))), 0.0)
    return np.where(rain > 2.8, wet, prev) + pe


def isi_of(ffmc, wind):
    mo = 147.2 * (101.0 - ffmc) / (59.5 + ffmc)
    return 19.115 * np.exp(-0.1386 * mo) * (1.0 + mo ** 5.31 / 4.93e7) * np.exp(0.05039 * wind)


def bui_of(dmc, dc):
    both = np.maximum(dmc + 0.4 * dc, 1e-300)  # Both codes can be zero; so is the index then.
    high = dmc - (1.0 - 0.8 * dc / both) * (0.92 + (0.0114 * dmc) ** 1.7)
    return np.maximum(np.where(dmc <= 0.4 * dc, 0.8 * dmc * dc / both, high), 0.0)


def fwi_of(isi, bui):
    spread = np.where(bui <= 80.0, 0.626 * bui ** 0.809 + 2.0, 1000.0 / (25.0 + 108.64 * np.exp(-0.023 * bui)))
    bb = 0.1 * isi * spread
    # Up to 1 the index is that value itself, and the second factor is 1.
    return np.minimum(bb, 1.0) * np.exp(2.72 * (0.434 * np.log(np.maximum(bb, 1.0))) ** 0.647)


def _next_day(codes: np.ndarray, month: int, lat, temp, rh, wind, rain) -> tuple[np.ndarray, np.ndarray]:
    """The codes (FFMC, DMC, DC) and the indices (ISI, BUI, FWI) of many points after a day.

    A point with a missing input keeps its codes and has no indices.
    """
    known = ~(np.isnan(temp) | np.isnan(rh) | np.isnan(wind))
    after, indices = codes.copy(), np.full_like(codes, np.nan)
    lat, temp, rh, wind, rain = lat[known], temp[known], rh[known].clip(0.0, 100.0), wind[known].clip(0.0), np.nan_to_num(rain[known]).clip(0.0)
    ffmc, dmc, dc = codes[known].T
    ffmc, dmc, dc = ffmc_step(ffmc, temp, rh, wind, rain), dmc_step(dmc, temp, rh, rain, month, lat), dc_step(dc, temp, rain, month, lat)
    isi, bui = isi_of(ffmc, wind), bui_of(dmc, dc)
    after[known] = np.column_stack([ffmc, dmc, dc])
    indices[known] = np.column_stack([isi, bui, fwi_of(isi, bui)])
    return after, indices


def fwi_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run the daily recurrence over the points of a partition, whose rows come in the order of days."""
    places: dict[tuple, int] = {}
    latest = np.empty((0, 3))
    for days in batches:
        # Compared by their bits, so that missing coordinates equal each other.
        bits = [days[c].to_numpy("float64").view("int64").tolist() for c in ("lon", "lat")]
        place = np.array([places.setdefault(p, len(places)) for p in zip(*bits)], dtype=int)
        latest = np.vstack([latest, np.tile([FFMC_START, DMC_START, DC_START], (len(places) - len(latest), 1))])
        inputs = days[["lat", "temperature", "humidity", "wind", "rain"]].to_numpy("float64")
        dates = days["day"].to_numpy()
        starts = [0, *(np.flatnonzero(dates[1:] != dates[:-1]) + 1), len(days)]
        values = np.empty((len(days), 6))
        for start, end in zip(starts, starts[1:]):
            if start < end:
                at = place[start:end]
                latest[at], values[start:end, 3:] = _next_day(latest[at], dates[start].month, *inputs[start:end].T)
                values[start:end, :3] = latest[at]
        yield days.assign(**dict(zip(("ffmc", "dmc", "dc", "isi", "bui", "fwi"), values.T)))


def daily_noon_weather(weather: DataFrame) -> DataFrame:
    """One row per observation point and UTC day: the reading nearest local solar noon
    (UTC hour ~ 12 - lon/15) and the day's precipitation total. Repeated readings of a
    point and time count once."""
    # Both groupings combine map-side, so repeated readings of a busy point are reduced
    # before they shuffle.
    obs = (weather.select(F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
                          "observation_time", "id", "temperature_2m", "relative_humidity_2m",
                          "wind_speed_10m", "precipitation")
           .groupBy("lon", "lat", "observation_time")
           .agg(F.min_by(F.struct("temperature_2m", "relative_humidity_2m", "wind_speed_10m",
                                  "precipitation"), F.col("id")).alias("o")))
    noon = F.pmod(F.lit(12.0) - F.col("lon") / 15.0, F.lit(24.0))
    hour = F.hour("observation_time") + F.minute("observation_time") / 60.0
    distance = F.least(F.abs(hour - noon), F.lit(24.0) - F.abs(hour - noon))
    return (obs.withColumn("day", F.to_date("observation_time"))
            .groupBy("lon", "lat", "day")
            .agg(F.min_by(F.col("o"), distance).alias("noon"),
                 F.sum("o.precipitation").alias("rain"))
            .select("lon", "lat", "day", F.col("noon.temperature_2m").alias("temperature"),
                    F.col("noon.relative_humidity_2m").alias("humidity"),
                    F.col("noon.wind_speed_10m").alias("wind"),
                    F.coalesce(F.col("rain"), F.lit(0.0)).alias("rain")))


def fwi_daily(weather: DataFrame) -> DataFrame:
    """Daily FWI System values per observation point."""
    days = daily_noon_weather(weather).repartition("lon", "lat").sortWithinPartitions("day")
    return days.mapInPandas(fwi_series, FWI_SCHEMA)


def risk_level(fwi_col) -> "F.Column":
    level = F.lit(None).cast("string")
    for name, start in RISK_LEVELS:
        level = F.when(fwi_col >= F.lit(start), F.lit(name)).otherwise(level)
    return F.when(fwi_col.isNotNull() & ~F.isnan(fwi_col), level)


def square(lon_col, lat_col, half: float):
    """A closed square ring around a point, as a one-ring polygon."""
    corners = [(-half, -half), (half, -half), (half, half), (-half, half), (-half, -half)]
    ring = F.array(*[F.struct((lon_col + F.lit(dx)).alias("lon"), (lat_col + F.lit(dy)).alias("lat"))
                     for dx, dy in corners])
    return F.array(ring)


# ---------------------------------------------------------------- jobs over tables

def weather_for_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detection with its latest linked observation at or before acquisition."""
    # Repeated detection rows give identical pairs, which the grouped max absorbs, so the
    # detections are not de-duplicated (a full shuffle) first.
    hs = (read_table(spark, tables_dir, "hotspots").filter(F.col("acquired_at").isNotNull())
          .select(F.col("id").alias("hotspot_id"), "acquired_at"))
    wx = read_table(spark, tables_dir, "weather_data").filter(F.col("hotspot_id").isNotNull())
    pairs = wx.join(hs, "hotspot_id").filter(F.col("observation_time") <= F.col("acquired_at"))
    best = pairs.groupBy("hotspot_id").agg(F.max(F.struct(
        F.col("observation_time"), (-F.col("id")).alias("neg_id"), F.col("id").alias("weather_id"),
        "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation")).alias("w"))
    return best.select("hotspot_id", "w.weather_id", "w.observation_time", "w.temperature_2m",
                       "w.relative_humidity_2m", "w.wind_speed_10m", "w.precipitation")


def fire_weather_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily FFMC, DMC, DC, ISI, BUI and FWI per observation point.

    With ``out_path`` the values are stored there by day, for ``stored_fire_weather``.
    """
    daily = fwi_daily(read_table(spark, tables_dir, "weather_data"))
    if out_path is None:
        return daily
    daily.repartitionByRange("day", "lon", "lat").write.mode("errorifexists").partitionBy("day").parquet(out_path)
    return stored_fire_weather(spark, out_path)


def stored_fire_weather(spark: SparkSession, path: str) -> DataFrame:
    """The values that ``fire_weather_index`` stored; a filter on ``day`` reads only those days."""
    return spark.read.schema(FWI_SCHEMA).parquet(path).select(*T.StructType.fromDDL(FWI_SCHEMA).names)


def risk_zone_levels(spark: SparkSession, tables_dir: str, as_of=None, half_cell_deg: float = 0.5,
                     out_path: str | None = None) -> DataFrame:
    """Weekly risk zones around each observation point graded from the daily FWI.

    Weeks start on Monday 00:00 UTC; a zone's ``fwi_value`` is the week's highest daily
    FWI and its level the band that value falls in. Ids continue above the stored zones.
    The zones are written to ``out_path`` and read back.
    """
    clock = resolve_as_of(as_of)
    daily = fire_weather_index(spark, tables_dir).filter(F.col("fwi").isNotNull())
    weekly = (daily.withColumn("week", F.date_trunc("week", F.col("day").cast("timestamp")))
              .groupBy("lon", "lat", "week").agg(F.max("fwi").alias("fwi_value")))
    stored = read_table(spark, tables_dir, "risk_zones")
    base = int(stored.agg(F.max("id")).first()[0] or 0)
    numbered = dense_ids(weekly, ["week", "lon", "lat"], base)
    zones = numbered.select(
        "id", square(F.col("lon"), F.col("lat"), half_cell_deg).alias("geometry"),
        risk_level(F.col("fwi_value")).alias("risk_level"), "fwi_value",
        F.col("week").alias("valid_from"), (F.col("week") + F.expr("INTERVAL 7 DAYS")).alias("valid_to"),
        F.lit(clock).cast("timestamp").alias("calculation_date"),
        F.lit("fwi-weekly-max").alias("model_version"), F.lit(clock).cast("timestamp").alias("created_at"))
    out_path = out_path or scratch_path(spark, "risk-zones")
    zones.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(zones.schema).parquet(out_path).select(*schemas.column_names("risk_zones"))


# ---------------------------------------------------------------- reference SQL

LATEST_LINKED_WEATHER_SQL = """
WITH h AS (SELECT DISTINCT id, acquired_at FROM hotspots WHERE acquired_at IS NOT NULL),
p AS (SELECT w.hotspot_id, w.id AS weather_id, w.observation_time, w.temperature_2m,
             w.relative_humidity_2m, w.wind_speed_10m, w.precipitation
      FROM weather_data w JOIN h ON w.hotspot_id = h.id WHERE w.observation_time <= h.acquired_at)
SELECT hotspot_id, weather_id, observation_time, temperature_2m, relative_humidity_2m,
       wind_speed_10m, precipitation FROM p
QUALIFY row_number() OVER (PARTITION BY hotspot_id ORDER BY observation_time DESC, weather_id) = 1
"""
