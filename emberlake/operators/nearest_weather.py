"""The weather nearest to detections that have no observation of their own.

A nearest-neighbour join in space and time. Observations are filed under the grid cells
that lie within a search radius of them and under the time slots they may serve, so a
detection meets only observations nearby. Detections that find none search again within a
larger radius. There are few of them, so from then on they are filed under the cells around
them, and each observation under its own only. As every observation within the radius is met,
the nearest one found is the nearest of all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import great_circle_km, radius_degrees, usable_point
from ..session import checkpointed
from ..sources.tables import read_table
from .spatial import crew_cells, fire_cells
from .weather import weather_for_detection

# Search radii in turn; the last one reaches every point of the globe.
RADII_KM = [100.0, 300.0, 1000.0, 3000.0, 10000.0, 20100.0]

MEASURED = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]


def nearest_observations(detections: DataFrame, observations: DataFrame, max_hours: float) -> DataFrame:
    """Each of ``detections`` (``hotspot_id, lon, lat, acquired_at``) with ``nearest``: the
    nearest of ``observations`` at most ``max_hours`` before or after it.

    Ties go to the nearest in time, then to the earlier, then to the smallest id. Detections
    without an observation in that time are absent.
    """
    reach = round(max_hours * 3_600_000_000)
    slot = max(2 * reach, 1_000_000)
    at = F.unix_micros("observation_time")
    served = F.explode(F.sequence(F.floor((at - reach) / slot), F.floor((at + reach) / slot)))
    observations = observations.filter(usable_point("lon", "lat")).withColumn("slot", served)
    # These rows are copied to many cells, so times are kept once and compared in place.
    searching = detections.select("hotspot_id", "lon", "lat", "acquired_at", F.floor(F.unix_micros("acquired_at") / slot).alias("slot"))
    apart = F.abs(F.unix_micros("acquired_at") - at)
    in_time = apart <= reach
    times = observations.select(F.col("slot").alias("observed_slot"), "observation_time").distinct()
    searching = checkpointed(searching.join(times, (F.col("slot") == F.col("observed_slot")) & in_time, "left_semi"))
    found = []
    for radius in RADII_KM:
        cell = radius_degrees(radius)
        if radius == RADII_KM[0]:
            sides = fire_cells(searching, cell), crew_cells(observations, radius, cell)
        else:
            sides = crew_cells(searching, radius, cell), fire_cells(observations, cell)
        near = sides[1].withColumnsRenamed({"lon": "station_lon", "lat": "station_lat"})
        pairs = sides[0].join(near, ["slot", "cell"]).filter(in_time).withColumn(
            "distance_km", great_circle_km("lon", "lat", "station_lon", "station_lat"))
        best = pairs.filter(F.col("distance_km") <= radius).groupBy("hotspot_id").agg(F.min(F.struct(
            "distance_km", apart.alias("apart"), "observation_time", "weather_id", *MEASURED)).alias("nearest"))
        searched = checkpointed(searching.join(best, "hotspot_id", "left"))
        found.append(searched.filter("nearest IS NOT NULL").select("hotspot_id", "nearest"))
        searching = searched.filter("nearest IS NULL").drop("nearest")
        if searching.isEmpty():
            break
    return reduce(DataFrame.union, found)


def nearest_weather(spark: SparkSession, tables_dir: str, max_hours: float = 3) -> DataFrame:
    """The nearest observation in space for each detection that has no linked one.

    Observations count if they were taken at most ``max_hours`` before or after the
    detection. Detections off the globe or without a time are left out.
    """
    if not max_hours >= 0:
        raise ValueError("max_hours must be 0 or more")
    detections = (read_table(spark, tables_dir, "hotspots")
                  .filter(F.col("acquired_at").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
                  .select(F.col("id").alias("hotspot_id"), F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"), "acquired_at")
                  .dropDuplicates(["hotspot_id"]))
    unlinked = detections.join(weather_for_detection(spark, tables_dir), "hotspot_id", "left_anti")
    observations = read_table(spark, tables_dir, "weather_data").select(
        F.col("id").alias("weather_id"), F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"), "observation_time", *MEASURED)
    return nearest_observations(unlinked, observations, max_hours).select(
        "hotspot_id", "nearest.weather_id", "nearest.distance_km", "nearest.observation_time", *[f"nearest.{c}" for c in MEASURED])
