"""How likely each area is to burn on each coming day, learned from past days.

Areas are one-degree squares, so their number is bounded whatever the store holds. For an
origin day, an area is described by how often it burned in the week, the four weeks and
the whole time before, and by how the weather of the last week around it differed from
the usual. A logistic regression learns from earlier origins, a week apart, how many of
the days after them burned; the cutoff is the last origin. Nothing dated after an origin
enters its description, so rows after the cutoff change no probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import to_date
from ..functions.geo import usable_point
from ..session import checkpointed, literal_rows, scratch_path
from ..sources.tables import read_table

DEFAULT_START = "2025-06-01"
DEFAULT_CUTOFF = "2025-07-17"

# Days before an origin over which an area's burning is counted.
SPANS = (7, 28)
# The least history, in days, that an origin to learn from has.
LEAST_HISTORY = 14
MAX_ORIGINS = 12

WEATHER = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
WEATHER_DEGREES = 5


def burned_days(detections: DataFrame, start: dt.date) -> DataFrame:
    """``lon, lat, day``: once for each area and date with a detection."""
    return (detections.filter(usable_point("longitude", "latitude") & (F.col("acq_date") >= F.lit(start)))
            .select(F.floor("longitude").cast("int").alias("lon"), F.floor("latitude").cast("int").alias("lat"),
                    F.col("acq_date").alias("day")).distinct())


def learning_origins(start: dt.date, cutoff: dt.date, horizon: int) -> tuple[list[dt.date], int]:
    """Days a week apart to learn from, and how many days after each lie before the cutoff.

    These are ``horizon``, or half of a history too short for that.
    """
    half = (cutoff - start).days // 2
    ahead = min(horizon, half)
    days = (cutoff - dt.timedelta(days=ahead + 7 * i) for i in range(MAX_ORIGINS))
    return [d for d in days if ahead and (d - start).days >= min(LEAST_HISTORY, half)], ahead


def weather_before(weather: DataFrame, origins: DataFrame) -> DataFrame:
    """Per origin and wide square, the last week's mean weather less that of all squares."""
    near = weather.filter(usable_point("location.lon", "location.lat")).join(F.broadcast(origins), (
        F.col("observation_time") < F.col("origin").cast("timestamp")) & (
        F.col("observation_time") >= F.date_sub("origin", 7).cast("timestamp")))
    square = [F.floor(F.col(f"location.{c}") / WEATHER_DEGREES).alias(f"wide_{c}") for c in ("lon", "lat")]
    means = near.groupBy("origin", *square).agg(*[F.avg(c).alias(c) for c in WEATHER])
    usual = means.groupBy("origin").agg(*[F.avg(c).alias(f"usual_{c}") for c in WEATHER])
    return means.join(F.broadcast(usual), "origin").select(
        "origin", "wide_lon", "wide_lat", *[(F.col(c) - F.col(f"usual_{c}")).alias(c) for c in WEATHER])


def described(burned: DataFrame, weather: DataFrame, start: dt.date, origins: list[dt.date], horizon: int) -> DataFrame:
    """A row per area and origin with its features, and ``burning``, its burned days after it."""
    listed = literal_rows(burned.sparkSession, [(d,) for d in origins], "origin date")
    age = F.date_diff("origin", "day")
    counts = burned.join(F.broadcast(listed), F.date_diff("day", "origin") < horizon).groupBy("lon", "lat", "origin").agg(
        F.count(F.when(age > 0, 1)).alias("ever"), *[F.count(F.when(age.between(1, n), 1)).alias(f"last_{n}") for n in SPANS],
        F.count(F.when(age <= 0, 1)).alias("burning")).filter("ever > 0")

    def odds(hits: str, days):
        """How often days burned, as a logarithm of odds; half a day more of each keeps it finite."""
        return F.log((F.col(hits) + 0.5) / (days - F.col(hits) + 0.5))

    history = F.date_diff("origin", F.lit(start))
    rows = counts.select("lon", "lat", "origin", "burning", odds("ever", history).alias("ever"),
                         *[odds(f"last_{n}", F.least(history, F.lit(n))).alias(f"last_{n}") for n in SPANS],
                         *[F.floor(F.col(c) / WEATHER_DEGREES).alias(f"wide_{c}") for c in ("lon", "lat")])
    joined = rows.join(weather_before(weather, listed), ["origin", "wide_lon", "wide_lat"], "left").fillna(0.0, WEATHER)
    return VectorAssembler(inputCols=["ever", *[f"last_{n}" for n in SPANS], *WEATHER], outputCol="features").transform(joined)


def forecast_error(forecast: DataFrame, burned: DataFrame, start: dt.date, cutoff: dt.date) -> DataFrame:
    """One row: the mean squared error of the forecast, and that of giving every area and day
    the share of area-days that burned before the cutoff."""
    past = burned.filter(F.col("day") < F.lit(cutoff))
    days = past.count()
    areas = past.select("lon", "lat").distinct().count()
    share = days / (areas * (cutoff - start).days) if areas else 0.0
    happened = F.col("burned").cast("double")
    return forecast.agg(F.avg(F.pow(F.col("probability") - happened, 2)).alias("error"),
                        F.avg(F.pow(F.lit(share) - happened, 2)).alias("constant_error"))


def fire_risk_forecast(spark: SparkSession, tables_dir: str, start_date=DEFAULT_START, cutoff=DEFAULT_CUTOFF, horizon: int = 14,
                       report_path: str | None = None) -> DataFrame:
    """The chance of a detection per area and day from ``cutoff`` on, and whether one is stored.

    Areas are those with a detection from ``start_date`` to the day before the cutoff. The
    forecast's error and the constant forecast's are written to ``report_path``. Without
    earlier days to learn from, an area's chance is the share of its days that burned.
    """
    start, cutoff = to_date(start_date), to_date(cutoff)
    if not start < cutoff or horizon < 1:
        raise ValueError("start_date must be before cutoff, and horizon at least 1")
    burned = checkpointed(burned_days(read_table(spark, tables_dir, "hotspots"), start))
    weather = read_table(spark, tables_dir, "weather_data").select("location", "observation_time", *WEATHER)
    now = described(burned.filter(F.col("day") < F.lit(cutoff)), weather, start, [cutoff], horizon)
    origins, ahead = learning_origins(start, cutoff, horizon)
    chance = 1 / (1 + F.exp(-F.col("ever")))
    if origins:
        past = described(burned.filter(F.col("day") < F.lit(cutoff)), weather, start, origins, ahead)
        # Each area and origin counts once as burning and once as not, by its numbers of days.
        examples = checkpointed(past.select("features", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("burning").cast("double").alias("days")),
            F.struct(F.lit(0.0).alias("label"), (F.lit(ahead) - F.col("burning")).cast("double").alias("days")))).alias("e"))
            .select("features", "e.label", "e.days").filter("days > 0"))
        if examples.select("label").distinct().count() == 2:
            model = LogisticRegression(weightCol="days", regParam=0.001).fit(examples)
            now = model.transform(now.drop("burning"))
            chance = vector_to_array("probability")[1]
    days = now.select("lon", "lat", chance.alias("probability"), F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=horizon - 1)))).alias("day"))
    seen = burned.withColumn("burned", F.lit(True))
    forecast = checkpointed(days.join(seen, ["lon", "lat", "day"], "left").select(
        "lon", "lat", "day", "probability", F.coalesce("burned", F.lit(False)).alias("burned")))
    forecast_error(forecast, burned, start, cutoff).write.parquet(report_path or scratch_path(spark, "forecast-error"))
    return forecast
