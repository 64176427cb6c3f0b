"""Stored detections corrected from their landed feed lines after a change of the parsing rules.

Ids, keys and people's verifications stay. Only the dates that hold a corrected detection are
written again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import resolve_as_of
from ..operators.feed_parse import NORMALIZED_COLUMNS, kept, normalize, parse_both
from ..operators.keys import KEY, dated, first_per_key, on_dates, ranked
from ..operators.updates import overwrite_partitions
from ..session import checkpointed, scratch_path
from ..sources.tables import conform, read_table
from .tables import write_partitioned

# What a feed line does not decide.
KEPT = [*KEY, "status", "created_at", "updated_at"]
CORRECTED = [c for c in NORMALIZED_COLUMNS if c not in KEPT]


def corrected(stored: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Stored rows with the values of their line in ``lines`` (one per key), and ``changed``.

    ``updated_at`` becomes ``as_of`` where a value changed. Two NULLs are equal, and so are two NaNs.
    """
    found = lines.select(*KEY, F.struct(*CORRECTED).alias("line"))
    joined = stored.join(found, KEY, "left")
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"line.{c}")) for c in CORRECTED])
    joined = joined.withColumn("changed", F.col("line").isNotNull() & differs)
    values = {c: F.when(F.col("changed"), F.col(f"line.{c}")).otherwise(F.col(c)) for c in CORRECTED}
    values["updated_at"] = F.when(F.col("changed"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in stored.columns], "changed")


def hotspots_reprocess(spark: SparkSession, tables_dir: str, as_of=None, detections_path: str | None = None) -> DataFrame:
    """Read short acquisition times with zeros in front ('342' is 03:42) in all stored detections.

    ``detections_path`` is the stored table laid out by ``acq_date``, changed in place.
    Without it the stored detections are first laid out in a working folder. Returns one row
    per stored row, as it is afterwards; a second run changes nothing.
    """
    clock = resolve_as_of(as_of, spark)
    if detections_path is None:
        detections_path = scratch_path(spark, "hotspots")
        write_partitioned(read_table(spark, tables_dir, "hotspots"), detections_path, "errorifexists")
    schema = schemas.schema_of("hotspots")
    stored = conform(spark.read.schema(schema).parquet(detections_path), "hotspots")
    lines = first_per_key(ranked(dated(normalize(kept(parse_both(spark, tables_dir)), clock, pad_short_times=True))), CORRECTED)
    lines = checkpointed(lines.select(*KEY, *CORRECTED))
    rows = checkpointed(corrected(on_dates(stored, lines), lines, clock))
    days = rows.filter("changed").select(F.col("acq_date").alias("day")).distinct()
    overwrite_partitions(rows.join(days, F.col("acq_date") == F.col("day"), "left_semi").drop("changed"), detections_path, "acq_date")
    return spark.read.schema(schema).parquet(detections_path).select("id", "acq_time", "acquired_at", "updated_at")
