"""People's findings about detections, applied to the stored table.

A request names a detection, who looked into it, and its new status. Per detection the
latest valid request counts. Only the acquisition dates that hold a changed detection are
written again; requests that cannot be applied are reported with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import resolve_as_of
from ..plans.tables import write_partitioned
from ..session import checkpointed, scratch_path
from ..sources.tables import conform, read_table, table_path
from .updates import overwrite_partitions

STATUSES = ["active", "contained", "extinguished", "false_alarm"]


def checked_requests(requests: DataFrame, detections: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with ``reason``: why one cannot be applied, or null."""
    named = requests.select("hotspot_id").distinct()
    stored = (detections.select(F.col("id").alias("hotspot_id")).join(named, "hotspot_id", "left_semi").distinct()
              .withColumn("stored", F.lit(True)))
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("known", F.lit(True))
    reason = (F.when(F.col("stored").isNull(), "unknown_detection").when(F.col("known").isNull(), "unknown_user")
              .when(F.col("new_status").isNull() | ~F.col("new_status").isin(STATUSES), "unknown_status"))
    return (requests.join(stored, "hotspot_id", "left").join(known, "user_id", "left")
            .withColumn("reason", reason).drop("stored", "known"))


def latest_findings(valid: DataFrame) -> DataFrame:
    """Per detection the finding of its latest request, ties to the largest request id."""
    return valid.groupBy("hotspot_id").agg(F.max(F.struct("requested_at", "request_id", "new_status", "user_id")).alias("finding"))


def with_findings(detections: DataFrame, findings: DataFrame, as_of) -> DataFrame:
    """Detections with status, verifier and times set where there is a finding."""
    found = F.col("finding").isNotNull()
    changed = {"status": F.col("finding.new_status"), "verified_by": F.col("finding.user_id"),
               "verified_at": F.col("finding.requested_at"), "updated_at": F.lit(resolve_as_of(as_of)).cast("timestamp")}
    joined = detections.join(findings.withColumnRenamed("hotspot_id", "id"), "id", "left")
    return joined.select(*[F.when(found, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
                           for c in detections.columns])


def verify_detections(spark: SparkSession, tables_dir: str, as_of=None, detections_path: str | None = None,
                      rejected_path: str | None = None) -> DataFrame:
    """Apply the verification requests; one row per stored detection afterwards.

    ``detections_path`` is the stored table laid out by ``acq_date``, changed in place.
    Without it the stored detections are first laid out in a working folder.
    ``rejected_path`` gets the requests that were not applied, with their ``reason``.
    """
    if detections_path is None:
        detections_path = scratch_path(spark, "hotspots")
        write_partitioned(read_table(spark, tables_dir, "hotspots"), detections_path, "errorifexists")
    stored = conform(spark.read.schema(schemas.schema_of("hotspots")).parquet(detections_path), "hotspots")
    requests = checkpointed(checked_requests(spark.read.parquet(table_path(tables_dir, "verifications")), stored,
                                             read_table(spark, tables_dir, "users")))
    (requests.filter("reason IS NOT NULL").select("request_id", "hotspot_id", "user_id", "new_status", "reason")
     .write.mode("append").parquet(rejected_path or scratch_path(spark, "rejected-verifications")))
    findings = latest_findings(requests.filter("reason IS NULL"))
    days = stored.join(findings.select(F.col("hotspot_id").alias("id")), "id", "left_semi").select(F.col("acq_date").alias("day")).distinct()
    touched = stored.join(days, F.col("acq_date") == F.col("day"), "left_semi")
    overwrite_partitions(checkpointed(with_findings(touched, findings, as_of)), detections_path, "acq_date")
    return (spark.read.schema(schemas.schema_of("hotspots")).parquet(detections_path)
            .select("id", "status", "verified_by", "verified_at", "updated_at"))


VERIFIED_DETECTIONS_SQL = """
WITH v AS (
  SELECT * FROM verifications WHERE hotspot_id IN (SELECT id FROM hotspots) AND user_id IN (SELECT id FROM users)
    AND new_status IN ('active', 'contained', 'extinguished', 'false_alarm')
  QUALIFY row_number() OVER (PARTITION BY hotspot_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT h.id, coalesce(v.new_status, h.status) AS status,
       CASE WHEN v.request_id IS NOT NULL THEN v.user_id ELSE h.verified_by END AS verified_by,
       CASE WHEN v.request_id IS NOT NULL THEN v.requested_at ELSE h.verified_at END AS verified_at,
       CASE WHEN v.request_id IS NOT NULL THEN TIMESTAMPTZ '2025-07-30 12:00:00+00' ELSE h.updated_at END AS updated_at
FROM hotspots h LEFT JOIN v ON v.hotspot_id = h.id
"""
