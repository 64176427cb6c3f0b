"""Follow-up alerts: users who were warned of a fire learn whether it goes on or is contained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..clock import resolve_as_of
from ..session import checkpointed, scratch_path
from ..sources.tables import read_table
from ..sources.versions import VersionedTable
from .events import fire_figures, stored_fires
from .keys import dense_ids

FIRE_ALERTS = ["new_fire", "fire_update", "fire_contained"]


def due_alerts(fires: DataFrame, members: DataFrame, alerts: DataFrame, users: DataFrame, now) -> DataFrame:
    """``user_id, fire_id, hotspot_id, alert_type`` of the follow-ups that are due.

    ``fires`` has ``label, fire_id, status`` and ``members`` their detections (``label,
    hotspot_id, acquired_at``). Per user and fire, the latest alert so far decides.
    """
    seen = F.when(F.col("acquired_at") <= now, F.struct("acquired_at", "hotspot_id"))
    state = fires.join(members.groupBy("label").agg(F.max(seen).alias("seen"), F.min("hotspot_id").alias("any_id")), "label")
    told = (alerts.filter(F.col("alert_type").isin(FIRE_ALERTS) & (F.col("created_at") <= now))
            .join(users.filter("is_active").select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(members.select("hotspot_id", "label"), "hotspot_id")
            .groupBy("user_id", "label").agg(F.max(F.struct("created_at", "id", "alert_type")).alias("last")))
    contained = F.col("status") == "contained"
    due = (F.when(contained & (F.col("last.alert_type") != "fire_contained"), "fire_contained")
           .when(~contained & (F.col("seen.acquired_at") > F.col("last.created_at")), "fire_update"))
    return (told.join(state, "label").withColumn("alert_type", due).filter("alert_type IS NOT NULL")
            .select("user_id", "fire_id", F.coalesce("seen.hotspot_id", "any_id").alias("hotspot_id"), "alert_type"))


def fire_followup_alerts(spark: SparkSession, tables_dir: str, as_of=None, alerts_root: str | None = None) -> DataFrame:
    """Tell active users when a fire they were warned of goes on burning or is contained.

    The alerts are added to the stored ones under ``alerts_root`` (see
    ``sources.versions``). Running again for the same instant replaces them.
    """
    clock = resolve_as_of(as_of, spark)
    now = F.lit(clock).cast("timestamp")
    table = VersionedTable.beside(tables_dir, "alerts", alerts_root or scratch_path(spark, "alerts-added"))
    label = f"follow-up-{clock.isoformat()}"
    members = stored_fires(spark, tables_dir, as_of=clock)
    due = due_alerts(fire_figures(members, clock).select("label", "fire_id", "status"), members,
                     table.read(spark, without=label), read_table(spark, tables_dir, "users"), now)
    goes_on = F.col("alert_type") == "fire_update"
    found = due.select(
        "*", F.when(goes_on, "high").otherwise("low").alias("severity"),
        F.when(goes_on, "A fire you were warned of is still burning").otherwise("A fire you were warned of is contained").alias("title"),
        F.lit("pending").alias("status"), now.alias("created_at"), now.alias("updated_at"))
    raised = checkpointed(dense_ids(found, ["user_id", "fire_id"], table.largest_id(spark, without=label)))
    table.commit(raised, label)
    return raised.select("id", "user_id", "fire_id", "hotspot_id", "alert_type", "status", "created_at")
