"""Keyed updates of alerts and users, and alert delivery routing.

Parquet files are immutable, so an update is a keyed join that produces the new rows,
staged with a checkpoint (cutting the read of the old files), then written back:

* alerts are laid out by creation date and only the partitions holding a marked alert
  are rewritten (dynamic partition overwrite);
* user changes and inserts produce a new users table version.

Requests are reduced per key with grouped aggregations (combined map-side), so a user
or alert named by many requests never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import resolve_as_of
from ..session import checkpointed, scratch_path
from ..sources.tables import conform, read_store, read_table, table_path
from .keys import dense_ids

PROFILE_FIELDS = ["full_name", "phone", "role", "telegram_chat_id", "is_active", "notify_by_email",
                  "notify_by_telegram", "notify_by_push"]

# Delivery channels and the user flag that switches each on.
CHANNELS = [("email", "notify_by_email"), ("telegram", "notify_by_telegram"), ("push", "notify_by_push")]


# ---------------------------------------------------------------- alerts marked read

def latest_marks(marks: DataFrame) -> DataFrame:
    """One row per marked alert id with its latest request time."""
    return marks.groupBy("alert_id").agg(F.max("marked_at").alias("_marked_at"))


def mark_read(alerts: DataFrame, marks: DataFrame) -> DataFrame:
    """Alerts with status 'read' and read/updated time set for every marked id."""
    joined = alerts.join(latest_marks(marks), alerts["id"] == F.col("alert_id"), "left")
    hit = F.col("alert_id").isNotNull()
    out = joined.withColumn("status", F.when(hit, F.lit("read")).otherwise(F.col("status"))) \
        .withColumn("read_at", F.when(hit, F.col("_marked_at")).otherwise(F.col("read_at"))) \
        .withColumn("updated_at", F.when(hit, F.col("_marked_at")).otherwise(F.col("updated_at")))
    return out.drop("alert_id", "_marked_at")


def unknown_marks(alerts: DataFrame, marks: DataFrame) -> DataFrame:
    """Requested ids that name no alert."""
    ids = marks.select("alert_id").distinct()
    return ids.join(alerts.select(F.col("id").alias("alert_id")), "alert_id", "left_anti")


def layout_alerts(alerts: DataFrame, path: str) -> None:
    """Write alerts partitioned by creation date (``created_date``), few files per date."""
    (alerts.withColumn("created_date", F.to_date("created_at")).repartitionByRange("created_date", "id")
     .write.mode("errorifexists").partitionBy("created_date").parquet(path))


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows of, and no others.

    ``df`` must be staged if it was read from ``path``.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.repartitionByRange(column, "id").write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def apply_read_marks(spark: SparkSession, alerts_path: str, marks: DataFrame,
                     unknown_path: str | None = None) -> int:
    """Rewrite only the creation-date partitions of ``alerts_path`` that hold a marked alert.

    Returns the number of partitions rewritten; unknown ids are appended to ``unknown_path``.
    """
    stored = spark.read.parquet(alerts_path)
    marked = stored.join(latest_marks(marks).select(F.col("alert_id").alias("id")), "id", "left_semi")
    touched = marked.select(F.col("created_date").alias("_day")).distinct()
    rows = stored.join(touched, stored["created_date"].eqNullSafe(touched["_day"]), "left_semi")
    updated = checkpointed(mark_read(rows, marks))
    if unknown_path:
        unknown_marks(stored, marks).write.mode("append").parquet(unknown_path)
    n = updated.select("created_date").distinct().count()
    if n:
        overwrite_partitions(updated.select(*stored.columns), alerts_path, "created_date")
    return n


def alerts_mark_read(spark: SparkSession, tables_dir: str, alerts_path: str | None = None,
                     unknown_path: str | None = None) -> DataFrame:
    """Mark alerts read from the read-request table; one row per alert afterwards.

    Without ``alerts_path`` the stored alerts are first laid out by creation date in a
    working folder, which is then updated in place.
    """
    if alerts_path is None:
        alerts_path = scratch_path(spark, "alerts")
        layout_alerts(read_table(spark, tables_dir, "alerts"), alerts_path)
    unknown_path = unknown_path or scratch_path(spark, "unknown-read-marks")
    marks = spark.read.parquet(table_path(tables_dir, "read_marks"))
    apply_read_marks(spark, alerts_path, marks, unknown_path)
    return spark.read.parquet(alerts_path).select("id", "status", "read_at", "updated_at")


# ---------------------------------------------------------------- user profile changes

def latest_profile_values(requests: DataFrame) -> DataFrame:
    """Per e-mail, the last non-NULL value of each profile field (by time, then request id)."""
    order = F.struct("requested_at", "request_id")
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in PROFILE_FIELDS]
    return requests.groupBy("email").agg(*aggs, F.max(F.lit(True)).alias("_matched"))


def stamp_profiles(users: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """Users with matched requests applied and ``updated_at`` stamped on every match."""
    clock = resolve_as_of(as_of)
    joined = users.join(latest_profile_values(requests), "email", "left")
    cols = []
    for name in schemas.column_names("users"):
        if name in PROFILE_FIELDS:
            cols.append(F.coalesce(F.col(f"_new_{name}"), F.col(name)).alias(name))
        elif name == "updated_at":
            cols.append(F.when(F.col("_matched"), F.lit(clock).cast("timestamp"))
                        .otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def stamp_updated_at(spark: SparkSession, tables_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Apply profile change requests to users matched by e-mail and stamp ``updated_at``.

    Writes the new users table version to ``out_path`` and returns it.
    """
    out_path = out_path or scratch_path(spark, "users")
    users = read_table(spark, tables_dir, "users", as_of)
    requests = spark.read.parquet(table_path(tables_dir, "user_requests"))
    stamped = stamp_profiles(users, requests, as_of)
    stamped.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(stamped.schema).parquet(out_path).select("id", *PROFILE_FIELDS, "updated_at")


# ---------------------------------------------------------------- new users

def first_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose e-mail and username are unused by stored users and earlier requests."""
    order = F.struct("requested_at", "request_id")
    tagged = requests.withColumn("_order", order)
    by_email = tagged.groupBy("email").agg(F.min("_order").alias("_first_email"))
    by_name = tagged.groupBy("username").agg(F.min("_order").alias("_first_name"))
    firsts = (tagged.join(by_email, "email").join(by_name, "username")
              .filter((F.col("_order") == F.col("_first_email")) & (F.col("_order") == F.col("_first_name"))))
    fresh = (firsts.join(users.select("email"), "email", "left_anti")
             .join(users.select("username"), "username", "left_anti"))
    return fresh.drop("_order", "_first_email", "_first_name")


def new_users(requests: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Rows to insert, with defaults for fields not given and dense ids above the stored ones."""
    clock = resolve_as_of(as_of)
    base = int(users.agg(F.max("id")).first()[0] or 0)
    fresh = first_requests(requests, users)
    numbered = dense_ids(fresh, ["requested_at", "request_id"], base)
    defaults = {"role": "viewer", "is_active": True, "notify_by_email": True,
                "notify_by_telegram": False, "notify_by_push": True}
    filled = numbered
    for name, value in defaults.items():
        filled = filled.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    filled = (filled.withColumn("is_verified", F.lit(False))
              .withColumn("created_at", F.lit(clock).cast("timestamp"))
              .withColumn("updated_at", F.lit(clock).cast("timestamp")))
    return conform(filled, "users", clock)


def users_insert_if_absent(spark: SparkSession, tables_dir: str, as_of=None,
                           append_path: str | None = None) -> DataFrame:
    """Append users from requests whose e-mail is new; returns the inserted users.

    The users table is the stored snapshot plus ``append_path``; a rerun inserts nothing.
    """
    append_path = append_path or scratch_path(spark, "users-appended")
    paths = [table_path(tables_dir, "users"), append_path]
    users = read_store(spark, paths, "users", as_of)
    requests = spark.read.parquet(table_path(tables_dir, "user_requests"))
    inserted = checkpointed(new_users(requests, users, as_of))
    if inserted.count():
        inserted.write.mode("append").parquet(append_path)
    return inserted.select("id", "email", "username", "role", "is_active", "is_verified",
                           "notify_by_email", "notify_by_telegram", "notify_by_push", "created_at")


# ---------------------------------------------------------------- delivery routing

def route_alerts(alerts: DataFrame, users: DataFrame) -> DataFrame:
    """One delivery row per alert and channel its recipient has switched on."""
    flags = users.select(F.col("id").alias("user_id"), *[F.col(flag) for _, flag in CHANNELS])
    joined = alerts.select(F.col("id").alias("alert_id"), "user_id").join(flags, "user_id")
    channels = F.filter(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in CHANNELS]),
                        lambda c: c.isNotNull())
    return joined.select("alert_id", "user_id", F.explode(channels).alias("channel"))


def alert_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_alerts(read_table(spark, tables_dir, "alerts"), read_table(spark, tables_dir, "users"))


# ---------------------------------------------------------------- reference SQL

ALERTS_AFTER_READ_MARKS_SQL = """
WITH m AS (SELECT alert_id, max(marked_at) AS marked_at FROM read_marks GROUP BY alert_id)
SELECT a.id, CASE WHEN m.alert_id IS NOT NULL THEN 'read' ELSE a.status END AS status,
       CASE WHEN m.alert_id IS NOT NULL THEN m.marked_at ELSE a.read_at END AS read_at,
       CASE WHEN m.alert_id IS NOT NULL THEN m.marked_at ELSE a.updated_at END AS updated_at
FROM alerts a LEFT JOIN m ON a.id = m.alert_id
"""

USERS_AFTER_PROFILE_REQUESTS_SQL = """
WITH r AS (
  SELECT email, {latest}, true AS matched FROM user_requests GROUP BY email)
SELECT u.id, {merged},
       CASE WHEN r.matched THEN TIMESTAMPTZ '2025-07-30 12:00:00+00' ELSE u.updated_at END AS updated_at
FROM users u LEFT JOIN r ON u.email = r.email
""".format(
    latest=", ".join(f"arg_max({c}, (requested_at, request_id)) FILTER (WHERE {c} IS NOT NULL) AS n_{c}"
                     for c in PROFILE_FIELDS),
    merged=", ".join(f"coalesce(r.n_{c}, u.{c}) AS {c}" for c in PROFILE_FIELDS))

INSERTED_USERS_SQL = """
WITH firsts AS (
  SELECT * FROM user_requests q
  WHERE NOT EXISTS (SELECT 1 FROM user_requests e WHERE e.email = q.email
                    AND (e.requested_at, e.request_id) < (q.requested_at, q.request_id))
    AND NOT EXISTS (SELECT 1 FROM user_requests e WHERE e.username = q.username
                    AND (e.requested_at, e.request_id) < (q.requested_at, q.request_id))
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.email = q.email)
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.username = q.username))
SELECT CAST((SELECT max(id) FROM users) + row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS id,
       email, username, coalesce(role, 'viewer') AS role, coalesce(is_active, true) AS is_active,
       false AS is_verified, coalesce(notify_by_email, true) AS notify_by_email,
       coalesce(notify_by_telegram, false) AS notify_by_telegram,
       coalesce(notify_by_push, true) AS notify_by_push,
       TIMESTAMPTZ '2025-07-30 12:00:00+00' AS created_at
FROM firsts
"""

ALERT_ROUTES_SQL = """
SELECT a.id AS alert_id, a.user_id, c.channel
FROM alerts a JOIN users u ON a.user_id = u.id
JOIN (VALUES ('email'), ('telegram'), ('push')) c(channel)
  ON (c.channel = 'email' AND u.notify_by_email) OR (c.channel = 'telegram' AND u.notify_by_telegram)
  OR (c.channel = 'push' AND u.notify_by_push)
"""
