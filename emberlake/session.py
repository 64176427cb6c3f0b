"""Session settings and the shared work folder.

Jobs that write (ingest, exports, rewrites, streams) stage data under the folder the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage so that a lost
executor's work can be recomputed from it. A machine-local folder is only used when
the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LARGEST_METHOD = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after AQE coalescing; with a high
    # spark.sql.shuffle.partitions on a large cluster, partitions settle near this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "emberlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs assume (UTC, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Evaluate dates and times in UTC: days, hours and weeks of instants are UTC ones.

    Every reader calls this, so a job gives the same result whatever time zone the
    session was created with.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged data: the session's checkpoint folder.

    Read from the running context first, then from ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a per-application folder; stage next to it.
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; staged data needs a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="emberlake-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpointed_in_small_methods(df: DataFrame) -> DataFrame:
    """``checkpointed`` for rows made by very long expressions, such as parsed feed lines.

    The JVM only interprets methods of more than 8000 bytes. Beyond that limit Spark splits
    the expressions into methods that get compiled.
    """
    spark = df.sparkSession
    previous = spark.conf.get(_LARGEST_METHOD)
    spark.conf.set(_LARGEST_METHOD, "8000")
    try:
        return checkpointed(df)
    finally:
        spark.conf.set(_LARGEST_METHOD, previous)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/emberlake/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` now and read it back from the shared work folder, where it is kept in columns.

    Later jobs read only the columns they need, and start from a short plan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows built in the JVM (no Python workers are started).

    ``schema`` is a DDL string such as ``"rank int, sensor string"``; an empty ``rows``
    gives an empty table of that schema.
    """
    fields = T.StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, on any Hadoop-compatible file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []
