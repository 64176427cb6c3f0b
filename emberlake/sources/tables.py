"""Stored tables: read to their fixed schema, and the detection store.

A stored table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder). Reading
conforms it to the declared schema: declared columns in declared order and types, and
columns absent from the files filled with their declared default. NULLs present in the
data stay NULL. The projection is pushed into the scan, so unused columns are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..clock import resolve_as_of
from ..session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _default_column(default, dtype, as_of) -> Column:
    if default is schemas.NOW:
        return F.lit(as_of).cast(dtype)
    if default is None:
        return F.lit(None).cast(dtype)
    return F.lit(default).cast(dtype)


def conform(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, defaulting absent ones."""
    present = set(df.columns)
    clock = resolve_as_of(as_of)
    cols = []
    for name, dtype, default, _ in schemas.TABLE_COLUMNS[table]:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(_default_column(default, dtype, clock).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, table: str, as_of=None) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` conformed to the table's schema, with the rows
    that were committed next to it (see ``versions``)."""
    from .versions import VersionedTable

    ensure_utc(spark)
    if table in schemas.TABLE_COLUMNS:
        return VersionedTable.beside(tables_dir, table).read(spark, as_of=as_of)
    return spark.read.parquet(table_path(tables_dir, table))


def read_store(spark: SparkSession, paths: list[str], table: str = "hotspots", as_of=None) -> DataFrame:
    """A stored table kept as a base snapshot plus appended folders, read as one.

    Each path is read on its own (their partition layouts may differ) and conformed,
    then the parts are unioned by name. Folders that do not exist yet are skipped.
    """
    from ..session import path_exists

    ensure_utc(spark)
    parts = [conform(spark.read.parquet(p), table, as_of) for p in paths if path_exists(spark, p)]
    if not parts:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schemas.schema_of(table)])
    return reduce(lambda a, b: a.unionByName(b), parts)



def table_conform(spark: SparkSession, tables_dir: str, table: str = "hotspots", as_of=None) -> DataFrame:
    """A stored table read to its declared columns, order and types, absent columns defaulted."""
    return read_table(spark, tables_dir, table, as_of)


# ---------------------------------------------------------------- reference SQL

CONFORMED_HOTSPOTS_SQL = "SELECT " + ", ".join(schemas.column_names("hotspots")) + " FROM hotspots"
