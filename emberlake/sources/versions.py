"""Stored tables that several writers extend in turns.

A versioned table is a base snapshot, written by others, plus the folders of rows that
later writers committed. Each version is a small list of these folders; readers take the
newest complete one. A writer first writes its rows and then the list that names them, so
a reader never sees half a write, and a failed one leaves nothing but an unlisted folder.

Every commit has a label. Committing a label again replaces its rows, so a writer that
repeats a step after a failure neither loses nor doubles rows. Small commits are merged
into larger ones from time to time; replaced folders stay for readers of older versions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import child_names, ensure_utc, literal_rows, path_exists
from .tables import conform, table_path

_ENTRY = "label string, folder string, largest_id long, level int"

# How many commits of one size make a merged one.
MERGE_AT = 12


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix("version=")) for name in child_names(spark, path) if name.startswith("version="))


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version under ``path``."""
    for number in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/version={number}/_SUCCESS"):
            return f"{path}/version={number}"
    return None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version under ``path``; fails if another writer takes the number."""
    numbers = _versions(df.sparkSession, path)
    target = f"{path}/version={numbers[-1] + 1 if numbers else 1}"
    df.write.mode("errorifexists").parquet(target)
    return target


@dataclass(frozen=True)
class VersionedTable:
    """The stored table ``name``: its ``base`` files and what was committed under ``root``."""

    root: str
    name: str
    base: tuple[str, ...] = ()
    date_column: str | None = None

    @classmethod
    def beside(cls, tables_dir: str, name: str, root: str | None = None, date_column: str | None = None) -> "VersionedTable":
        """The table of a tables folder, extended next to it or under ``root``."""
        return cls(root or additions_path(tables_dir, name), name, (table_path(tables_dir, name),), date_column)

    def entries(self, spark: SparkSession) -> list:
        """The commits that make up the newest version: ``label, folder, largest_id, level``."""
        newest = newest_version(spark, f"{self.root}/versions")
        return spark.read.schema(_ENTRY).parquet(newest).orderBy("largest_id").collect() if newest else []

    def _rows(self, spark: SparkSession, entries: list) -> DataFrame | None:
        if not entries:
            return None
        schema = T.StructType([*schemas.schema_of(self.name).fields, T.StructField("commit", T.StringType())])
        return conform(spark.read.schema(schema).option("basePath", f"{self.root}/rows")
                       .parquet(*[f"{self.root}/rows/{e.folder}" for e in entries]), self.name)

    def additions(self, spark: SparkSession, without: str | None = None) -> DataFrame:
        """The committed rows, but for those of the label ``without``."""
        ensure_utc(spark)
        rows = self._rows(spark, [e for e in self.entries(spark) if e.label != without])
        return conform(spark.createDataFrame([], schemas.schema_of(self.name)), self.name) if rows is None else rows

    def read(self, spark: SparkSession, without: str | None = None, as_of=None) -> DataFrame:
        """The whole table, but for the rows of the label ``without``."""
        ensure_utc(spark)
        parts = [conform(spark.read.parquet(p), self.name, as_of) for p in self.base]
        added = self._rows(spark, [e for e in self.entries(spark) if e.label != without])
        return reduce(DataFrame.unionByName, parts + ([] if added is None else [added]))

    def largest_id(self, spark: SparkSession, without: str | None = None) -> int:
        """The largest id, from the base files' footers and the list of commits."""
        from ..operators.keys import stored_max_id

        return max([stored_max_id(spark, list(self.base)), *(e.largest_id for e in self.entries(spark) if e.label != without)])

    def commit(self, rows: DataFrame, label: str) -> int:
        """Make ``rows`` the rows of ``label``, and return how many there are.

        ``rows`` should be staged: they are counted and then written.
        """
        spark = rows.sparkSession
        count, largest = rows.agg(F.count(F.lit(1)), F.max("id")).first()
        before = self.entries(spark)
        after = [tuple(e) for e in before if e.label != label]
        if count:
            after.append((label, self._write(rows), largest, 0))
        if count or len(after) < len(before):
            write_version(literal_rows(spark, after, _ENTRY).coalesce(1), f"{self.root}/versions")
        return count

    def _write(self, rows: DataFrame) -> str:
        folder = f"commit={uuid.uuid4().hex[:12]}"
        rows = conform(rows, self.name)
        if self.date_column:
            # Range partitions hold whole dates or parts of one, so a date has few files.
            rows = rows.repartitionByRange(self.date_column, "id").sortWithinPartitions(self.date_column, "id")
            rows.write.partitionBy(self.date_column).parquet(f"{self.root}/rows/{folder}")
        else:
            rows.write.parquet(f"{self.root}/rows/{folder}")
        return folder

    def merge(self, spark: SparkSession, keep: str | None = None, at: int = MERGE_AT) -> None:
        """Merge commits where ``at`` or more of one level have gathered, except ``keep``.

        A merged commit moves up a level, so a row is rewritten once per level only.
        """
        entries = self.entries(spark)
        for level in sorted({e.level for e in entries}):
            small = [e for e in entries if e.level == level and e.label != keep]
            if len(small) >= at:
                folder = self._write(self._rows(spark, small))
                merged = (f"merged-{folder[7:]}", folder, max(e.largest_id for e in small), level + 1)
                kept = [tuple(e) for e in entries if e not in small]
                write_version(literal_rows(spark, [*kept, merged], _ENTRY).coalesce(1), f"{self.root}/versions")
                return


def additions_path(tables_dir: str, name: str) -> str:
    """Where a tables folder keeps what was added to a table."""
    return f"{tables_dir.rstrip('/')}/{name}_added"
