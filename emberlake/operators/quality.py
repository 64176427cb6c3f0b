"""Data-quality audit of the stored tables: one violations table.

Each check yields rows ``(table_name, row_id, rule, column_name)``:

* field constraints (required value, length limit, coordinate range, username length,
  e-mail shape), evaluated per row as one array of candidate violations that is
  exploded, so every table is scanned once;
* references to users that do not exist (anti-join on the user ids);
* repeated keys: values seen in two or more rows, found with a grouped count (combined
  map-side) and a semi-join back, so a hot value never gathers in one window task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import scratch_path
from ..sources.tables import read_table

VIOLATION_COLUMNS = ["table_name", "row_id", "rule", "column_name"]

# Username length floor and the e-mail shape: local@domain with a dot inside the domain.
MIN_USERNAME = 3
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"

# Keys that must be unique: (table, key columns, reported column).
UNIQUE_KEYS = [
    ("hotspots", ["id", "acq_date"], "id"),
    ("alerts", ["id"], "id"),
    ("users", ["id"], "id"),
    ("users", ["email"], "email"),
    ("users", ["username"], "username"),
]

# User references: (table, column).
USER_REFERENCES = [("hotspots", "verified_by"), ("alerts", "user_id")]


def _violation(condition: Column, rule: str, column: str) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def field_checks(table: str) -> list[Column]:
    checks = [_violation(F.col(c).isNull(), "not_null", c) for c in schemas.REQUIRED_COLUMNS[table]]
    checks += [_violation(F.char_length(F.col(c)) > limit, "max_length", c)
               for c, limit in schemas.max_lengths(table)]
    if table == "hotspots":
        for c, bound in (("latitude", 90.0), ("longitude", 180.0)):
            x = F.col(c)
            checks.append(_violation((x < -bound) | (x > bound) | F.isnan(x), "range", c))
    if table == "users":
        checks.append(_violation(F.char_length("username") < MIN_USERNAME, "min_length", "username"))
        checks.append(_violation(~F.col("email").rlike(EMAIL_SHAPE), "email_shape", "email"))
    return checks


def constraint_rows(df: DataFrame, table: str) -> DataFrame:
    found = F.filter(F.array(*field_checks(table)), lambda v: v.isNotNull())
    return (df.select(F.col("id").alias("row_id"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.rule", "v.column_name"))


def orphan_rows(df: DataFrame, table: str, column: str, users: DataFrame) -> DataFrame:
    refs = df.select(F.col("id").alias("row_id"), F.col(column).alias("ref")).filter(F.col("ref").isNotNull())
    missing = refs.join(users.select(F.col("id").alias("ref")), "ref", "left_anti")
    return missing.select(F.lit(table).alias("table_name"), "row_id",
                          F.lit("orphan_reference").alias("rule"), F.lit(column).alias("column_name"))


def duplicate_rows(df: DataFrame, table: str, key: list[str], column: str) -> DataFrame:
    repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select(*key))
    rows = df.select(F.col("id").alias("row_id"), *key).join(repeated, key, "left_semi")
    return rows.select(F.lit(table).alias("table_name"), "row_id",
                       F.lit("duplicate_key").alias("rule"), F.lit(column).alias("column_name"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(spark, tables_dir) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in ("hotspots", "alerts", "users")}


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking a declared field constraint, one row per rule and column broken."""
    t = _tables(spark, tables_dir)
    return _union([constraint_rows(t[name], name) for name in ("hotspots", "alerts", "users")])


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose user reference names no user."""
    t = _tables(spark, tables_dir)
    return _union([orphan_rows(t[name], name, col, t["users"]) for name, col in USER_REFERENCES])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose primary-key, e-mail or username value appears in another row."""
    t = _tables(spark, tables_dir)
    return _union([duplicate_rows(t[name], name, key, col) for name, key, col in UNIQUE_KEYS])


def quality_audit(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """All violations in one table, written to ``out_path`` and read back."""
    out_path = out_path or scratch_path(spark, "violations")
    audit = _union([constraint_violations(spark, tables_dir), orphan_references(spark, tables_dir),
                    duplicate_keys(spark, tables_dir)])
    audit.write.mode("errorifexists").partitionBy("table_name").parquet(out_path)
    return spark.read.schema(audit.schema).parquet(out_path).select(*VIOLATION_COLUMNS)


# ---------------------------------------------------------------- reference SQL

def _sql_constraints(table: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, id AS row_id, 'not_null' AS rule, '{c}' AS column_name "
             f"FROM {table} WHERE {c} IS NULL" for c in schemas.REQUIRED_COLUMNS[table]]
    parts += [f"SELECT '{table}', id, 'max_length', '{c}' FROM {table} WHERE length({c}) > {n}"
              for c, n in schemas.max_lengths(table)]
    if table == "hotspots":
        parts += [f"SELECT 'hotspots', id, 'range', '{c}' FROM hotspots "
                  f"WHERE {c} < -{b} OR {c} > {b} OR isnan({c})" for c, b in (("latitude", 90), ("longitude", 180))]
    if table == "users":
        parts.append("SELECT 'users', id, 'min_length', 'username' FROM users WHERE length(username) < 3")
        parts.append(r"SELECT 'users', id, 'email_shape', 'email' FROM users "
                     r"WHERE NOT regexp_matches(email, '^[^\s@]+@[^\s@]+\.[^\s@]+$')")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_sql_constraints(t) for t in ("hotspots", "alerts", "users"))

ORPHAN_REFERENCES_SQL = """
SELECT 'hotspots' AS table_name, id AS row_id, 'orphan_reference' AS rule, 'verified_by' AS column_name
FROM hotspots h WHERE verified_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = h.verified_by)
UNION ALL
SELECT 'alerts', id, 'orphan_reference', 'user_id'
FROM alerts a WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.user_id)
"""


def _sql_duplicates(table: str, key: list[str], column: str) -> str:
    k = ", ".join(key)
    on = " AND ".join(f"t.{c} = d.{c}" for c in key)
    return (f"SELECT '{table}' AS table_name, t.id AS row_id, 'duplicate_key' AS rule, '{column}' AS column_name "
            f"FROM {table} t JOIN (SELECT {k} FROM {table} GROUP BY {k} HAVING count(*) > 1) d ON {on}")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_sql_duplicates(t, k, c) for t, k, c in UNIQUE_KEYS)

QUALITY_AUDIT_SQL = "\nUNION ALL\n".join([CONSTRAINT_VIOLATIONS_SQL, ORPHAN_REFERENCES_SQL, DUPLICATE_KEYS_SQL])
