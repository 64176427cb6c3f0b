"""Queries over alert recipients: filters, lookups and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sources.tables import read_table
from .alerts import check_slice
from .detections import public, slice_ordered


def filter_users(df: DataFrame, role=None, is_active=None) -> DataFrame:
    """Exact role ('' or NULL means any) and active flag (False is applied)."""
    if role is not None and role != "":
        df = df.filter(F.col("role") == F.lit(role))
    if is_active is not None:
        df = df.filter(F.col("is_active") == F.lit(bool(is_active)))
    return df


def _users(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def users_filter(spark: SparkSession, tables_dir: str, role=None, is_active=None) -> DataFrame:
    """Users with an optional role and active flag."""
    return filter_users(_users(spark, tables_dir), role, is_active).select("id", "role", "is_active")


def user_by_id(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """One user's public columns, or no rows."""
    return public(_users(spark, tables_dir).filter(F.col("id") == F.lit(user_id)), "users")


def users_page(spark: SparkSession, tables_dir: str, role=None, is_active=None, skip: int = 0,
               limit: int = 100) -> DataFrame:
    """A slice of the filtered users in id order with public columns."""
    check_slice(skip, limit)
    df = filter_users(_users(spark, tables_dir), role, is_active)
    rows = slice_ordered(public(df, "users"), [F.col("id").asc()], skip, limit)
    return rows.select("position", *schemas.public_column_names("users"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default parameters (all users, first 100 by id).

_USER_PUBLIC = ", ".join(schemas.public_column_names("users"))

USERS_SQL = "SELECT id, role, is_active FROM users"

USER_1_SQL = f"SELECT {_USER_PUBLIC} FROM users WHERE id = 1"

USERS_FIRST_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, {_USER_PUBLIC}
  FROM users) WHERE position <= 100
"""
