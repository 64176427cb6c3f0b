"""The clock every time-relative job takes as ``as_of``.

Jobs never read the wall clock: "the last 7 days" or "today" is always relative to an
explicit instant so that a report can be replayed and compared. When a job is called
without one, it uses the session setting ``emberlake.as_of`` if present, else
``DEFAULT_AS_OF``, a fixed replay instant (an ISO-8601 UTC text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Replay instant used when neither the caller nor the session names a clock.
DEFAULT_AS_OF = "2025-07-30T12:00:00Z"

# Replay instant of feed ingests: the first scheduled ingest after the stored snapshot,
# whose landing window overlaps both stored and new detections.
DEFAULT_INGEST_AS_OF = "2025-08-03T12:00:00Z"

AS_OF_CONF = "emberlake.as_of"
INGEST_AS_OF_CONF = "emberlake.ingest_as_of"


def resolve_as_of(as_of=None, spark: SparkSession | None = None) -> dt.datetime:
    """Return ``as_of`` as an aware UTC datetime (str, date or datetime accepted)."""
    if as_of is None:
        spark = spark or SparkSession.getActiveSession()
        as_of = (spark.conf.get(AS_OF_CONF, None) if spark else None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    elif isinstance(as_of, dt.datetime):
        value = as_of
    elif isinstance(as_of, dt.date):
        value = dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        raise TypeError(f"as_of must be a text, date or datetime, not {type(as_of)!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def resolve_ingest_as_of(as_of=None, spark: SparkSession | None = None) -> dt.datetime:
    """The clock of a feed ingest: given, else ``emberlake.ingest_as_of``, else the default."""
    spark = spark or SparkSession.getActiveSession()
    if as_of is None and spark is not None:
        as_of = spark.conf.get(INGEST_AS_OF_CONF, None)
    return resolve_as_of(as_of or DEFAULT_INGEST_AS_OF, spark)


def as_of_date(as_of=None, spark: SparkSession | None = None) -> dt.date:
    """The UTC calendar date of the clock."""
    return resolve_as_of(as_of, spark).date()


def to_date(value) -> dt.date | None:
    """Accept a date, datetime or ISO text; None stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def date_window(start_date=None, end_date=None, as_of=None, spark=None) -> tuple[dt.date, dt.date]:
    """Inclusive date range; end defaults to the clock's date, start to the day before end."""
    end = to_date(end_date) or as_of_date(as_of, spark)
    start = to_date(start_date) or (end - dt.timedelta(days=1))
    return start, end


def check_days(days: int, low: int = 1, high: int = 365) -> int:
    """Validate a look-back in days; raises outside ``low..high``."""
    if days is None or int(days) != days or not (low <= days <= high):
        raise ValueError(f"days must be an integer in {low}..{high}, got {days!r}")
    return int(days)


def clamp_days(days: int, low: int = 1, high: int = 10) -> int:
    """Clamp a feed window to ``low..high`` days, as feed readers do."""
    return max(low, min(high, int(days)))
