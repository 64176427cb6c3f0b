"""Feed field parsing and detection attributes as Spark column expressions.

Feed text is untrusted: every conversion is guarded by a shape check and uses the
``try_`` functions, so bad text becomes NULL instead of failing the job (ANSI mode).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical sensor folder names, in the order sensors are ranked when deduplicating.
SENSORS = ["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "MODIS_NRT"]
# Short aliases accepted for sensor names.
SENSOR_ALIASES = {"VIIRS": "VIIRS_SNPP_NRT", "MODIS": "MODIS_NRT"}
# Sensors ingested when none are named.
DEFAULT_SENSORS = ["VIIRS_SNPP_NRT", "VIIRS_NOAA20_NRT", "MODIS_NRT"]

# Confidence labels and the percentage each stands for.
CONFIDENCE_LABELS = {"low": 30, "nominal": 70, "high": 95}

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_NAN_WORDS = ["nan", "+nan", "-nan"]
_INF_WORDS = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF_WORDS = ["-inf", "-infinity"]
_WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def read_number(c) -> Column:
    """Text to double: a signed decimal literal with optional exponent, or nan/inf.

    Spaces around the text are ignored; anything else (blank, ``n/a``, ``1,25``,
    ``1d``) gives NULL.
    """
    t = stripped(c)
    word = F.lower(t)
    return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
            .when(word.isin(_NAN_WORDS), F.lit(float("nan")))
            .when(word.isin(_INF_WORDS), F.lit(float("inf")))
            .when(word.isin(_NEG_INF_WORDS), F.lit(float("-inf"))))


def read_int(c) -> Column:
    """Text to int: an optionally signed run of digits, else NULL (so ``85.0`` is NULL)."""
    t = stripped(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def acquisition_date(c) -> Column:
    """``yyyy-M-d`` text (one- or two-digit month and day) to a date, year 1 or later."""
    text = _col(c)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    parsed = F.when(shaped, F.try_to_date(text, "yyyy-M-d"))
    return F.when(shaped & (F.year(parsed) >= 1), parsed)


def acquisition_time(c, pad_short_times: bool = False) -> Column:
    """``HHMM`` text to ``HH:mm:00``, reading only the first four characters.

    Text shorter than four characters is NULL (no padding first), as are hours over 23
    and minutes over 59. With ``pad_short_times`` a one- to three-digit time is first
    left-padded with zeros, so ``342`` reads as 03:42.
    """
    text = _col(c)
    if pad_short_times:
        text = F.when(text.rlike(r"^[0-9]{1,3}$"), F.lpad(text, 4, "0")).otherwise(text)
    hh = F.substring(text, 1, 2)
    mm = F.substring(text, 3, 2)
    shaped = (F.length(text) >= 4) & hh.rlike(r"^[0-9]{2}$") & mm.rlike(r"^[0-9]{2}$")
    hours = F.when(shaped, hh.cast("int"))
    minutes = F.when(shaped, mm.cast("int"))
    valid = shaped & (hours <= 23) & (minutes <= 59)
    return F.when(valid, F.concat(hh, F.lit(":"), mm, F.lit(":00")))


def acquisition_timestamp(date_col, time_col) -> Column:
    """UTC instant of a date at an ``HH:mm:ss`` time, midnight when the time is NULL.

    Computed from epoch seconds, so it does not depend on the session time zone.
    """
    d = _col(date_col)
    t = _col(time_col)
    seconds_of_day = (F.substring(t, 1, 2).cast("long") * 3600
                      + F.substring(t, 4, 2).cast("long") * 60)
    seconds = F.unix_date(d).cast("long") * 86400 + F.coalesce(seconds_of_day, F.lit(0).cast("long"))
    return F.when(d.isNotNull(), F.timestamp_seconds(seconds))


def infer_instrument(instrument_col, satellite_col) -> Column:
    """Keep a given instrument; fill a NULL or empty one from the satellite text."""
    instrument = _col(instrument_col)
    sat = F.upper(_col(satellite_col))
    inferred = (F.when(sat.contains("VIIRS"), F.lit("VIIRS"))
                .when(sat.contains("MODIS"), F.lit("MODIS"))
                .when(sat.contains("TERRA") | sat.contains("AQUA"), F.lit("MODIS"))
                .when(sat.contains("SNPP") | sat.contains("NOAA20") | sat.contains("NOAA21"),
                      F.lit("VIIRS")))
    return F.when(instrument.isNull() | (instrument == ""), inferred).otherwise(instrument)


def confidence_percent(label_col, pct_col) -> Column:
    """Percentage from the parsed integer, or from a whole-word label when that is NULL or 0."""
    label = _col(label_col)
    pct = _col(pct_col)
    lower = F.lower(label)
    mapped = F.lit(None).cast("int")
    for word, value in CONFIDENCE_LABELS.items():
        mapped = F.when(lower == word, F.lit(value)).otherwise(mapped)
    use_label = label.isNotNull() & (label != "") & (pct.isNull() | (pct == 0))
    return F.when(use_label, mapped).otherwise(pct).cast("int")


def fixed5(c) -> Column:
    """A double written with exactly 5 decimals, as C's ``%.5f`` does.

    Rounds half to even on the exact binary value: the fraction times 1e5 is split into its
    rounded value and exact error (Veltkamp/Dekker), and the error decides the rare ties.
    Digits are exact below 2^125. NaN and infinities are written ``nan``, ``inf`` and
    ``-inf``; a negative value that rounds to zero keeps its sign.
    """
    x = _col(c)
    size = F.abs(x)
    whole = F.floor(size)
    part = size - whole.cast("double")
    scale = 1e5
    p = part * scale
    split = part * 134217729.0
    hi = split - (split - part)
    lo = part - hi
    err = (hi * scale - p) + lo * scale
    low = F.floor(p).cast("double")
    tie = (p - low) == 0.5
    units = (F.when(tie & (err > 0), low + 1.0)
             .when(tie & (err < 0), low)
             .otherwise(F.rint(p))).cast("long")
    sign = F.when((x < 0) | (x.cast("string") == "-0.0"), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, (whole + (units / 100000).cast("long")).cast("string"), F.lit("."),
                    F.lpad((units % 100000).cast("string"), 5, "0"))
    # Larger values are whole. Two halves of 63 bits each fit a long; their sum fits a decimal.
    half = 2.0 ** 63
    upper = F.floor(size / half)
    lower = (size - upper.cast("double") * half).cast("long")
    digits = upper.cast("decimal(19,0)") * F.lit(Decimal(2 ** 63)) + lower.cast("decimal(19,0)")
    huge = F.concat(sign, digits.cast("decimal(38,0)").cast("string"), F.lit(".00000"))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(size < half, text)
            .when(size < 2.0 ** 125, huge)
            .otherwise(F.regexp_replace(F.format_number(x, 5), ",", "")))


def detection_key(lat_col, lon_col, date_text_col, time_text_col, satellite_col) -> Column:
    """``lat_lon_date_time_satellite`` from the parsed position and the raw texts."""
    return F.concat_ws(
        "_", fixed5(lat_col), fixed5(lon_col),
        F.coalesce(_col(date_text_col), F.lit("")),
        F.coalesce(_col(time_text_col), F.lit("")),
        F.coalesce(_col(satellite_col), F.lit("")))


def point(lon_col, lat_col) -> Column:
    """A WGS84 point as ``struct<lon, lat>``."""
    return F.struct(_col(lon_col).cast("double").alias("lon"), _col(lat_col).cast("double").alias("lat"))


def point_wkt(lon_col, lat_col) -> Column:
    """Extended well-known text of a point, longitude first."""
    return F.concat(F.lit("SRID=4326;POINT("), _col(lon_col).cast("string"), F.lit(" "),
                    _col(lat_col).cast("string"), F.lit(")"))


def resolve_sensor(c) -> Column:
    """Canonical sensor name in any letter case, with the short aliases; others unchanged."""
    raw = _col(c)
    upper = F.upper(raw)
    resolved = F.when(upper.isin(SENSORS), upper)
    for alias, name in SENSOR_ALIASES.items():
        resolved = resolved.when(upper == alias, F.lit(name))
    return resolved.otherwise(raw)


def sensor_rank(resolved_col) -> Column:
    """Ingest order of a resolved sensor: 1..4 for the known ones, 5 for anything else."""
    resolved = _col(resolved_col)
    rank = F.lit(len(SENSORS) + 1)
    for i, name in reversed(list(enumerate(SENSORS, start=1))):
        rank = F.when(resolved == name, F.lit(i)).otherwise(rank)
    return rank.cast("int")


def canonical_sensor(name: str) -> str:
    """Resolve one sensor name given as a parameter."""
    upper = name.upper()
    if upper in SENSORS:
        return upper
    return SENSOR_ALIASES.get(upper, name)


def sensor_family(name: str) -> str:
    """The feed layout a canonical sensor writes: VIIRS or MODIS."""
    return "MODIS" if canonical_sensor(name).upper().startswith("MODIS") else "VIIRS"
