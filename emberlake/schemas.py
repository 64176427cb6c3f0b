"""Fixed schemas of the stored tables and the feed layouts.

Each stored table has one explicit schema, with per-column defaults for columns that
are absent from the files, and a public allow-list of columns shown to users.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
POLYGON = T.ArrayType(T.ArrayType(POINT))

L, I, D, S, B, TS, DT = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())

# Sentinel default meaning "the job's clock" (as_of).
NOW = object()

# (column, type, default, max length) in declared order.
HOTSPOTS_COLUMNS = [
    ("id", L, None, None), ("location", POINT, None, None),
    ("latitude", D, None, None), ("longitude", D, None, None),
    ("satellite", S, None, 50), ("instrument", S, None, 50),
    ("acq_date", DT, None, None), ("acq_time", S, None, None), ("acquired_at", TS, None, None),
    ("brightness", D, None, None), ("bright_t31", D, None, None),
    ("bright_ti4", D, None, None), ("bright_ti5", D, None, None), ("frp", D, None, None),
    ("confidence", S, None, 20), ("confidence_pct", I, None, None), ("type", I, None, None),
    ("daynight", S, None, 1), ("source_system", S, "FIRMS", 50), ("external_id", S, None, 255),
    ("scan", D, None, None), ("track", D, None, None), ("version", S, None, 20),
    ("status", S, "active", 50), ("verified_by", L, None, None), ("verified_at", TS, None, None),
    ("created_at", TS, NOW, None), ("updated_at", TS, NOW, None),
]

ALERTS_COLUMNS = [
    ("id", L, None, None), ("alert_type", S, None, 50), ("severity", S, None, 20),
    ("title", S, None, 255), ("message", S, None, None), ("hotspot_id", L, None, None),
    ("affected_area", POLYGON, None, None), ("center_point", POINT, None, None),
    ("user_id", L, None, None), ("status", S, "pending", 50),
    ("sent_by_email", B, False, None), ("sent_by_telegram", B, False, None),
    ("sent_by_push", B, False, None), ("sent_at", TS, None, None),
    ("delivered_at", TS, None, None), ("read_at", TS, None, None), ("metadata", S, None, None),
    ("created_at", TS, NOW, None), ("updated_at", TS, NOW, None),
]

USERS_COLUMNS = [
    ("id", L, None, None), ("email", S, None, 255), ("username", S, None, 100),
    ("hashed_password", S, None, 255), ("full_name", S, None, 255), ("phone", S, None, 50),
    ("role", S, "viewer", 50), ("is_active", B, True, None), ("is_verified", B, False, None),
    ("last_known_location", POINT, None, None), ("last_location_update", TS, None, None),
    ("telegram_chat_id", S, None, 100), ("notify_by_email", B, True, None),
    ("notify_by_telegram", B, False, None), ("notify_by_push", B, True, None),
    ("area_of_interest", POLYGON, None, None), ("created_at", TS, NOW, None),
    ("updated_at", TS, NOW, None),
]

WEATHER_COLUMNS = [
    ("id", L, None, None), ("hotspot_id", L, None, None), ("location", POINT, None, None),
    ("observation_time", TS, None, None), ("temperature_2m", D, None, None),
    ("relative_humidity_2m", D, None, None), ("wind_speed_10m", D, None, None),
    ("wind_direction_10m", D, None, None), ("wind_gusts_10m", D, None, None),
    ("precipitation", D, None, None), ("ffmc", D, None, None), ("dmc", D, None, None),
    ("dc", D, None, None), ("isi", D, None, None), ("bui", D, None, None), ("fwi", D, None, None),
    ("source", S, "open_meteo", 50), ("created_at", TS, NOW, None),
]

RISK_ZONES_COLUMNS = [
    ("id", L, None, None), ("geometry", POLYGON, None, None), ("risk_level", S, None, 20),
    ("fwi_value", D, None, None), ("valid_from", TS, None, None), ("valid_to", TS, None, None),
    ("calculation_date", TS, NOW, None), ("model_version", S, None, 50), ("created_at", TS, NOW, None),
]

TABLE_COLUMNS = {
    "hotspots": HOTSPOTS_COLUMNS,
    "alerts": ALERTS_COLUMNS,
    "users": USERS_COLUMNS,
    "weather_data": WEATHER_COLUMNS,
    "risk_zones": RISK_ZONES_COLUMNS,
}

# Columns hidden from list and lookup responses.
HIDDEN_COLUMNS = {
    "hotspots": ["location", "external_id", "verified_by", "verified_at", "updated_at"],
    "alerts": ["affected_area", "center_point"],
    "users": ["hashed_password", "last_known_location", "last_location_update", "area_of_interest"],
}

# Columns that must hold a value.
REQUIRED_COLUMNS = {
    "hotspots": ["id", "location", "latitude", "longitude", "satellite", "acq_date"],
    "alerts": ["id", "alert_type", "severity", "title"],
    "users": ["id", "email", "username", "hashed_password", "role"],
}


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype, _, _ in TABLE_COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [name for name, _, _, _ in TABLE_COLUMNS[table]]


def public_column_names(table: str) -> list[str]:
    hidden = set(HIDDEN_COLUMNS[table])
    return [name for name in column_names(table) if name not in hidden]


def max_lengths(table: str) -> list[tuple[str, int]]:
    return [(name, limit) for name, _, _, limit in TABLE_COLUMNS[table] if limit]


# Feed layouts: the CSV header of each sensor family, in file order.
VIIRS_FIELDS = ["latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
                "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight"]
MODIS_FIELDS = ["latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time",
                "satellite", "instrument", "confidence", "version", "bright_t31", "frp", "daynight",
                "type"]
LAYOUTS = {"VIIRS": VIIRS_FIELDS, "MODIS": MODIS_FIELDS}

# Every CSV field of either layout, in the order raw feed rows are shown.
ALL_FEED_FIELDS = ["latitude", "longitude", "bright_ti4", "bright_ti5", "brightness", "bright_t31",
                   "scan", "track", "acq_date", "acq_time", "satellite", "instrument", "confidence",
                   "version", "frp", "daynight", "type"]

# Landing metadata carried with each feed line.
FEED_META = [("source_file", S), ("line_no", L), ("sensor", S), ("country", S), ("landed_at", TS)]


def feed_line_schema(layout: str) -> T.StructType:
    """Schema of a landed feed line table: metadata plus every CSV field as text."""
    fields = [T.StructField(name, dtype) for name, dtype in FEED_META]
    fields += [T.StructField(name, S) for name in LAYOUTS[layout]]
    return T.StructType(fields)
