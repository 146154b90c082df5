"""Layer schemas and column orders.

Bronze holds messages as received, silver the parsed positions, gold the
positions enriched with weather. All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("address_ip", T.StringType()),
        T.StructField("address_port", T.IntegerType()),
        T.StructField("original_message_id", T.StringType()),
        T.StructField("raw_message", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

ENVELOPE_COLUMNS = ["device_id", "datetime", "address_ip", "address_port", "original_message_id"]

# The ten payload fields, in payload order, with whether each is numeric.
PAYLOAD_FIELDS = [
    ("data_status", False),
    ("latitude", True),
    ("latitude_direction", False),
    ("longitude", True),
    ("longitude_direction", False),
    ("speed_over_ground_d", True),
    ("true_course", True),
    ("ut_date", True),
    ("mag_var_d", True),
    ("mag_var_dir", False),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

SILVER_COLUMNS = ENVELOPE_COLUMNS + PAYLOAD_COLUMNS + ["event_date"]

# Observation values of one hourly weather record, in stored order.
OBSERVATION_VALUE_FIELDS = [
    ("rh", "double"),
    ("wind_spd", "double"),
    ("timestamp_utc", "string"),
    ("slp", "double"),
    ("vis", "double"),
    ("pod", "string"),
    ("solar_rad", "double"),
    ("pres", "double"),
    ("h_angle", "double"),
    ("dewpt", "double"),
    ("snow", "double"),
    ("uv", "double"),
    ("elev_angle", "double"),
    ("wind_dir", "double"),
    ("ghi", "double"),
    ("dhi", "double"),
    ("timestamp_local", "string"),
    ("dni", "double"),
    ("azimuth", "double"),
    ("temp", "double"),
    ("precip", "double"),
    ("clouds", "double"),
    ("ts", "double"),
]
WEATHER_TEXT_FIELDS = ["weather_icon", "weather_code", "weather_description"]
STATION_FIELDS = ["city_name", "station_id", "timezone"]

# Weather columns a gold row carries from its matched observation.
GOLD_WEATHER_COLUMNS = (
    [name for name, _ in OBSERVATION_VALUE_FIELDS] + WEATHER_TEXT_FIELDS + STATION_FIELDS
)

GOLD_COLUMNS = (
    ENVELOPE_COLUMNS
    + ["data_status", "lat", "latitude_direction", "lon", "longitude_direction"]
    + ["speed_over_ground_d", "true_course", "ut_date", "mag_var_d", "mag_var_dir"]
    + GOLD_WEATHER_COLUMNS
    + ["latitude", "longitude", "event_date"]
)

# JSON schema of one station object in a weather document. Coordinates are read
# as text so quoted and unquoted numbers both survive.
OBSERVATION_JSON_TYPE = (
    "struct<datetime: string, "
    + ", ".join(f"{n}: {t}" for n, t in OBSERVATION_VALUE_FIELDS)
    + ", weather: struct<icon: string, code: string, description: string>>"
)
STATION_JSON_TYPE = (
    "struct<lat: string, lon: string, city_name: string, station_id: string, "
    f"timezone: string, data: array<{OBSERVATION_JSON_TYPE}>>"
)

WEATHER_ROW_COLUMNS = (
    ["file_id", "received_at", "station_lat", "station_lon"]
    + STATION_FIELDS
    + ["obs_datetime"]
    + [name for name, _ in OBSERVATION_VALUE_FIELDS]
    + WEATHER_TEXT_FIELDS
)

OBSERVATION_COLUMNS = (
    ["file_id", "received_at"]
    + STATION_FIELDS
    + [name for name, _ in OBSERVATION_VALUE_FIELDS]
    + WEATHER_TEXT_FIELDS
    + ["lat", "lon", "obs_time"]
)

_TYPES = {"address_port": T.IntegerType(), "lat": T.IntegerType(), "lon": T.IntegerType(), "event_date": T.DateType()}
_TYPES |= {name: T.TimestampNTZType() for name in ("datetime", "timestamp_utc", "timestamp_local")}
_TYPES |= {name: T.DoubleType() for name, numeric in PAYLOAD_FIELDS if numeric}
_TYPES |= {name: T.DoubleType() for name, kind in OBSERVATION_VALUE_FIELDS if kind == "double"}


def _schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in columns])


SILVER_SCHEMA = _schema(SILVER_COLUMNS)
GOLD_SCHEMA = _schema(GOLD_COLUMNS)
