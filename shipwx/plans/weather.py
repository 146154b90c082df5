"""Weather documents to current hourly observations.

A received document holds one station object or an array of them; each
station carries a day of hourly observations. Documents are parsed with
Spark's native JSON reader, flattened with ``inline`` (a null or empty
``data`` array gives no rows), typed, and merged so that each station hour
keeps the value of the latest receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.functions import hour_key_to_timestamp, is_json, iso_text_to_timestamp, text_to_cell
from shipwx.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_VALUE_FIELDS,
    STATION_JSON_TYPE,
    WEATHER_ROW_COLUMNS,
)

_FILE_COLUMNS = ["file_id", "received_at"]


def _documents(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_valid``, ``_in_array`` and ``_stations`` (array of station structs).

    A body is valid when it parses as JSON; an object body is wrapped into a
    one-element array so both shapes flow through the same plan.
    """
    body = F.col(body_col)
    in_array = body.rlike(r"^\s*\[")
    as_array = F.when(in_array, body).otherwise(F.concat(F.lit("["), body, F.lit("]")))
    return files.withColumns(
        {
            "_valid": is_json(body),
            "_in_array": in_array,
            "_stations": F.from_json(as_array, f"array<{STATION_JSON_TYPE}>"),
        }
    )


def station_objects(files: DataFrame) -> DataFrame:
    """One row per station object per parsable document, with its position."""
    docs = _documents(files).where("_valid")
    return docs.select(
        "file_id",
        F.posexplode("_stations").alias("station_index", "s"),
        F.col("_in_array").alias("in_array"),
    ).select(
        "file_id",
        F.col("station_index").cast("int").alias("station_index"),
        "in_array",
        F.col("s.lat").alias("station_lat"),
        F.col("s.lon").alias("station_lon"),
        F.col("s.city_name").alias("city_name"),
        F.col("s.station_id").alias("station_id"),
        F.col("s.timezone").alias("timezone"),
        F.size("s.data").try_cast("int").alias("_n"),
        F.col("s.data").isNull().alias("_no_data"),
    ).select(
        "file_id", "station_index", "in_array", "station_lat", "station_lon",
        "city_name", "station_id", "timezone",
        F.when(~F.col("_no_data"), F.col("_n")).alias("n_observations"),
    )


def document_receipts(files: DataFrame) -> DataFrame:
    """Every document received, with the reason why it cannot be read, if so."""
    reason = F.when(~is_json(F.col("body")), F.lit("invalid_json"))
    return files.select("file_id", "file_name", "received_at", reason.alias("reason"))


def unparsable_documents(files: DataFrame) -> DataFrame:
    """Quarantine: documents whose body is not valid JSON."""
    return document_receipts(files).where("reason IS NOT NULL")


def flatten_observations(files: DataFrame) -> DataFrame:
    """One row per hourly observation per station per document.

    Station fields repeat on every row; the nested ``weather`` object becomes
    three text columns. Re-sent and revised documents give their own rows.
    """
    # For a plain ``inline`` Spark would parse each body twice more, to test whether it holds stations.
    # The outer one gives a body without stations one row without ``data``, which the next step drops.
    stations = (
        _documents(files)
        .where("_valid")
        .select(*_FILE_COLUMNS, F.inline_outer("_stations"))
    )
    obs = stations.select(
        *_FILE_COLUMNS,
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
        "city_name",
        "station_id",
        "timezone",
        F.inline("data"),
    )
    return obs.select(
        *_FILE_COLUMNS,
        "station_lat",
        "station_lon",
        "city_name",
        "station_id",
        "timezone",
        F.col("datetime").alias("obs_datetime"),
        *[name for name, _ in OBSERVATION_VALUE_FIELDS],
        F.col("weather.icon").alias("weather_icon"),
        F.col("weather.code").alias("weather_code"),
        F.col("weather.description").alias("weather_description"),
    ).select(*WEATHER_ROW_COLUMNS)


def clean_observations(rows: DataFrame) -> DataFrame:
    """Derive ``obs_time`` and the whole-degree cell; no row is removed."""
    return rows.withColumns(
        {
            "timestamp_utc": iso_text_to_timestamp(F.col("timestamp_utc")),
            "timestamp_local": iso_text_to_timestamp(F.col("timestamp_local")),
            "lat": text_to_cell(F.col("station_lat")),
            "lon": text_to_cell(F.col("station_lon")),
            "obs_time": hour_key_to_timestamp(F.col("obs_datetime")),
        }
    )


def current_observations(clean: DataFrame) -> DataFrame:
    """Merge observations: one row per (station_id, obs_time), latest receipt wins.

    The winner is the row of the latest ``received_at``, ties to the larger
    ``file_id``. ``max_by`` is a plain hash aggregate with a map-side partial
    step, so repeats of hot stations collapse before the shuffle.
    """
    value_cols = [c for c in OBSERVATION_COLUMNS if c not in ("station_id", "obs_time")]
    return (
        clean.where(F.col("station_id").isNotNull() & F.col("obs_time").isNotNull())
        .groupBy("station_id", "obs_time")
        .agg(
            F.max_by(
                F.struct(*value_cols), F.struct("received_at", "file_id")
            ).alias("_row")
        )
        .select("station_id", "obs_time", "_row.*")
        .select(*OBSERVATION_COLUMNS)
    )


def merge_observations(current: DataFrame | None, clean_new: DataFrame) -> DataFrame:
    """Merge newly received observations into a stored current table.

    Re-merging rows already present changes nothing, since the winner rule is
    a deterministic maximum over the union.
    """
    if current is None:
        return current_observations(clean_new)
    return current_observations(
        current.select(*OBSERVATION_COLUMNS).unionByName(clean_new.select(*OBSERVATION_COLUMNS))
    )


def cell_observations(current: DataFrame) -> DataFrame:
    """Observations usable for enrichment: known cell, one per cell and hour.

    Several stations can share a cell; the lowest ``station_id`` is kept, so
    the choice is deterministic. The lowest ids are found over the keys alone,
    so that however many stations share a cell, only the rows kept are moved
    with their values.
    """
    kept = (
        current.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", "obs_time")
        .agg(F.min("station_id").alias("station_id"))
    )
    return current.join(kept, ["lat", "lon", "obs_time", "station_id"], "left_semi")


def _sql_cell(text: str) -> str:
    t = f"trim({text})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END"
    )


_SQL_VALUE = {"double": "TRY_CAST(o->>'{n}' AS DOUBLE)", "string": "o->>'{n}'"}

# Reference SQL (DuckDB) of the flattened observations of all parsable documents.
WEATHER_ROWS_SQL = (
    "WITH f AS (SELECT file_id, received_at, body FROM weather_files WHERE json_valid(body)), "
    "st AS (SELECT file_id, received_at, unnest(CASE WHEN json_type(body::JSON) = 'ARRAY' "
    "THEN CAST(json_extract(body::JSON, '$[*]') AS JSON[]) ELSE [body::JSON] END) AS s FROM f), "
    "ob AS (SELECT file_id, received_at, s->>'lat' AS station_lat, s->>'lon' AS station_lon, "
    "s->>'city_name' AS city_name, s->>'station_id' AS station_id, s->>'timezone' AS timezone, "
    "unnest(CAST(json_extract(s, '$.data[*]') AS JSON[])) AS o FROM st) "
    "SELECT file_id, received_at, station_lat, station_lon, city_name, station_id, timezone, "
    "o->>'datetime' AS obs_datetime, "
    + ", ".join(_SQL_VALUE[t].format(n=n) + f" AS {n}" for n, t in OBSERVATION_VALUE_FIELDS)
    + ", o->'weather'->>'icon' AS weather_icon, o->'weather'->>'code' AS weather_code, "
    "o->'weather'->>'description' AS weather_description FROM ob"
)

# Reference SQL (DuckDB) of the cleaned observations: typed times and cells.
WEATHER_CLEAN_SQL = (
    "SELECT * REPLACE (TRY_CAST(timestamp_utc AS TIMESTAMP) AS timestamp_utc, "
    "TRY_CAST(timestamp_local AS TIMESTAMP) AS timestamp_local), "
    f"{_sql_cell('station_lat')} AS lat, {_sql_cell('station_lon')} AS lon, "
    "CASE WHEN regexp_matches(obs_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(obs_datetime, '%Y-%m-%d:%H') END AS obs_time "
    f"FROM ({WEATHER_ROWS_SQL})"
)

# Reference SQL (DuckDB) of the current observations: latest receipt per station hour.
CURRENT_OBSERVATIONS_SQL = (
    "SELECT " + ", ".join(OBSERVATION_COLUMNS) + f" FROM ({WEATHER_CLEAN_SQL}) "
    "WHERE station_id IS NOT NULL AND obs_time IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY station_id, obs_time "
    "ORDER BY received_at DESC, file_id DESC) = 1"
)

# Reference SQL (DuckDB) of the station objects of each parsable document.
STATION_OBJECTS_SQL = (
    "WITH f AS (SELECT file_id, body::JSON AS j FROM weather_files WHERE json_valid(body)), "
    "st AS (SELECT file_id, json_type(j) = 'ARRAY' AS in_array, unnest(CASE WHEN json_type(j) = "
    "'ARRAY' THEN CAST(json_extract(j, '$[*]') AS JSON[]) ELSE [j] END) AS s, "
    "generate_subscripts(CASE WHEN json_type(j) = 'ARRAY' THEN CAST(json_extract(j, '$[*]') "
    "AS JSON[]) ELSE [j] END, 1) - 1 AS station_index FROM f) "
    "SELECT file_id, CAST(station_index AS INTEGER) AS station_index, in_array, "
    "s->>'lat' AS station_lat, s->>'lon' AS station_lon, s->>'city_name' AS city_name, "
    "s->>'station_id' AS station_id, s->>'timezone' AS timezone, "
    "CAST(json_array_length(s->'data') AS INTEGER) AS n_observations FROM st"
)
