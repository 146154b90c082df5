"""Weather feed reports: per-station quality, shared cells, revisions, and
pooled cell weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.plans.weather import CURRENT_OBSERVATIONS_SQL, WEATHER_CLEAN_SQL
from shipwx.schemas import WEATHER_ROW_COLUMNS


def quality_by_station(clean: DataFrame) -> DataFrame:
    """Per station: files, observations, distinct hours, missing wind, unusable
    times, and repeated hours."""
    return (
        clean.groupBy("station_id")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("obs_time").alias("hours"),
            F.count_if(F.col("wind_spd").isNull()).alias("null_wind"),
            F.count_if(F.col("obs_time").isNull()).alias("bad_time"),
        )
        .withColumn("repeated", F.col("observations") - F.col("bad_time") - F.col("hours"))
    )


def _located(current: DataFrame) -> DataFrame:
    return current.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def cell_time_conflicts(current: DataFrame) -> DataFrame:
    """Cell hours reported by several stations, and the station gold keeps."""
    return (
        _located(current)
        .groupBy("lat", "lon", "obs_time")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.min("station_id").alias("kept_station_id"),
            (F.max("temp") - F.min("temp")).alias("temp_spread"),
            (F.max("wind_spd") - F.min("wind_spd")).alias("wind_spread"),
        )
        .where(F.col("stations") >= 2)
    )


def cell_hourly_weather(current: DataFrame) -> DataFrame:
    return (
        _located(current)
        .groupBy("lat", "lon", "obs_time")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.avg("temp").alias("avg_temp"),
            F.max("wind_spd").alias("max_wind_spd"),
        )
    )


def cell_daily_extremes(current: DataFrame) -> DataFrame:
    return (
        _located(current)
        .groupBy("lat", "lon", F.to_date("obs_time").alias("day"))
        .agg(
            F.min("wind_spd").alias("min_wind_spd"),
            F.max("wind_spd").alias("max_wind_spd"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
    )


def revisions(clean: DataFrame) -> DataFrame:
    """Station hours whose values changed between received files.

    A version is a distinct row once the receipt columns are dropped. Rows
    are first reduced per version (map-side), then per station hour.
    """
    version_cols = [c for c in clean.columns if c not in ("file_id", "received_at")]
    receipt = F.struct("received_at", "file_id")
    per_version = (
        clean.where(F.col("station_id").isNotNull() & F.col("obs_time").isNotNull())
        .groupBy(*version_cols)
        .agg(F.min(receipt).alias("_first"), F.max(receipt).alias("_last"))
    )
    return (
        per_version.groupBy("station_id", "obs_time")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.min_by(F.struct("temp", "wind_spd"), "_first").alias("_f"),
            F.max_by(F.struct("temp", "wind_spd"), "_last").alias("_l"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "station_id",
            "obs_time",
            "versions",
            F.col("_first.received_at").alias("first_received"),
            F.col("_last.received_at").alias("last_received"),
            F.col("_f.temp").alias("first_temp"),
            F.col("_l.temp").alias("last_temp"),
            F.col("_f.wind_spd").alias("first_wind_spd"),
            F.col("_l.wind_spd").alias("last_wind_spd"),
        )
    )


_LOCATED = f"SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL"

# Reference SQL (DuckDB) of the weather reports.
WEATHER_QUALITY_REPORT_SQL = (
    "SELECT station_id, count(DISTINCT file_id) AS files, count(*) AS observations, "
    "count(DISTINCT obs_time) AS hours, count(*) FILTER (WHERE wind_spd IS NULL) AS null_wind, "
    "count(*) FILTER (WHERE obs_time IS NULL) AS bad_time, count(*) - count(*) FILTER "
    "(WHERE obs_time IS NULL) - count(DISTINCT obs_time) AS repeated "
    f"FROM ({WEATHER_CLEAN_SQL}) GROUP BY station_id"
)
CELL_TIME_CONFLICTS_SQL = (
    "SELECT lat, lon, obs_time, count(*) AS stations, min(station_id) AS kept_station_id, "
    "max(temp) - min(temp) AS temp_spread, max(wind_spd) - min(wind_spd) AS wind_spread "
    f"FROM ({_LOCATED}) GROUP BY 1, 2, 3 HAVING count(*) >= 2"
)
CELL_HOURLY_WEATHER_SQL = (
    "SELECT lat, lon, obs_time, count(*) AS stations, avg(temp) AS avg_temp, "
    f"max(wind_spd) AS max_wind_spd FROM ({_LOCATED}) GROUP BY 1, 2, 3"
)
CELL_DAILY_WEATHER_EXTREMES_SQL = (
    "SELECT lat, lon, CAST(obs_time AS DATE) AS day, min(wind_spd) AS min_wind_spd, "
    "max(wind_spd) AS max_wind_spd, min(temp) AS min_temp, max(temp) AS max_temp "
    f"FROM ({_LOCATED}) GROUP BY 1, 2, 3"
)
_VERSION_COLS = ", ".join(
    c for c in WEATHER_ROW_COLUMNS + ["lat", "lon", "obs_time"] if c not in ("file_id", "received_at")
)
WEATHER_REVISION_REPORT_SQL = (
    f"WITH c AS (SELECT * FROM ({WEATHER_CLEAN_SQL}) WHERE station_id IS NOT NULL "
    "AND obs_time IS NOT NULL) "
    f"SELECT station_id, obs_time, count(DISTINCT ({_VERSION_COLS})) AS versions, "
    "min(received_at) AS first_received, max(received_at) AS last_received, "
    "arg_min_null(temp, (received_at, file_id)) AS first_temp, "
    "arg_max_null(temp, (received_at, file_id)) AS last_temp, "
    "arg_min_null(wind_spd, (received_at, file_id)) AS first_wind_spd, "
    "arg_max_null(wind_spd, (received_at, file_id)) AS last_wind_spd FROM c GROUP BY 1, 2 "
    f"HAVING count(DISTINCT ({_VERSION_COLS})) >= 2"
)
