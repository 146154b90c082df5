"""Served metrics and fleet reports over gold.

Gold is stored partitioned by ``event_date`` (the UTC day of ``datetime``),
so every one-day metric filters on the partition column as well as on the
time range: the scan reads one day's files only. Every aggregate is a plain
``groupBy`` with a map-side partial step, so a hot ship or cell is combined
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwx.functions.time import ntz_literal
from shipwx.plans.gold import GOLD_SQL, NEAREST_OBSERVATION_SQL
from shipwx.plans.messages import SILVER_SQL
from shipwx.plans.weather import CURRENT_OBSERVATIONS_SQL

# Ship and day the served metrics default to.
DEFAULT_SHIP = "st-e8228b"
DEFAULT_DAY = dt.date(2019, 2, 13)

ROUTE_WEATHER_COLUMNS = [
    "datetime", "temp", "wind_spd", "rh", "weather_description", "city_name", "timezone",
]


def _day(c: str = "datetime") -> Column:
    return F.to_date(F.col(c))


def ship_day_rows(gold: DataFrame, ship: str = DEFAULT_SHIP, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Gold rows of one ship (exact id) on one UTC day, repeats kept."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return gold.where(
        (F.col("event_date") == F.lit(day))
        & (F.col("device_id") == F.lit(ship))
        & (F.col("datetime") >= ntz_literal(start))
        & (F.col("datetime") < ntz_literal(end))
    )


def day_rows(gold: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return gold.where(
        (F.col("event_date") == F.lit(day))
        & (F.col("datetime") >= ntz_literal(start))
        & (F.col("datetime") < ntz_literal(end))
    )


def total_ships(gold: DataFrame) -> DataFrame:
    """Distinct non-null device ids (exact comparison)."""
    return gold.agg(F.count_distinct("device_id").alias("total_ships"))


def hourly_avg_speed(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.hour("datetime").alias("hour"))
        .agg(F.avg("speed_over_ground_d").alias("avg_speed"))
        .orderBy("hour")
    )


def ship_hourly_avg_speed(gold: DataFrame, ship: str = DEFAULT_SHIP, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Mean speed per hour of one ship's day; empty hours are absent."""
    return hourly_avg_speed(ship_day_rows(gold, ship, day))


def fleet_hourly_avg_speed(gold: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Mean speed per hour of one day over all ships."""
    return hourly_avg_speed(day_rows(gold, day))


def ship_daily_wind_range(gold: DataFrame, ship: str = DEFAULT_SHIP) -> DataFrame:
    """Daily extremes of matched wind speed along one ship's route."""
    return (
        gold.where((F.col("device_id") == F.lit(ship)) & F.col("wind_spd").isNotNull())
        .groupBy(_day().alias("day"))
        .agg(F.max("wind_spd").alias("max_wind_spd"), F.min("wind_spd").alias("min_wind_spd"))
        .orderBy("day")
    )


def ship_route_weather(gold: DataFrame, ship: str = DEFAULT_SHIP, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct weather conditions met along one ship's route on one day."""
    return ship_day_rows(gold, ship, day).select(*ROUTE_WEATHER_COLUMNS).distinct()


def fleet_ship_hourly_avg_speed(gold: DataFrame) -> DataFrame:
    """Mean speed and message count per ship, day and hour."""
    return gold.groupBy(
        "device_id", _day().alias("day"), F.hour("datetime").alias("hour")
    ).agg(F.avg("speed_over_ground_d").alias("avg_speed"), F.count(F.lit(1)).alias("messages"))


def fleet_daily_wind_range(gold: DataFrame) -> DataFrame:
    """Daily matched wind extremes per ship."""
    return (
        gold.where(F.col("wind_spd").isNotNull())
        .groupBy("device_id", _day().alias("day"))
        .agg(F.max("wind_spd").alias("max_wind_spd"), F.min("wind_spd").alias("min_wind_spd"))
    )


def fleet_route_weather(gold: DataFrame) -> DataFrame:
    """Distinct weather conditions per ship and day over the whole table."""
    return gold.select("device_id", _day().alias("day"), *ROUTE_WEATHER_COLUMNS).distinct()


def daily_ship_counts(gold: DataFrame) -> DataFrame:
    """Active ships and messages per day."""
    return gold.groupBy(_day().alias("day")).agg(
        F.count_distinct("device_id").alias("ships"), F.count(F.lit(1)).alias("messages")
    )


def approx_daily_ship_counts(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ships per day estimated with HyperLogLog++ (relative error ``rsd``).

    The sketch is merged map-side, so each day costs a few kilobytes of
    shuffle however many messages it has.
    """
    return gold.groupBy(_day().alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("ships_estimate")
    )


def cell_message_density(gold: DataFrame) -> DataFrame:
    return gold.groupBy("lat", "lon", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("device_id").alias("ships")
    )


def cell_weather_coverage(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("messages"), F.count("station_id").alias("matched"))
        .withColumn("match_share", F.col("matched") / F.col("messages"))
    )


def ship_daily_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("device_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.avg("speed_over_ground_d").alias("avg_speed"),
        F.max("speed_over_ground_d").alias("max_speed"),
        F.min("wind_spd").alias("min_wind_spd"),
        F.max("wind_spd").alias("max_wind_spd"),
    )


def weather_condition(description: Column) -> Column:
    """A description folded for grouping: surrounding blanks removed, lower case."""
    return F.lower(F.regexp_replace(description, r"^\s+|\s+$", ""))


def speed_by_weather(gold: DataFrame) -> DataFrame:
    return gold.groupBy(weather_condition(F.col("weather_description")).alias("condition")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("speed_over_ground_d").alias("avg_speed")
    )


def match_gap_stats(cells: DataFrame, nearest: DataFrame) -> DataFrame:
    """Gap statistics per cell of matched messages.

    Messages are first counted per (cell, time), so the join with the nearest
    observation table works on distinct keys, and the statistics are weighted
    by those counts.
    """
    counted = cells.groupBy("lat", "lon", "datetime").agg(F.count(F.lit(1)).alias("_n"))
    gap = F.abs(F.col("gap_seconds"))
    return (
        counted.join(nearest.where(F.col("station_id").isNotNull()), ["lat", "lon", "datetime"])
        .groupBy("lat", "lon")
        .agg(
            F.sum("_n").alias("matched"),
            (F.sum(gap * F.col("_n")) / F.sum("_n")).alias("avg_abs_gap_seconds"),
            F.max(gap).alias("max_abs_gap_seconds"),
            F.sum(F.when(gap > 10800, F.col("_n")).otherwise(0)).alias("over_3h"),
        )
    )


def _gold_cte(select: str) -> str:
    return f"WITH gold AS ({GOLD_SQL}) {select}"


_DAY = "DATE '2019-02-13'"

# Reference SQL (DuckDB) of the metrics, each over the reference gold.
TOTAL_SHIPS_SQL = _gold_cte("SELECT count(DISTINCT device_id) AS total_ships FROM gold")
SHIP_HOURLY_AVG_SPEED_SQL = _gold_cte(
    "SELECT CAST(hour(datetime) AS INTEGER) AS hour, avg(speed_over_ground_d) AS avg_speed FROM gold "
    f"WHERE device_id = '{DEFAULT_SHIP}' AND CAST(datetime AS DATE) = {_DAY} GROUP BY 1"
)
FLEET_HOURLY_AVG_SPEED_SQL = _gold_cte(
    "SELECT CAST(hour(datetime) AS INTEGER) AS hour, avg(speed_over_ground_d) AS avg_speed FROM gold "
    f"WHERE CAST(datetime AS DATE) = {_DAY} GROUP BY 1"
)
SHIP_DAILY_WIND_RANGE_SQL = _gold_cte(
    "SELECT CAST(datetime AS DATE) AS day, max(wind_spd) AS max_wind_spd, "
    f"min(wind_spd) AS min_wind_spd FROM gold WHERE device_id = '{DEFAULT_SHIP}' "
    "AND wind_spd IS NOT NULL GROUP BY 1"
)
SHIP_ROUTE_WEATHER_SQL = _gold_cte(
    "SELECT DISTINCT " + ", ".join(ROUTE_WEATHER_COLUMNS) + " FROM gold "
    f"WHERE device_id = '{DEFAULT_SHIP}' AND CAST(datetime AS DATE) = {_DAY}"
)
SHIP_DAY_FILTER_SQL = _gold_cte(
    f"SELECT * FROM gold WHERE device_id = '{DEFAULT_SHIP}' AND CAST(datetime AS DATE) = {_DAY}"
)
FLEET_SHIP_HOURLY_AVG_SPEED_SQL = _gold_cte(
    "SELECT device_id, CAST(datetime AS DATE) AS day, CAST(hour(datetime) AS INTEGER) AS hour, "
    "avg(speed_over_ground_d) AS avg_speed, count(*) AS messages FROM gold GROUP BY 1, 2, 3"
)
FLEET_DAILY_WIND_RANGE_SQL = _gold_cte(
    "SELECT device_id, CAST(datetime AS DATE) AS day, max(wind_spd) AS max_wind_spd, "
    "min(wind_spd) AS min_wind_spd FROM gold WHERE wind_spd IS NOT NULL GROUP BY 1, 2"
)
FLEET_ROUTE_WEATHER_SQL = _gold_cte(
    "SELECT DISTINCT device_id, CAST(datetime AS DATE) AS day, "
    + ", ".join(ROUTE_WEATHER_COLUMNS) + " FROM gold"
)
DAILY_SHIP_COUNTS_SQL = _gold_cte(
    "SELECT CAST(datetime AS DATE) AS day, count(DISTINCT device_id) AS ships, "
    "count(*) AS messages FROM gold GROUP BY 1"
)
CELL_MESSAGE_DENSITY_SQL = _gold_cte(
    "SELECT lat, lon, CAST(datetime AS DATE) AS day, count(*) AS messages, "
    "count(DISTINCT device_id) AS ships FROM gold GROUP BY 1, 2, 3"
)
CELL_WEATHER_COVERAGE_SQL = _gold_cte(
    "SELECT lat, lon, count(*) AS messages, count(station_id) AS matched, "
    "count(station_id) / count(*) AS match_share FROM gold GROUP BY 1, 2"
)
SHIP_DAILY_SUMMARY_SQL = _gold_cte(
    "SELECT device_id, CAST(datetime AS DATE) AS day, count(*) AS messages, "
    "min(datetime) AS first_time, max(datetime) AS last_time, avg(speed_over_ground_d) AS avg_speed, "
    "max(speed_over_ground_d) AS max_speed, min(wind_spd) AS min_wind_spd, "
    "max(wind_spd) AS max_wind_spd FROM gold GROUP BY 1, 2"
)
SPEED_BY_WEATHER_SQL = _gold_cte(
    "SELECT lower(regexp_replace(weather_description, '^\\s+|\\s+$', '', 'g')) AS condition, "
    "count(*) AS messages, avg(speed_over_ground_d) AS avg_speed FROM gold GROUP BY 1"
)
MATCH_GAP_STATS_SQL = (
    f"WITH n AS ({NEAREST_OBSERVATION_SQL}), c AS (SELECT TRY_CAST(trunc(latitude) AS INTEGER) AS lat, "
    f"TRY_CAST(trunc(longitude) AS INTEGER) AS lon, datetime FROM ({SILVER_SQL})) "
    "SELECT lat, lon, count(*) AS matched, avg(abs(gap_seconds)) AS avg_abs_gap_seconds, "
    "max(abs(gap_seconds)) AS max_abs_gap_seconds, "
    "count(*) FILTER (WHERE abs(gap_seconds) > 10800) AS over_3h "
    "FROM c JOIN n USING (lat, lon, datetime) WHERE n.station_id IS NOT NULL GROUP BY lat, lon"
)

# Reference SQL (DuckDB) of the per-hour fleet speed over all silver rows.
HOURLY_FLEET_SPEED_SQL = (
    "SELECT date_trunc('hour', datetime) AS window_start, "
    "date_trunc('hour', datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS messages, "
    f"avg(speed_over_ground_d) AS avg_speed FROM ({SILVER_SQL}) GROUP BY 1, 2"
)


def cell_daily_traffic_weather(gold: DataFrame, observations: DataFrame) -> DataFrame:
    """Per cell and day with messages: traffic beside the cell's pooled weather.

    Both sides are aggregated to one row per (cell, day) before they meet, so
    the join moves two small tables, never messages.
    """
    traffic = gold.groupBy("lat", "lon", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("device_id").alias("ships")
    )
    weather = (
        observations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", F.to_date("obs_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.max("wind_spd").alias("max_wind_spd"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
    )
    return traffic.join(weather, ["lat", "lon", "day"], "left").select(
        "lat", "lon", "day", "messages", "ships",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "max_wind_spd", "min_temp", "max_temp",
    )


CELL_DAILY_TRAFFIC_WEATHER_SQL = (
    f"WITH gold AS ({GOLD_SQL}), o AS ({CURRENT_OBSERVATIONS_SQL}), "
    "t AS (SELECT lat, lon, CAST(datetime AS DATE) AS day, count(*) AS messages, "
    "count(DISTINCT device_id) AS ships FROM gold GROUP BY 1, 2, 3), "
    "w AS (SELECT lat, lon, CAST(obs_time AS DATE) AS day, count(*) AS observations, "
    "max(wind_spd) AS max_wind_spd, min(temp) AS min_temp, max(temp) AS max_temp FROM o "
    "WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT t.lat, t.lon, t.day, t.messages, t.ships, coalesce(w.observations, 0) AS observations, "
    "w.max_wind_spd, w.min_temp, w.max_temp FROM t LEFT JOIN w "
    "ON t.lat = w.lat AND t.lon = w.lon AND t.day = w.day"
)
