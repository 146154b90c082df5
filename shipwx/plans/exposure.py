"""Ships and bad weather: storms, the time sailed in strong wind, and weather from afar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.functions import epoch_micros, hour_start
from shipwx.operators import nearest_asof_join
from shipwx.operators.components import connected_components
from shipwx.operators.nearby import on_earth, with_nearest_site
from shipwx.operators.sequences import time_slot, with_neighbours
from shipwx.plans.encounters import SIGNED_SILVER_SQL, km_between_sql
from shipwx.plans.gold import GOLD_SIGNED_SQL, GOLD_SQL
from shipwx.plans.messages import with_cells
from shipwx.plans.weather import CURRENT_OBSERVATIONS_SQL, WEATHER_CLEAN_SQL
from shipwx.plans.weather_reports import CELL_HOURLY_WEATHER_SQL

#: Wind speed from which a breeze is strong, in metres a second.
STRONG_WIND = 10.8
SILENCE_SECONDS = 30 * 60
_DAY = 86_400_000_000


def storm_events(cell_hours: DataFrame, silver: DataFrame, strong_wind: float = STRONG_WIND) -> DataFrame:
    """Storms: windy cells and hours that touch, with their extent and the ships caught in them.

    ``cell_hours`` has the highest wind per cell and hour. Two windy ones touch
    if latitude, longitude and hour each differ by at most one. A storm is all
    that such links connect; it is named by its first cell and hour.
    """
    key = ["obs_time", "lat", "lon"]
    windy = cell_hours.where(F.col("max_wind_spd") > strong_wind).select(
        *key, "max_wind_spd", F.struct(*key).alias("node")
    )
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (
        windy.select("node", F.col("obs_time").alias("t"), F.col("lat").alias("y"), F.col("lon").alias("x"))
        .withColumn("hours", F.explode(near))
        .withColumn("north", F.explode(near))
        .withColumn("east", F.explode(near))
        # Each pair of neighbours is linked from its first one.
        .where("hours > 0 OR (hours = 0 AND (north > 0 OR (north = 0 AND east > 0)))")
        .select(
            F.col("node").alias("a"),
            (F.col("t") + F.make_dt_interval(hours=F.col("hours"))).alias("obs_time"),
            (F.col("y") + F.col("north")).alias("lat"),
            (F.col("x") + F.col("east")).alias("lon"),
        )
    )
    edges = around.join(windy.select(*key, F.col("node").alias("b")), key).select("a", "b")
    storms = windy.join(connected_components(edges), "node", "left").withColumn("storm", F.coalesce("component", "node"))
    met = (
        with_cells(silver, signed=True)
        .groupBy(hour_start(F.col("datetime")).alias("obs_time"), "lat", "lon", "device_id")
        .agg(F.count(F.lit(1)).alias("messages"))
        .join(storms.select(*key, "storm"), key)
        .groupBy("storm")
        .agg(F.sum("messages").alias("messages"), F.count_distinct("device_id").alias("ships"))
    )
    extent = storms.groupBy("storm").agg(
        F.max("obs_time").alias("end_time"),
        F.count(F.lit(1)).alias("cell_hours"),
        F.count_distinct("lat", "lon").alias("cells"),
        F.max("max_wind_spd").alias("max_wind_spd"),
    )
    return extent.join(met, "storm", "left").select(
        F.col("storm.obs_time").alias("start_time"),
        F.col("storm.lat").alias("start_lat"),
        F.col("storm.lon").alias("start_lon"),
        "end_time",
        "cell_hours",
        "cells",
        "max_wind_spd",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("ships", F.lit(0)).alias("ships"),
    )


def weather_exposure(
    gold: DataFrame, strong_wind: float = STRONG_WIND, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Per ship and day, the seconds sailed, those in wind above ``strong_wind``, and those without a wind value.

    Time runs from each distinct message time of a ship to its next, if that
    comes within ``silence_seconds``. It counts as sailed if any row at its
    start moves, with the highest wind of the moving rows, and is split at
    midnight.
    """
    moves = F.col("speed_over_ground_d") > 0
    times = (
        gold.where("device_id IS NOT NULL")
        .groupBy("device_id", "datetime")
        .agg(F.coalesce(F.max(moves), F.lit(False)).alias("sails"), F.max(F.when(moves, F.col("wind_spd"))).alias("wind"))
        .withColumns({"t": epoch_micros(F.col("datetime")), "slot": time_slot(F.col("datetime"))})
    )
    stretch = with_neighbours(times, ["device_id"], ["datetime"], "slot", ["t"]).withColumn("until", F.col("next.t"))
    day = F.col("day_number") * _DAY
    seconds = (F.least(F.col("until"), day + _DAY) - F.greatest(F.col("t"), day)) / 1_000_000
    whole_days = F.sequence(F.floor(F.col("t") / _DAY), F.floor((F.col("until") - 1) / _DAY))
    parts = (
        stretch.where(F.col("sails") & (F.col("until") - F.col("t") <= silence_seconds * 1_000_000))
        .select("device_id", "t", "until", "wind", F.explode(whole_days).alias("day_number"))
        .withColumn("seconds", seconds)
    )

    def total(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("seconds"))), F.lit(0.0))

    return parts.groupBy("device_id", F.date_from_unix_date(F.col("day_number").cast("int")).alias("day")).agg(
        total().alias("sailed_seconds"),
        total(F.col("wind") > strong_wind).alias("exposed_seconds"),
        total(F.col("wind").isNull()).alias("unknown_seconds"),
    )


def station_positions(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Where each station with current observations lies: its latest usable position."""
    number = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
    lat, lon = (
        F.when(F.col(c).rlike(number), F.trim(c).try_cast("double")) for c in ("station_lat", "station_lon")
    )
    latest = F.struct("received_at", "file_id", -F.col("lat"), -F.col("lon"))
    return (
        clean.select("station_id", "received_at", "file_id", lat.alias("lat"), lon.alias("lon"))
        .where(on_earth(F.col("lat"), F.col("lon")))
        .groupBy("station_id")
        .agg(F.max_by(F.struct("lat", "lon"), latest).alias("place"))
        .join(current.select("station_id").distinct(), "station_id", "left_semi")
        .select("station_id", "place.*")
    )


def weather_from_nearest_station(unmatched: DataFrame, stations: DataFrame, current: DataFrame) -> DataFrame:
    """Give each message the observation nearest in time of the station nearest to the ship.

    ``unmatched`` are gold rows with hemisphere-signed positions, ``stations``
    what ``station_positions`` returns. Weather is null for positions out of
    range and where there is no station. One row per message, repeats kept.
    """
    values = ["temp", "wind_spd", "rh", "weather_description", "city_name", "timezone"]
    message = ["device_id", "datetime", "latitude", "longitude"]
    near = with_nearest_site(unmatched.select(*message), stations, "latitude", "longitude", "station_id")
    observed = current.select("station_id", "obs_time", *values)
    joined = nearest_asof_join(near, observed, ["station_id"], "datetime", "obs_time")
    return joined.select(*message, "station_id", "distance_km", "obs_time", *values)


# Reference SQL (DuckDB) of the storms. Each windy cell and hour takes the first one it is linked with, step by step.
STORM_EVENTS_SQL = (
    "WITH RECURSIVE c AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY obs_time, lat, lon) AS n "
    f"FROM ({CELL_HOURLY_WEATHER_SQL}) WHERE max_wind_spd > 10.8), "
    "e AS MATERIALIZED (SELECT a.n AS a, b.n AS b FROM c a JOIN c b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND b.lon BETWEEN "
    "a.lon - 1 AND a.lon + 1 AND b.obs_time BETWEEN a.obs_time - INTERVAL 1 HOUR AND a.obs_time + INTERVAL 1 HOUR), "
    "r AS (SELECT n AS a, n AS b FROM c UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a), "
    "s AS MATERIALIZED (SELECT c.*, m.storm FROM c JOIN (SELECT b AS n, min(a) AS storm FROM r GROUP BY b) m USING (n)), "
    "k AS (SELECT s.storm, count(*) AS messages, count(DISTINCT device_id) AS ships FROM "
    "(SELECT *, TRY_CAST(trunc(latitude) AS INTEGER) AS lat, TRY_CAST(trunc(longitude) AS INTEGER) AS lon "
    f"FROM ({SIGNED_SILVER_SQL})) v JOIN s ON v.lat = s.lat AND v.lon = s.lon AND date_trunc('hour', v.datetime) = s.obs_time "
    "GROUP BY 1) "
    "SELECT f.obs_time AS start_time, f.lat AS start_lat, f.lon AS start_lon, max(s.obs_time) AS end_time, "
    "count(*) AS cell_hours, count(DISTINCT (s.lat, s.lon)) AS cells, max(s.max_wind_spd) AS max_wind_spd, "
    "coalesce(any_value(k.messages), 0) AS messages, coalesce(any_value(k.ships), 0) AS ships "
    "FROM s JOIN c f ON f.n = s.storm LEFT JOIN k ON k.storm = s.storm GROUP BY 1, 2, 3"
)

# Reference SQL (DuckDB) of the time sailed in strong wind; stretches of half an hour cross midnight once at most.
SHIP_WEATHER_EXPOSURE_SQL = (
    "WITH t AS (SELECT device_id, datetime, bool_or(speed_over_ground_d > 0) AS sails, "
    f"max(wind_spd) FILTER (WHERE speed_over_ground_d > 0) AS wind FROM ({GOLD_SQL}) WHERE device_id IS NOT NULL GROUP BY 1, 2), "
    "n AS (SELECT *, lead(datetime) OVER (PARTITION BY device_id ORDER BY datetime) AS until FROM t), "
    "p AS (SELECT device_id, wind, datetime AS a, until AS b FROM n WHERE sails AND epoch_us(until) - epoch_us(datetime) "
    "<= 1800000000), "
    "d AS (SELECT device_id, wind, a, least(b, date_trunc('day', a) + INTERVAL 1 DAY) AS b FROM p UNION ALL "
    "SELECT device_id, wind, date_trunc('day', b), b FROM p WHERE b > date_trunc('day', a) + INTERVAL 1 DAY), "
    "s AS (SELECT *, (epoch_us(b) - epoch_us(a)) / 1e6 AS seconds FROM d) "
    "SELECT device_id, CAST(a AS DATE) AS day, sum(seconds) AS sailed_seconds, "
    "coalesce(sum(seconds) FILTER (WHERE wind > 10.8), 0) AS exposed_seconds, "
    "coalesce(sum(seconds) FILTER (WHERE wind IS NULL), 0) AS unknown_seconds FROM s GROUP BY 1, 2"
)

# Reference SQL (DuckDB) of the weather of the nearest station, by measuring the way to every station.
UNMATCHED_MESSAGE_WEATHER_SQL = (
    "WITH g AS (SELECT device_id, datetime, latitude, longitude, row_number() OVER () AS n "
    f"FROM ({GOLD_SIGNED_SQL}) WHERE station_id IS NULL), "
    f"o AS MATERIALIZED ({CURRENT_OBSERVATIONS_SQL}), "
    "s AS (SELECT station_id, TRY_CAST(station_lat AS DOUBLE) AS lat, TRY_CAST(station_lon AS DOUBLE) AS lon "
    f"FROM ({WEATHER_CLEAN_SQL}) WHERE station_id IN (SELECT station_id FROM o) "
    "AND TRY_CAST(station_lat AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(station_lon AS DOUBLE) BETWEEN -180 AND 180 "
    "QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY received_at DESC, file_id DESC, lat, lon) = 1), "
    f"d AS (SELECT g.n, g.datetime, s.station_id, {km_between_sql('latitude', 'longitude', 'lat', 'lon')} AS distance_km "
    "FROM g JOIN s ON g.latitude BETWEEN -90 AND 90 AND g.longitude BETWEEN -180 AND 180 "
    "QUALIFY row_number() OVER (PARTITION BY g.n ORDER BY distance_km, s.station_id) = 1), "
    "m AS (SELECT d.n, d.distance_km, o.* FROM d JOIN o USING (station_id) QUALIFY row_number() OVER (PARTITION BY d.n "
    "ORDER BY abs(epoch_us(d.datetime) - epoch_us(o.obs_time)), o.obs_time) = 1) "
    "SELECT g.device_id, g.datetime, g.latitude, g.longitude, m.station_id, m.distance_km, m.obs_time, m.temp, m.wind_spd, "
    "m.rh, m.weather_description, m.city_name, m.timezone FROM g LEFT JOIN m USING (n)"
)
