"""Silver plus weather to gold.

Every silver row gets the observation of its whole-degree cell nearest in
time (ties to the earlier one, no time limit); rows whose cell has no
observation keep null weather. The observation's own time survives in
``timestamp_utc``; ``datetime`` stays the message's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.operators import nearest_asof_join
from shipwx.plans.messages import SILVER_SQL, with_cells
from shipwx.plans.weather import CURRENT_OBSERVATIONS_SQL, cell_observations
from shipwx.schemas import GOLD_COLUMNS, GOLD_WEATHER_COLUMNS

CELL_KEYS = ["lat", "lon"]


def enrichment_side(observations: DataFrame) -> DataFrame:
    """The right side of the enrichment: one observation per cell and hour."""
    return cell_observations(observations).select(
        *CELL_KEYS, "obs_time", *GOLD_WEATHER_COLUMNS
    )


def build_gold(
    silver: DataFrame,
    observations: DataFrame,
    signed: bool = False,
    bucket_seconds: int = 3600,
    to_store: bool = False,
) -> DataFrame:
    """Gold rows: one per silver row, repeats kept, in the gold column order.

    ``signed`` honours hemisphere letters before cells are taken; by default
    the parsed (unsigned) values are used as they are. With ``to_store``, rows come
    out rebalanced by event_date, ready to be stored by it: they are moved before
    the weather makes them several times as wide.
    """
    cells = with_cells(silver, signed=signed)
    joined = nearest_asof_join(
        cells, enrichment_side(observations), CELL_KEYS, "datetime", "obs_time", bucket_seconds,
        rebalance_by=["event_date"] if to_store else (),
    )
    return joined.select(*GOLD_COLUMNS)


def nearest_observation_per_cell_time(
    silver: DataFrame, observations: DataFrame, bucket_seconds: int = 3600
) -> DataFrame:
    """For each distinct message (cell, time), the nearest observation.

    ``gap_seconds`` is the message time minus the observation time in whole
    seconds, rounded down; all three match columns are null without a match.
    """
    times = with_cells(silver).select(*CELL_KEYS, "datetime")
    right = enrichment_side(observations).select(*CELL_KEYS, "obs_time", "station_id")
    joined = nearest_asof_join(
        times.distinct(), right, CELL_KEYS, "datetime", "obs_time", bucket_seconds, times=times
    )
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("obs_time"), F.col("datetime"))
    gap = F.call_function(
        "div", gap_micros - F.pmod(gap_micros, F.lit(1_000_000)), F.lit(1_000_000)
    )
    return joined.select(
        *CELL_KEYS, "datetime", "station_id", "obs_time", gap.cast("long").alias("gap_seconds")
    )


def _gold_reference_sql(signed: bool) -> str:
    if signed:
        lat = "CASE WHEN upper(latitude_direction) = 'S' THEN -latitude ELSE latitude END"
        lon = "CASE WHEN upper(longitude_direction) = 'W' THEN -longitude ELSE longitude END"
    else:
        lat, lon = "latitude", "longitude"
    weather = ", ".join(f"m.{c}" for c in GOLD_WEATHER_COLUMNS)
    return (
        f"WITH s AS (SELECT * REPLACE ({lat} AS latitude, {lon} AS longitude) FROM ({SILVER_SQL})), "
        "c AS (SELECT *, TRY_CAST(trunc(latitude) AS INTEGER) AS lat, "
        "TRY_CAST(trunc(longitude) AS INTEGER) AS lon FROM s), "
        f"o AS (SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_time ORDER BY station_id) = 1), "
        "k AS (SELECT DISTINCT lat, lon, datetime FROM c), "
        "m AS (SELECT k.lat AS k_lat, k.lon AS k_lon, k.datetime AS k_datetime, o.* FROM k JOIN o "
        "ON k.lat = o.lat AND k.lon = o.lon QUALIFY row_number() OVER (PARTITION BY k.lat, k.lon, "
        "k.datetime ORDER BY abs(epoch_us(k.datetime) - epoch_us(o.obs_time)), o.obs_time) = 1) "
        "SELECT c.device_id, c.datetime, c.address_ip, c.address_port, c.original_message_id, "
        "c.data_status, c.lat, c.latitude_direction, c.lon, c.longitude_direction, "
        "c.speed_over_ground_d, c.true_course, c.ut_date, c.mag_var_d, c.mag_var_dir, "
        f"{weather}, c.latitude, c.longitude, c.event_date "
        "FROM c LEFT JOIN m ON c.lat = m.k_lat AND c.lon = m.k_lon AND c.datetime = m.k_datetime"
    )


# Reference SQL (DuckDB) of gold, matching by brute force: every observation of
# the cell is ranked by distance, then time, and the first is kept.
GOLD_SQL = _gold_reference_sql(signed=False)

# Reference SQL (DuckDB) of gold with hemisphere-signed cells.
GOLD_SIGNED_SQL = _gold_reference_sql(signed=True)

# Reference SQL (DuckDB) of the nearest observation per distinct message cell and time.
NEAREST_OBSERVATION_SQL = (
    f"WITH c AS (SELECT TRY_CAST(trunc(latitude) AS INTEGER) AS lat, "
    f"TRY_CAST(trunc(longitude) AS INTEGER) AS lon, datetime FROM ({SILVER_SQL})), "
    f"o AS (SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_time ORDER BY station_id) = 1), "
    "k AS (SELECT DISTINCT lat, lon, datetime FROM c), "
    "m AS (SELECT k.*, o.station_id, o.obs_time FROM k JOIN o ON k.lat = o.lat AND k.lon = o.lon "
    "QUALIFY row_number() OVER (PARTITION BY k.lat, k.lon, k.datetime "
    "ORDER BY abs(epoch_us(k.datetime) - epoch_us(o.obs_time)), o.obs_time) = 1) "
    "SELECT k.lat, k.lon, k.datetime, m.station_id, m.obs_time, "
    "CAST(floor((epoch_us(k.datetime) - epoch_us(m.obs_time)) / 1000000) AS BIGINT) AS gap_seconds "
    "FROM k LEFT JOIN m ON k.lat = m.lat AND k.lon = m.lon AND k.datetime = m.datetime"
)

# Reference SQL (DuckDB) of the cell of each distinct parsed position.
GRID_CELLS_SQL = (
    "SELECT latitude, longitude, TRY_CAST(trunc(latitude) AS INTEGER) AS lat, "
    f"TRY_CAST(trunc(longitude) AS INTEGER) AS lon FROM (SELECT DISTINCT latitude, longitude "
    f"FROM ({SILVER_SQL}))"
)

# Reference SQL (DuckDB) of gold rows of event days 2019-02-10 to 2019-02-12.
GOLD_DAY_BACKFILL_SQL = (
    f"SELECT * FROM ({GOLD_SQL}) WHERE event_date BETWEEN DATE '2019-02-10' AND DATE '2019-02-12'"
)
