"""Ship tracks: positions, distances, segments, stops and cell moves.

All work over one ship's ordered messages goes through the skew-safe
operators of ``shipwx.operators.sequences``: windows are partitioned by ship
and ten-minute slot, and only a small per-ship-slot table crosses slot
boundaries, so even a ship sending a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwx.functions import great_circle_km, hour_start
from shipwx.operators.sequences import time_slot, with_previous
from shipwx.plans.messages import SILVER_SQL
from shipwx.plans.gold import GOLD_SQL

SHIP = ["device_id"]
SEGMENT_GAP_SECONDS = 30 * 60
MOORED_MIN_SECONDS = 60 * 60


SLOT_SECONDS = 600


def _ships(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull()).withColumns(
        {"_day": F.to_date("datetime"), "_slot": time_slot(F.col("datetime"), SLOT_SECONDS)}
    )


def _seconds_between(later: str, earlier: str):
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / 1_000_000


def last_position(silver: DataFrame) -> DataFrame:
    """Latest fix per ship; ties to the greatest message id, then latitude and
    longitude. ``max_by`` aggregates map-side, so a hot ship is cheap."""
    order = F.struct("datetime", "original_message_id", "latitude", "longitude")
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.max_by(
                F.struct("datetime", "latitude", "longitude", "speed_over_ground_d", "true_course"),
                order,
            ).alias("_last")
        )
        .select("device_id", "_last.*")
    )


def hourly_positions(silver: DataFrame) -> DataFrame:
    """The last fix of each ship and hour, with the hour's fix count."""
    order = F.struct("datetime", "original_message_id", "latitude", "longitude")
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id", hour_start(F.col("datetime")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.max_by(F.struct("latitude", "longitude", "speed_over_ground_d"), order).alias("_last"),
        )
        .select("device_id", "hour_start", "fixes", "_last.*")
    )


def daily_distance(silver: DataFrame) -> DataFrame:
    """Great-circle distance per ship and UTC day over consecutive fixes.

    The previous fix comes from the ship's whole sequence (slot-partitioned);
    a step counts only when that fix lies on the same day.
    """
    order = ["datetime", "latitude", "longitude"]
    rows = with_previous(_ships(silver), SHIP, order, "_slot", ["latitude", "longitude", "_day"])
    same_day = F.col("prev__day") == F.col("_day")
    step = F.when(
        same_day,
        great_circle_km(
            F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")
        ),
    )
    return (
        rows.withColumn("_step", step)
        .groupBy("device_id", F.col("_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_km"),
        )
    )


def segment_parts(silver: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """One partial segment per ship and time slot, from one aggregation.

    Messages of one slot, no longer than the gap, belong together whatever
    their order. With the usual gap no slot crosses midnight. ``join_parts`` makes larger
    parts of these, and ``segments_of_parts`` the segments.
    """
    slot = time_slot(F.col("datetime"), min(SLOT_SECONDS, max(gap_seconds, 1)))
    speed = F.col("speed_over_ground_d")
    return (
        silver.where("device_id IS NOT NULL AND datetime IS NOT NULL")
        .groupBy("device_id", slot.alias("_slot"))
        .agg(
            F.min("datetime").alias("start_time"),
            F.max("datetime").alias("end_time"),
            F.count(F.lit(1)).alias("messages"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speeds"),
        )
        .drop("_slot")
    )


def join_parts(parts: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS, within: Sequence[str] = ()) -> DataFrame:
    """Join each ship's parts that overlap or lie no further apart than the gap.

    With ``within``, only parts that agree in these columns are joined.
    """
    keys = ["device_id", *within]
    by_time = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    latest = F.max("end_time").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.timestamp_diff("MICROSECOND", latest, F.col("start_time"))
    opens = F.when(silence <= gap_seconds * 1_000_000, 0).otherwise(1)
    return (
        parts.withColumn("_opens", opens)
        .withColumn("_segment", F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_segment")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *[F.sum(c).alias(c) for c in ("messages", "speed_sum", "speeds")],
        )
        .drop("_segment")
    )


def segments_of_parts(parts: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    return join_parts(parts, gap_seconds).select(
        "device_id", "start_time", "end_time", "messages", F.try_divide("speed_sum", "speeds").alias("avg_speed")
    )


def voyage_segments(silver: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """Segments of each ship's messages split at silences longer than the gap."""
    return segments_of_parts(segment_parts(silver, gap_seconds), gap_seconds)


def merge_parts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` parts by ``event_date``, with those of the ships and days in ``new`` joined with its parts.

    Parts of other ships pass unchanged.
    """
    keys = ["device_id", "event_date"]
    touched = new.select(*keys).distinct()
    joined = join_parts(stored.join(touched, keys, "left_semi").unionByName(new), within=["event_date"])
    return stored.join(touched, keys, "left_anti").unionByName(joined)


def moored_periods(silver: DataFrame, min_seconds: int = MOORED_MIN_SECONDS) -> DataFrame:
    """Maximal runs of zero-speed fixes lasting at least ``min_seconds``.

    Each ship's fixes of a slot are ordered once and become partial runs of
    rest and of motion. Only the first and last run of a slot can go on in
    another one, so the ordered pass along the whole track has two rows a slot.
    """
    order = ["datetime", "speed_over_ground_d", "latitude", "longitude"]
    in_slot = Window.partitionBy("device_id", "_slot").orderBy(*order)
    rest = F.coalesce(F.col("speed_over_ground_d") == 0, F.lit(False))
    fixes = _ships(silver).select("device_id", "_slot", *order, rest.alias("_rest"))
    runs = (
        fixes.withColumn("_turns", F.when(F.lag("_rest").over(in_slot) == F.col("_rest"), 0).otherwise(1))
        .withColumn("_run", F.sum("_turns").over(in_slot))
        .groupBy("device_id", "_slot", "_run", "_rest")
        .agg(
            F.min(F.struct(*order)).alias("_first"),
            F.max("datetime").alias("end_time"),
            F.count(F.lit(1)).alias("fixes"),
        )
    )
    last = F.max("_run").over(Window.partitionBy("device_id", "_slot"))
    # Runs inside a slot are whole; each keeps a part of its own in the pass over the others.
    runs = runs.withColumn("_inside", F.when((F.col("_run") > 1) & (F.col("_run") < last), F.struct("_slot", "_run")))
    along = Window.partitionBy("device_id", "_inside").orderBy("_slot", "_run")
    # Where runs of one slot were left out between two ends, these differ or the next one opens anew.
    follows = (F.lag("_rest").over(along) == F.col("_rest")) & (F.col("_run") == 1)
    return (
        runs.withColumn("_opens", F.when(follows, 0).otherwise(1))
        .withColumn("_period", F.sum("_opens").over(along))
        .where("_rest")
        .groupBy("device_id", "_inside", "_period")
        .agg(F.min("_first").alias("_first"), F.max("end_time").alias("end_time"), F.sum("fixes").alias("fixes"))
        .withColumn("start_time", F.col("_first.datetime"))
        .where(_seconds_between("end_time", "start_time") >= min_seconds)
        .select("device_id", "start_time", "end_time", "fixes", "_first.latitude", "_first.longitude")
    )


def cell_transitions(gold: DataFrame) -> DataFrame:
    """Moves between whole-degree cells across consecutive messages of a ship."""
    order = ["datetime", "latitude", "longitude"]
    rows = with_previous(_ships(gold), SHIP, order, "_slot", ["lat", "lon", "datetime"])
    has_prev = F.col("prev_datetime").isNotNull()
    same_cell = F.col("prev_lat").eqNullSafe(F.col("lat")) & F.col("prev_lon").eqNullSafe(F.col("lon"))
    return (
        rows.where(has_prev & ~same_cell)
        .groupBy(
            F.col("prev_lat").alias("from_lat"),
            F.col("prev_lon").alias("from_lon"),
            F.col("lat").alias("to_lat"),
            F.col("lon").alias("to_lon"),
        )
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("device_id").alias("ships"))
    )


def hourly_speed_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per hour.

    ``percentile_approx`` keeps a mergeable quantile summary per hour whose
    rank error is at most ``1/accuracy`` of the hour's rows.
    """
    q = F.percentile_approx("speed_over_ground_d", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(hour_start(F.col("datetime")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select(
            "hour_start",
            "messages",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


_SHIP_SILVER = f"SELECT * FROM ({SILVER_SQL}) WHERE device_id IS NOT NULL"

# Reference SQL (DuckDB) of the track reports, with plain per-ship windows.
SHIP_LAST_POSITION_SQL = (
    "SELECT device_id, datetime, latitude, longitude, speed_over_ground_d, true_course "
    f"FROM ({_SHIP_SILVER}) QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "
    "datetime DESC, original_message_id DESC NULLS LAST, latitude DESC NULLS LAST, "
    "longitude DESC NULLS LAST) = 1"
)
SHIP_HOURLY_POSITIONS_SQL = (
    "SELECT device_id, date_trunc('hour', datetime) AS hour_start, "
    "count(*) OVER (PARTITION BY device_id, date_trunc('hour', datetime)) AS fixes, "
    f"latitude, longitude, speed_over_ground_d FROM ({_SHIP_SILVER}) "
    "QUALIFY row_number() OVER (PARTITION BY device_id, date_trunc('hour', datetime) ORDER BY "
    "datetime DESC, original_message_id DESC NULLS LAST, latitude DESC NULLS LAST, "
    "longitude DESC NULLS LAST) = 1"
)
SHIP_DAILY_DISTANCE_SQL = (
    "WITH s AS (SELECT device_id, CAST(datetime AS DATE) AS day, latitude, longitude, "
    "lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon "
    f"FROM ({_SHIP_SILVER}) WINDOW w AS (PARTITION BY device_id, CAST(datetime AS DATE) "
    "ORDER BY datetime, latitude, longitude)) "
    "SELECT device_id, day, count(*) AS fixes, coalesce(sum(2 * 6371.0088 * asin(CASE WHEN r > 1 "
    "THEN 1.0 ELSE r END)), 0.0) AS distance_km FROM (SELECT *, sqrt("
    "pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * "
    "pow(sin(radians(longitude - plon) / 2), 2)) AS r FROM s) GROUP BY 1, 2"
)
VOYAGE_SEGMENTS_SQL = (
    "WITH s AS (SELECT *, CASE WHEN lag(datetime) OVER w IS NULL OR epoch_us(datetime) - "
    "epoch_us(lag(datetime) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens "
    f"FROM ({_SHIP_SILVER}) WINDOW w AS (PARTITION BY device_id ORDER BY datetime, latitude, "
    "longitude)), g AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY datetime, "
    "latitude, longitude ROWS UNBOUNDED PRECEDING) AS seg FROM s) "
    "SELECT device_id, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS messages, "
    "avg(speed_over_ground_d) AS avg_speed FROM g GROUP BY device_id, seg"
)
MOORED_PERIODS_SQL = (
    "WITH s AS (SELECT *, CASE WHEN speed_over_ground_d = 0 AND coalesce(lag(speed_over_ground_d) "
    "OVER w <> 0, true) THEN 1 ELSE 0 END AS opens FROM "
    f"({_SHIP_SILVER}) WINDOW w AS (PARTITION BY device_id ORDER BY datetime, speed_over_ground_d, "
    "latitude, longitude)), g AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY "
    "datetime, speed_over_ground_d, latitude, longitude ROWS UNBOUNDED PRECEDING) AS run FROM s) "
    "SELECT device_id, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS fixes, "
    "arg_min(latitude, (datetime, speed_over_ground_d, latitude, longitude)) AS latitude, "
    "arg_min(longitude, (datetime, speed_over_ground_d, latitude, longitude)) AS longitude "
    "FROM g WHERE speed_over_ground_d = 0 GROUP BY device_id, run "
    "HAVING epoch_us(max(datetime)) - epoch_us(min(datetime)) >= 3600000000"
)
SHIP_CELL_TRANSITIONS_SQL = (
    "WITH s AS (SELECT device_id, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, "
    f"row_number() OVER w AS rn FROM ({GOLD_SQL}) WHERE device_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY device_id ORDER BY datetime, latitude, longitude)) "
    "SELECT plat AS from_lat, plon AS from_lon, lat AS to_lat, lon AS to_lon, count(*) AS moves, "
    "count(DISTINCT device_id) AS ships FROM s WHERE rn > 1 AND "
    "(plat IS DISTINCT FROM lat OR plon IS DISTINCT FROM lon) GROUP BY 1, 2, 3, 4"
)
