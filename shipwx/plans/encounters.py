"""Where ships cannot have been, and where they came close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwx.functions import epoch_micros, great_circle_km
from shipwx.operators.asof import floor_div
from shipwx.operators.nearby import KM_PER_DEGREE, cells_within, on_earth, own_cell
from shipwx.operators.sequences import time_slot, with_neighbours
from shipwx.plans.messages import SILVER_SQL, with_cells
from shipwx.plans.profile import canonical_device_id

FASTEST_KM_H = 100.0
#: Distance by which two fixes may differ however close in time.
FIX_ERROR_KM = 1.0
ENCOUNTER_KM = 2.0
ENCOUNTER_SECONDS = 600


def implausible_fixes(silver: DataFrame, fastest_km_h: float = FASTEST_KM_H) -> DataFrame:
    """Fixes that their ship cannot have reached from the one before and left for the next.

    A fix is a distinct time and hemisphere-signed position of a ship. Reason
    'range' marks positions that do not exist; they are no neighbours of
    others. Reason 'jump' marks fixes too far from both neighbours to sail
    there at ``fastest_km_h``; the first and last fix of a ship are never
    judged. ``messages`` counts a fix's rows.
    """
    fix = ["device_id", "datetime", "latitude", "longitude"]
    fixes = (
        with_cells(silver, signed=True)
        .where("device_id IS NOT NULL")
        .groupBy(*fix)
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("_real", on_earth(F.col("latitude"), F.col("longitude")))
        # Fixes out of range form slots of their own, so that one pass judges all.
        .withColumn("_slot", time_slot(F.col("datetime")))
    )
    placed = with_neighbours(fixes, ["device_id", "_real"], fix[1:], "_slot", fix[1:])

    def km_to(other: str) -> Column:
        there = F.col(other)
        return F.when(
            F.col("_real"),
            great_circle_km(F.col("latitude"), F.col("longitude"), there["latitude"], there["longitude"]),
        )

    def too_far(km: str, other: str) -> Column:
        hours = F.abs(epoch_micros(F.col("datetime")) - epoch_micros(F.col(other)["datetime"])) / 3_600_000_000
        return F.col(km) > FIX_ERROR_KM + fastest_km_h * hours

    jump = too_far("km_from_previous", "previous") & too_far("km_to_next", "next")
    return (
        placed.withColumns({"km_from_previous": km_to("previous"), "km_to_next": km_to("next")})
        .withColumn("reason", F.when(~F.col("_real"), "range").when(jump, "jump"))
        .where("reason IS NOT NULL")
        .select(*fix, "reason", "km_from_previous", "km_to_next", "messages")
    )


def ship_encounters(
    silver: DataFrame, km: float = ENCOUNTER_KM, seconds: int = ENCOUNTER_SECONDS
) -> DataFrame:
    """Pairs of ships under way that came within ``km`` in ``seconds`` of each other, per day.

    A ship is a device id without surrounding blanks, in lower case. Each fix
    looks for later ones of other ships in the cells and time slots within
    reach, so a busy port compares ships that lie near each other, not all of
    its ships. Partial results per pair and day combine before they are
    shuffled. The day is that of the earlier fix; ``first_time`` is the
    earliest fix of the day's meetings. Repeated rows change nothing.
    """
    width = seconds * 1_000_000
    fixes = (
        with_cells(silver, signed=True)
        .where((F.col("speed_over_ground_d") > 0) & F.col("device_id").isNotNull())
        .where(on_earth(F.col("latitude"), F.col("longitude")))
        .select(
            canonical_device_id(F.col("device_id")).alias("ship"),
            epoch_micros(F.col("datetime")).alias("t"),
            "datetime",
            F.col("latitude").alias("lat"),
            F.col("longitude").alias("lon"),
        )
        .distinct()
    )
    height = 2 * km / KM_PER_DEGREE
    slot = floor_div(F.col("t"), width).cast("long")
    later = fixes.select(
        own_cell(F.col("lat"), F.col("lon"), height).alias("_cell"),
        slot.alias("_slot"),
        *[F.col(c).alias(f"other_{c}") for c in ("ship", "t", "lat", "lon")],
    )
    seeking = cells_within(fixes, "lat", "lon", km, height).withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    wait = F.col("other_t") - F.col("t")
    # Of two fixes at the same time the lower ship looks for the other.
    ahead = (F.col("ship") != F.col("other_ship")) & (wait <= width) & (
        (wait > 0) | ((wait == 0) & (F.col("ship") < F.col("other_ship")))
    )
    away = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    return (
        seeking.join(later, ["_cell", "_slot"])
        .where(ahead)
        .withColumn("_km", away)
        .where(F.col("_km") <= km)
        .groupBy(
            F.least("ship", "other_ship").alias("ship_a"),
            F.greatest("ship", "other_ship").alias("ship_b"),
            F.to_date("datetime").alias("day"),
        )
        .agg(F.min("datetime").alias("first_time"), F.min("_km").alias("closest_km"))
    )


def km_between_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in DuckDB SQL."""
    return (
        f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
        f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


#: Silver with hemisphere-signed positions and whether they exist, in DuckDB SQL.
SIGNED_SILVER_SQL = (
    "SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS on_earth FROM "
    "(SELECT * REPLACE (CASE WHEN upper(latitude_direction) = 'S' THEN -latitude ELSE latitude END AS latitude, "
    f"CASE WHEN upper(longitude_direction) = 'W' THEN -longitude ELSE longitude END AS longitude) FROM ({SILVER_SQL}))"
)

# Reference SQL (DuckDB) of the implausible fixes, with plain windows by ship.
IMPLAUSIBLE_FIXES_SQL = (
    "WITH f AS (SELECT device_id, datetime, latitude, longitude, on_earth, count(*) AS messages "
    f"FROM ({SIGNED_SILVER_SQL}) WHERE device_id IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT *, lag(datetime) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, "
    "lead(datetime) OVER w AS nt, lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon FROM f WHERE on_earth "
    "WINDOW w AS (PARTITION BY device_id ORDER BY datetime, latitude, longitude)), "
    f"k AS (SELECT *, {km_between_sql('plat', 'plon', 'latitude', 'longitude')} AS km_from_previous, "
    f"{km_between_sql('latitude', 'longitude', 'nlat', 'nlon')} AS km_to_next FROM n WHERE pt IS NOT NULL AND nt IS NOT NULL) "
    "SELECT device_id, datetime, latitude, longitude, 'jump' AS reason, km_from_previous, km_to_next, messages FROM k "
    "WHERE km_from_previous > 1 + 100 * epoch(datetime - pt) / 3600 AND km_to_next > 1 + 100 * epoch(nt - datetime) / 3600 "
    "UNION ALL SELECT device_id, datetime, latitude, longitude, 'range', NULL, NULL, messages FROM f WHERE NOT on_earth"
)

# Reference SQL (DuckDB) of the encounters, by comparing all fixes with all later ones.
SHIP_ENCOUNTERS_SQL = (
    "WITH f AS (SELECT DISTINCT lower(regexp_replace(device_id, '^\\s+|\\s+$', '', 'g')) AS ship, datetime, latitude, "
    f"longitude FROM ({SIGNED_SILVER_SQL}) WHERE on_earth AND device_id IS NOT NULL AND speed_over_ground_d > 0), "
    f"p AS (SELECT a.ship AS s, b.ship AS o, a.datetime, {km_between_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} "
    "AS km FROM f a JOIN f b ON b.datetime >= a.datetime AND b.datetime <= a.datetime + INTERVAL 10 MINUTE "
    "WHERE a.ship <> b.ship AND (b.datetime > a.datetime OR a.ship < b.ship)) "
    "SELECT least(s, o) AS ship_a, greatest(s, o) AS ship_b, CAST(datetime AS DATE) AS day, min(datetime) AS first_time, "
    "min(km) AS closest_km FROM p WHERE km <= 2 GROUP BY 1, 2, 3"
)
