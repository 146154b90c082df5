"""Joins on nearness over the Earth's surface, as equi-joins on grid cells.

The sphere is cut into bands of equal latitude and each band into cells of
about equal width, fewer towards the poles. One side of a join is placed in
its own cell, the other in every cell that lies within reach. Longitudes wrap,
so the 180th meridian and the poles need no special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwx.functions import great_circle_km
from shipwx.functions.geo import EARTH_RADIUS_KM
from shipwx.store import ensure_checkpoint_dir

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
HALF_ROUND_KM = math.pi * EARTH_RADIUS_KM
#: Rows of a table of cells, each with some nearby sites, that is still broadcast.
_BROADCAST_ROWS = 200_000


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether a position is given and within the ranges of latitude and longitude."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _bands(height: float) -> int:
    return max(1, math.ceil(180 / height))


def _columns_in(band: Column, height: float) -> Column:
    """Number of cells in a band."""
    middle = F.least((band + 0.5) * height - 90, F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(middle)) * (360 / height)), F.lit(1)).cast("long")


def _cell(band: Column, column: Column) -> Column:
    return band * (1 << 31) + column


def own_cell(lat: Column, lon: Column, height: float) -> Column:
    """Number of the cell that holds a position, in a grid of ``height`` degrees."""
    band = F.least(F.floor((lat + 90) / height), F.lit(_bands(height) - 1)).cast("long")
    n = _columns_in(band, height)
    return _cell(band, F.pmod(F.floor((lon + 180) / 360 * n).cast("long"), n))


def cells_within(df: DataFrame, lat: str, lon: str, km: float, height: float, out: str = "_cell") -> DataFrame:
    """One row for each row of ``df`` and cell that holds some point at most ``km`` away from it."""
    reach = km / KM_PER_DEGREE * (1 + 1e-9) + 1e-9
    last = _bands(height) - 1

    def band_at(degrees: Column) -> Column:
        return F.least(F.greatest(F.floor((degrees + 90) / height), F.lit(0)), F.lit(last)).cast("long")

    banded = df.withColumn("_band", F.explode(F.sequence(band_at(F.col(lat) - reach), band_at(F.col(lat) + reach))))
    n = F.col("_columns")
    if reach < 90:
        ratio = F.lit(math.sin(math.radians(reach))) / F.cos(F.radians(lat))
        # Around a pole all longitudes are within reach.
        side = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-9).otherwise(180.0)
    else:
        side = F.lit(180.0)
    first = F.floor((F.col(lon) + 180 - side) / 360 * n).cast("long")
    upto = F.floor((F.col(lon) + 180 + side) / 360 * n).cast("long")
    columns = F.sequence(first, F.least(upto, first + n - 1))
    return (
        banded.withColumn("_columns", _columns_in(F.col("_band"), height))
        .withColumn("_column", F.explode(columns))
        .withColumn(out, _cell(F.col("_band"), F.pmod("_column", n)))
        .drop("_band", "_columns", "_column")
    )


def nearby_sites(places: DataFrame, sites: DataFrame, spread_km: float, first_reach_km: float = 250.0) -> DataFrame:
    """``places`` with ``sites``: an array that holds the nearest site of every point around a place.

    Both have ``lat`` and ``lon``; points lie at most ``spread_km`` from their
    place. The nearest site of such a point is at most twice that farther from
    the place than the place's own nearest site, so the array has no others.
    Places whose sites are not settled within reach are searched again four
    times as far, at last around the whole Earth. Without sites the result is empty.
    """
    ensure_checkpoint_dir(places.sparkSession)
    columns, reach, settled = places.columns, first_reach_km, None
    site = F.struct(*[F.col(c) for c in sites.columns])
    while True:
        height = min(2 * reach / KM_PER_DEGREE, 180.0)
        homes = sites.select(site.alias("_site"), own_cell(F.col("lat"), F.col("lon"), height).alias("_cell"))
        pairs = cells_within(places, "lat", "lon", reach, height).join(homes, "_cell")
        away = great_circle_km(F.col("lat"), F.col("lon"), F.col("_site.lat"), F.col("_site.lon"))
        near = pairs.withColumn("_km", away).where(F.col("_km") <= reach * (1 + 1e-9) + 1e-6)
        limit = F.col("_least") + 2 * spread_km
        found = (
            near.groupBy(*columns)
            .agg(F.min("_km").alias("_least"), F.collect_list(F.struct("_km", "_site")).alias("_all"))
            .where((limit <= reach) | F.lit(reach >= HALF_ROUND_KM))
            .select(
                *columns,
                F.transform(F.filter("_all", lambda s: s["_km"] <= limit + 1e-6), lambda s: s["_site"]).alias("sites"),
            )
            .checkpoint()
        )
        settled = found if settled is None else settled.unionByName(found)
        places = places.join(found.select(*columns), columns, "left_anti").checkpoint()
        if reach >= HALF_ROUND_KM or places.isEmpty():
            return settled
        reach = min(reach * 4, HALF_ROUND_KM)


def with_nearest_site(
    points: DataFrame, sites: DataFrame, lat: str, lon: str, site_id: str, cell_degrees: float = 0.25
) -> DataFrame:
    """Add the ``site_id`` of the site nearest to each point, and ``distance_km``.

    ``sites`` has ``site_id``, ``lat`` and ``lon``, all within range. Ties go
    to the lowest id. Both new columns are null for points out of range and
    when there are no sites. Only the cells that hold points are searched;
    points then choose among their cell's few sites, each where it lies.
    """
    cells = {"_row": F.floor(F.col(lat) / cell_degrees), "_side": F.floor(F.col(lon) / cell_degrees)}
    valid = on_earth(F.col(lat), F.col(lon))
    placed = points.withColumns({name: F.when(valid, cell) for name, cell in cells.items()})
    middles = placed.where("_row IS NOT NULL").select("_row", "_side").distinct().select(
        "_row",
        "_side",
        F.least((F.col("_row") + 0.5) * cell_degrees, F.lit(90.0)).alias("lat"),
        ((F.col("_side") + 0.5) * cell_degrees).alias("lon"),
    )
    # From the middle to any point of a cell: half its height, then half its width at most.
    near = nearby_sites(middles, sites, spread_km=cell_degrees * KM_PER_DEGREE).select("_row", "_side", "sites")
    if near.count() <= _BROADCAST_ROWS:
        near = F.broadcast(near)
    nearest = F.array_min(
        F.transform(
            "sites",
            lambda s: F.struct(
                great_circle_km(F.col(lat), F.col(lon), s["lat"], s["lon"]).alias("km"), s[site_id].alias("id")
            ),
        )
    )
    return (
        placed.join(near, ["_row", "_side"], "left")
        .withColumn("_nearest", nearest)
        .select(*points.columns, F.col("_nearest.id").alias(site_id), F.col("_nearest.km").alias("distance_km"))
    )
