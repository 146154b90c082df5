"""Nearness on the sphere against brute force, also at the poles and the 180th meridian."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from shipwx.operators import nearby
from shipwx.plans import encounters, exposure
from shipwx.schemas import SILVER_SCHEMA

T0 = dt.datetime(2019, 2, 1, 23, 55)


def km_between(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(half)))


def _positions(n, seed):
    """Positions made up for the test: all over the Earth, and many where grids are awkward."""
    rnd = random.Random(seed)
    odd = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (89.99, 170.0), (10.0, 179.999), (10.0, -179.999)]
    near = [(90 - rnd.random() / 10, rnd.uniform(-180, 180)) for _ in range(n // 3)]
    wrap = [(rnd.uniform(-1, 1) / 10, rnd.choice([-1, 1]) * (180 - rnd.random() / 10)) for _ in range(n // 3)]
    return odd + near + wrap + [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(n // 3)]


@pytest.mark.parametrize("km", [2.0, 15.0, 3000.0])
def test_every_pair_within_reach_shares_a_cell_once(spark, km):
    points = _positions(90, 1)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double")
    height = min(2 * km / nearby.KM_PER_DEGREE, 180.0)
    homes = table.select(F.col("id").alias("other"), nearby.own_cell(F.col("lat"), F.col("lon"), height).alias("_cell"))
    pairs = [tuple(r) for r in nearby.cells_within(table, "lat", "lon", km, height).join(homes, "_cell").select("id", "other").collect()]
    assert len(pairs) == len(set(pairs))
    close = {(a, b) for a, b in itertools.product(range(len(points)), repeat=2) if km_between(*points[a], *points[b]) <= km}
    assert close <= set(pairs)


@pytest.mark.parametrize("n_sites", [0, 1, 40])
def test_nearest_site_equals_brute_force(spark, n_sites):
    points = _positions(60, 2)
    sites = [(f"s{i:02d}", *p) for i, p in enumerate((_positions(60, 3) * 2)[7 : 7 + n_sites])]
    sites += [("s99", *sites[0][1:])] if sites else []  # the same place under a higher id
    rows = [(i, *p) for i, p in enumerate(points)] + [(900, 91.0, 0.0), (901, None, 5.0), (902, 1e300, 1.0)]
    got = nearby.with_nearest_site(
        spark.createDataFrame(rows, "id int, latitude double, longitude double"),
        spark.createDataFrame(sites, "station_id string, lat double, lon double"), "latitude", "longitude", "station_id",
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["id"] >= 900 or not sites:
            assert r["station_id"] is None and r["distance_km"] is None
        else:
            away = {s[0]: km_between(r["latitude"], r["longitude"], *s[1:]) for s in sites}
            assert away[r["station_id"]] == pytest.approx(min(away.values()), abs=1e-6) and r["station_id"] != "s99"


def _silver(spark, fixes):
    """Silver rows of fixes made up for the test: ship, minutes after the start, latitude, longitude, speed."""
    rows = []
    for ship, minutes, lat, lon, speed in fixes:
        row = dict.fromkeys(SILVER_SCHEMA.names) | {
            "device_id": ship, "datetime": T0 + dt.timedelta(minutes=minutes), "speed_over_ground_d": speed,
            "latitude": abs(lat), "latitude_direction": "S" if lat < 0 else "N",
            "longitude": abs(lon), "longitude_direction": "w" if lon < 0 else "E",
        }
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_encounters_cross_midnight_and_the_meridian(spark):
    silver = _silver(spark, [
        ("a", 0, 10.0, 179.995, 5.0), ("b", 8, 10.0, -179.995, 5.0), ("b", 8, 10.0, -179.995, 5.0),  # 1.1 km apart
        ("A ", 9, 10.0, 179.995, 5.0), ("c", 0, 10.0, 179.995, 0.0), ("d", 11, 10.0, 179.995, 5.0),
        ("e", 500, 50.0, 3.0, 1.0), ("f", 500, 50.0, 3.01, 1.0), ("f", 510, 50.0, 3.0, 1.0), ("g", 500, 50.0, 3.1, 1.0),
    ])
    got = {(r["ship_a"], r["ship_b"], r["day"].day): (r["first_time"], round(r["closest_km"], 3)) for r in encounters.ship_encounters(silver).collect()}
    at = {m: T0 + dt.timedelta(minutes=m) for m in (0, 8, 9, 500)}
    apart = round(km_between(10.0, 179.995, 10.0, -179.995), 3)
    assert got == {
        ("a", "b", 1): (at[0], apart), ("a", "b", 2): (at[8], apart), ("b", "d", 2): (at[8], apart),
        ("a", "d", 2): (at[9], 0.0), ("e", "f", 2): (at[500], 0.0),
    }


def test_encounters_equal_brute_force(spark):
    rnd = random.Random(4)
    fixes = [(f"s{rnd.randint(0, 9)}", rnd.randint(0, 60), -50 + rnd.random() / 20, rnd.random() / 20, rnd.choice([0.0, 2.0, 3.0])) for _ in range(200)]
    want = {}
    for a, b in itertools.permutations(set(fixes), 2):
        km = km_between(a[2], a[3], b[2], b[3])
        if a[0] < b[0] and a[4] and b[4] and abs(a[1] - b[1]) <= 10 and km <= 2:
            first = min(a[1], b[1])
            key = (a[0], b[0], (T0 + dt.timedelta(minutes=first)).date())
            want[key] = min(want.get(key, (first, km))[0], first), min(want.get(key, (first, km))[1], km)
    got = {(r["ship_a"], r["ship_b"], r["day"]): (r["first_time"], r["closest_km"]) for r in encounters.ship_encounters(_silver(spark, fixes)).collect()}
    assert got.keys() == want.keys() and want
    for key, (first, km) in want.items():
        assert got[key][0] == T0 + dt.timedelta(minutes=first) and got[key][1] == pytest.approx(km, abs=1e-9)


def test_wrong_hemisphere_is_implausible(spark):
    track = [("a", 10 * i, 0.5, 0.1 * i, 5.0) for i in range(9)]
    track[4] = ("a", 40, -0.5, 0.4, 5.0)
    track += [track[4], ("a", 45, 95.0, 0.0, 5.0), ("b", 0, 0.0, 0.0, 5.0), ("b", 1, 0.0, 90.0, 5.0)]
    got = encounters.implausible_fixes(_silver(spark, track)).collect()
    assert {(r["device_id"], r["latitude"], r["reason"], r["messages"]) for r in got} == {("a", -0.5, "jump", 2), ("a", 95.0, "range", 1)}
    jump = next(r for r in got if r["reason"] == "jump")
    assert jump["km_from_previous"] == pytest.approx(km_between(0.5, 0.3, -0.5, 0.4))


def test_storms_join_over_long_chains(spark):
    """Made-up weather: a storm that wanders off, one hour after another, and one of its own."""
    hours = [(i, i, dt.datetime(2019, 2, 1) + dt.timedelta(hours=i), 11.0 + i) for i in range(30)]
    hours += [(5, 8, dt.datetime(2019, 2, 1, 5), 12.0), (5, 7, dt.datetime(2019, 2, 1, 5), 10.8), (5, 6, dt.datetime(2019, 2, 1, 5), None)]
    cells = spark.createDataFrame(hours, "lat int, lon int, obs_time timestamp_ntz, max_wind_spd double")
    silver = _silver(spark, [("a", 5 + 60 * 3, 4.5, 4.5, 1.0), ("a", 6 + 60 * 3, 4.5, 4.5, 1.0), ("b", 5 + 60 * 3, 4.5, 4.5, 1.0)])
    silver = silver.withColumn("datetime", F.expr("datetime - INTERVAL 23 HOURS"))
    got = {(r["start_lat"], r["start_lon"]): r for r in exposure.storm_events(cells, silver).collect()}
    assert got.keys() == {(0, 0), (5, 8)}
    storm = got[0, 0]
    assert (storm["cell_hours"], storm["cells"], storm["max_wind_spd"]) == (30, 30, 40.0)
    assert (storm["messages"], storm["ships"]) == (3, 2) and got[5, 8]["messages"] == 0


def test_exposure_is_split_at_midnight(spark):
    rows = [("a", 0, 5.0, 12.0), ("a", 10, 0.0, 12.0), ("a", 20, 5.0, None), ("a", 30, 5.0, 5.0), ("a", 90, 5.0, 20.0)]
    table = [(s, T0 + dt.timedelta(minutes=m), v, w) for s, m, v, w in rows + rows[:1] + [("a", 0, 0.0, 99.0)]]
    gold = spark.createDataFrame(table, "device_id string, datetime timestamp_ntz, speed_over_ground_d double, wind_spd double")
    got = {r["day"].day: tuple(r)[2:] for r in exposure.weather_exposure(gold).collect()}
    assert got == {1: (300.0, 300.0, 0.0), 2: (900.0, 300.0, 600.0)}
    month = exposure.weather_exposure(gold, silence_seconds=10**6).agg(F.sum("sailed_seconds")).first()[0]
    assert month == 60 * (10 + 10 + 60)
