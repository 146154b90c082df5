"""Skew-safe per-ship sequences equal plain whole-sequence windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shipwx.operators.sequences import run_starts, time_slot, with_previous
from shipwx.plans.tracks import moored_periods, voyage_segments

T0 = dt.datetime(2019, 2, 1)


def _silver(spark, n=400, seed=3):
    """Made-up ship fixes for the test, with ties, a repeat and id spellings."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ship = rnd.choice(["st-a", "st-a", "st-a", "st-b", "ST-A "])
        t = T0 + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 6000), rnd.randint(0, 6000) // 90 * 90]))
        speed = rnd.choice([0.0, 0.0, 3.5])
        rows.append((ship, t, 50 + rnd.random(), 4 + rnd.random(), speed))
    rows.append(rows[0])  # an exact repeat
    return spark.createDataFrame(rows, "device_id string, datetime timestamp_ntz, latitude double, longitude double, speed_over_ground_d double")


def test_previous_row_crosses_days(spark):
    df = _silver(spark).withColumn("_day", time_slot(F.col("datetime"), 600))
    order = ["datetime", "latitude", "longitude"]
    got = with_previous(df, ["device_id"], order, "_day", ["datetime", "latitude"])
    w = Window.partitionBy("device_id").orderBy(*order)
    want = df.withColumns({"prev_datetime": F.lag("datetime").over(w), "prev_latitude": F.lag("latitude").over(w)})
    cols = ["device_id", "datetime", "latitude", "prev_datetime", "prev_latitude"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_run_starts_equals_running_flag(spark):
    df = _silver(spark).withColumn("_day", F.to_date("datetime"))
    order = ["datetime", "latitude", "longitude"]
    opens = F.col("speed_over_ground_d") > 0
    got = run_starts(df, ["device_id"], order, "_day", opens, "datetime")
    w = Window.partitionBy("device_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run_start", F.last(F.when(opens, F.col("datetime")), ignorenulls=True).over(w))
    cols = ["device_id", "datetime", "latitude", "run_start"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def _brute_segments(rows, gap):
    out = []
    for ship in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == ship), key=lambda r: (r[1], r[2], r[3]))
        seg = [seq[0]]
        for prev, cur in zip(seq, seq[1:]):
            if (cur[1] - prev[1]).total_seconds() > gap:
                out.append((ship, seg[0][1], seg[-1][1], len(seg)))
                seg = []
            seg.append(cur)
        out.append((ship, seg[0][1], seg[-1][1], len(seg)))
    return sorted(out)


def test_voyage_segments_brute_force(spark):
    df = _silver(spark)
    got = sorted((r[0], r[1], r[2], r[3]) for r in voyage_segments(df).select("device_id", "start_time", "end_time", "messages").collect())
    assert got == _brute_segments([tuple(r) for r in df.collect()], 1800)


def test_moored_runs_need_an_hour(spark):
    rows = [("s", T0 + dt.timedelta(minutes=m), 50.0, 4.0, sp) for m, sp in [(0, 0.0), (30, 0.0), (60, 0.0), (61, 2.0), (70, 0.0), (100, 0.0)]]
    df = spark.createDataFrame(rows, "device_id string, datetime timestamp_ntz, latitude double, longitude double, speed_over_ground_d double")
    got = [(r["start_time"], r["end_time"], r["fixes"]) for r in moored_periods(df).collect()]
    assert got == [(T0, T0 + dt.timedelta(minutes=60), 3)]


def test_daily_distance_single_fix_is_zero_and_days_do_not_chain(spark):
    from shipwx.plans.tracks import daily_distance

    rows = [
        ("s", dt.datetime(2019, 2, 1, 23, 50), 0.0, 0.0),
        ("s", dt.datetime(2019, 2, 2, 0, 10), 0.0, 1.0),
        ("s", dt.datetime(2019, 2, 2, 0, 20), 0.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "device_id string, datetime timestamp_ntz, latitude double, longitude double")
    got = {r["day"]: (r["fixes"], round(r["distance_km"], 3)) for r in daily_distance(df).collect()}
    one_degree = round(6371.0088 * 3.141592653589793 / 180, 3)
    assert got == {dt.date(2019, 2, 1): (1, 0.0), dt.date(2019, 2, 2): (2, one_degree)}
