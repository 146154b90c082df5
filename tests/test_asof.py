"""Nearest as-of join: worked cases and a brute-force comparison."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shipwx.operators import nearest_asof_join
from shipwx.operators.asof import bucketed_intervals

T = dt.datetime


def _obs(spark, rows):
    return spark.createDataFrame(rows, "lat int, lon int, obs_time timestamp_ntz, name string, wind double")


def _msgs(spark, rows):
    return spark.createDataFrame(rows, "id int, lat int, lon int, t timestamp_ntz")


def test_worked_cases(spark):
    obs = _obs(spark, [
        (51, 4, T(2019, 2, 13, 1), "a", 5.0),
        (51, 4, T(2019, 2, 13, 2), "b", None),
        (51, 4, T(2019, 2, 13, 23), "c", 9.0),
    ])
    cases = [
        (T(2019, 2, 13, 0, 10), 51, "a"),
        (T(2019, 2, 13, 1, 0), 51, "a"),
        (T(2019, 2, 13, 1, 30), 51, "a"),
        (T(2019, 2, 13, 1, 30, 1), 51, "b"),
        (T(2019, 2, 14, 0, 5), 51, "c"),
        (T(2019, 3, 20, 12), 51, "c"),
        (T(2019, 2, 13, 1), 52, None),
        (None, 51, None),
    ]
    msgs = _msgs(spark, [(i, lat, 4, t) for i, (t, lat, _) in enumerate(cases)])
    got = {r["id"]: (r["name"], r["wind"]) for r in nearest_asof_join(msgs, obs, ["lat", "lon"], "t", "obs_time").collect()}
    assert [got[i][0] for i in range(len(cases))] == [c[2] for c in cases]
    assert got[3] == ("b", None)


def _brute(msgs, obs):
    out = {}
    for i, lat, lon, t in msgs:
        cands = [o for o in obs if (o[0], o[1]) == (lat, lon) and t is not None]
        if not cands:
            out[i] = None
            continue
        best = min(cands, key=lambda o: (abs((o[2] - t).total_seconds()), o[2]))
        out[i] = best[3]
    return out


times = st.integers(0, 72 * 3600).map(lambda s: T(2019, 2, 1) + dt.timedelta(seconds=s))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1), times), min_size=0, max_size=30, unique_by=lambda o: (o[0], o[1], o[2])),
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1), times), min_size=1, max_size=40),
    st.sampled_from([600, 3600, 86400]),
)
def test_matches_brute_force(spark, obs_rows, msg_rows, bucket):
    obs = [(a, b, t, f"o{i}", float(i)) for i, (a, b, t) in enumerate(obs_rows)]
    msgs = [(i, a, b, t) for i, (a, b, t) in enumerate(msg_rows)]
    msgs += [(len(msgs), 0, 0, msg_rows[0][2])]  # a repeated message time
    df = nearest_asof_join(_msgs(spark, msgs), _obs(spark, obs or [(9, 9, T(2019, 1, 1), "x", 0.0)]), ["lat", "lon"], "t", "obs_time", bucket)
    got = {r["id"]: r["name"] for r in df.collect()}
    assert len(got) == len(msgs)
    assert got == _brute(msgs, obs)


def test_result_does_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    obs = [(rnd.randint(0, 3), 0, T(2019, 2, 1) + dt.timedelta(hours=h), f"o{h}", 1.0) for h in range(0, 200, 3)]
    obs = list({(o[0], o[1], o[2]): o for o in obs}.values())
    msgs = [(i, rnd.randint(0, 3), 0, T(2019, 2, 1) + dt.timedelta(minutes=rnd.randint(0, 12000))) for i in range(300)]
    a = nearest_asof_join(_msgs(spark, msgs), _obs(spark, obs), ["lat", "lon"], "t", "obs_time")
    b = nearest_asof_join(_msgs(spark, msgs).repartition(7), _obs(spark, obs).repartition(3), ["lat", "lon"], "t", "obs_time")
    assert sorted(map(tuple, a.select("id", "name").collect())) == sorted(map(tuple, b.select("id", "name").collect()))


def test_plan_has_no_cartesian_product(spark):
    obs = _obs(spark, [(1, 1, T(2019, 2, 1), "a", 1.0)])
    plan = nearest_asof_join(_msgs(spark, [(1, 1, 1, T(2019, 2, 1))]), obs, ["lat", "lon"], "t", "obs_time")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoop" not in text


def test_shuffle_join_fallback_matches_broadcast(spark):
    rnd = random.Random(5)
    obs = [(rnd.randint(0, 2), 0, T(2019, 2, 1) + dt.timedelta(minutes=m), f"o{m}", 1.0) for m in range(0, 5000, 47)]
    obs = list({(o[0], o[1], o[2]): o for o in obs}.values())
    msgs = [(i, rnd.randint(0, 3), 0, T(2019, 1, 30) + dt.timedelta(minutes=rnd.randint(0, 9000))) for i in range(200)]
    left, right = _msgs(spark, msgs), _obs(spark, obs)
    small = nearest_asof_join(left, right, ["lat", "lon"], "t", "obs_time", broadcast_max_rows=0)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan or "AdaptiveSparkPlan" in plan
    got = {r["id"]: r["name"] for r in small.collect()}
    assert got == _brute(msgs, obs)


def test_far_off_times_cost_no_rows(spark):
    obs = _obs(spark, [(1, 1, T(1970, 1, 1), "a", 1.0), (1, 1, T(2019, 2, 1), "b", 1.0), (1, 1, T(2109, 2, 1), "c", 1.0)])
    times = [T(1971, 1, 1), T(2019, 2, 1, 0, 30), T(2108, 1, 1)]
    occupied = spark.createDataFrame([(1, 1, int((t - T(1970, 1, 1)).total_seconds() // 3600)) for t in times], "lat int, lon int, _bucket long")
    assert bucketed_intervals(obs, occupied, ["lat", "lon"], "obs_time", 3600 * 10**6).count() <= 3 * len(times)
    got = nearest_asof_join(_msgs(spark, [(i, 1, 1, t) for i, t in enumerate(times)]), obs, ["lat", "lon"], "t", "obs_time")
    assert {r["id"]: r["name"] for r in got.collect()} == {0: "a", 1: "b", 2: "c"}


def test_a_bucket_takes_no_rows_that_cannot_match_in_it(spark):
    hours = [T(2019, 2, 1) + dt.timedelta(hours=h) for h in range(24)]
    obs = _obs(spark, [(1, 1, t, f"o{t.hour}", 1.0) for t in hours])
    first = int((hours[0] - T(1970, 1, 1)).total_seconds() // 3600)
    occupied = spark.createDataFrame([(1, 1, first + h) for h in range(24)], "lat int, lon int, _bucket long")
    # Each hour has its own observation and the next one, but not the one before.
    assert bucketed_intervals(obs, occupied, ["lat", "lon"], "obs_time", 3600 * 10**6).count() == 2 * 24 - 1


def test_rows_are_rebalanced_before_the_right_side_widens_them(spark):
    left = _msgs(spark, [(i, 1, 1, T(2019, 2, 1, i)) for i in range(20)])
    obs = _obs(spark, [(1, 1, T(2019, 2, 1), "a", 1.0)])
    for limit, moves_wide_rows in ((1000, False), (0, True)):
        df = nearest_asof_join(
            left, obs, ["lat", "lon"], "t", "obs_time", broadcast_max_rows=limit, times=left.select("lat", "lon", "t"),
            rebalance_by=["id"],
        )
        top = df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
        assert top.startswith("RebalancePartitions") == moves_wide_rows
        assert df.where("name = 'a'").count() == 20


def test_right_rows_are_broadcast_once_however_many_buckets_they_serve(spark):
    left = _msgs(spark, [(i, 1, 1, T(2019, 2, 1, i)) for i in range(6)])
    obs = _obs(spark, [(1, 1, T(2019, 2, 1), "a", 1.0)])
    df = nearest_asof_join(left, obs, ["lat", "lon"], "t", "obs_time", broadcast_max_rows=1, rebalance_by=["id"])
    # One right row serves six hours. It is still small, so messages are moved before it widens them.
    assert not df._jdf.queryExecution().optimizedPlan().toString().startswith("RebalancePartitions")
    assert [r["name"] for r in df.collect()] == ["a"] * 6
