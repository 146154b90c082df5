"""Approximate and sampling queries stay within their stated bounds."""

import math

from pyspark.sql import functions as F

from shipwx.jobs import inputs, metrics, profiles, tracks
from shipwx.plans import metrics as metrics_plan
from shipwx.plans import profile


def test_daily_ship_estimates_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r["day"]: r["ships_estimate"] for r in metrics.approx_daily_ship_counts(spark, d).collect()}
    exact = {r["day"]: r["ships"] for r in metrics_plan.daily_ship_counts(inputs.stored_gold(spark, d)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_hourly_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r["hour_start"]: r for r in tracks.approx_hourly_speed_quantiles(spark, d).collect()}
    silver = inputs.stored_silver(spark, d)
    speeds = silver.groupBy(F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("h")).agg(
        F.sort_array(F.collect_list("speed_over_ground_d")).alias("v")
    ).collect()
    assert len(speeds) == len(got)
    for row in speeds:
        values, r = row["v"], got[row["h"]]
        n = len(values)
        assert r["messages"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    bronze = inputs.bronze(spark, d)
    n = bronze.count()
    exact = {r["device_id"]: r["messages"] for r in profile.device_counts(bronze).collect()}
    got = {r["device_id"]: r["messages_estimate"] for r in profiles.approx_top_devices(spark, d).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sample_size_and_reproducibility(spark, data_root):
    d = f"{data_root}/sf0.01"
    n = inputs.bronze(spark, d).count()
    a = profiles.sampled_message_audit(spark, d).collect()
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    b = profiles.sampled_message_audit(spark, d).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert abs(len(a) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
