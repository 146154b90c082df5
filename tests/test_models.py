"""Wind gap filling beats the mean on held-out rows; anchorages are
connected components of stopped fixes."""

import datetime as dt

from pyspark.sql import functions as F

from shipwx.jobs import inputs
from shipwx.plans import models


def test_wind_model_beats_mean_on_held_out_rows(spark, data_root):
    obs = inputs.stored_observations(spark, f"{data_root}/sf0.01")
    model, rmse, baseline = models.fit_wind_model(obs)
    assert rmse < baseline
    filled = models.fill_wind_gaps(obs, model)
    assert filled.count() == obs.count()
    assert filled.where(F.col("wind_spd_filled").isNull()).count() == 0


def test_anchorages_are_connected_components(spark):
    t = dt.datetime(2019, 2, 1)
    rows = []
    # Made-up fixes: a chain of touching grid cells, and a separate spot.
    for i in range(6):
        rows += [("s1", t, 53.001 + 0.01 * i, 7.001, 0.0)] * 3
    rows += [("s2", t, 55.5, 3.5, 0.0)] * 12 + [("s3", t, 55.5, 3.5, 4.0)]
    silver = spark.createDataFrame(rows, "device_id string, datetime timestamp_ntz, latitude double, longitude double, speed_over_ground_d double")
    got = sorted((r["messages"], r["ships"]) for r in models.anchorage_clusters(silver).collect())
    assert got == [(12, 1), (18, 1)]
