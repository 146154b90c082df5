"""Learned and iterative models: wind gap filling and anchorage clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwx.operators.components import connected_components
from shipwx.store import ensure_checkpoint_dir

WIND_FEATURES = [
    "prev_wind", "next_wind", "rh", "pres", "slp", "temp", "dewpt", "clouds", "wind_dir",
    "vis", "precip",
]


def wind_features(observations: DataFrame) -> DataFrame:
    """Observations with the station's wind one hour before and after.

    Windows are per station (one row per station hour, so bounded by the
    hours a station reports), never per cell or fleet.
    """
    w = Window.partitionBy("station_id").orderBy("obs_time")
    hour = F.expr("INTERVAL 1 HOUR")
    prev_ok = F.lag("obs_time").over(w) == F.col("obs_time") - hour
    next_ok = F.lead("obs_time").over(w) == F.col("obs_time") + hour
    return observations.withColumns(
        {
            "prev_wind": F.when(prev_ok, F.lag("wind_spd").over(w)),
            "next_wind": F.when(next_ok, F.lead("wind_spd").over(w)),
        }
    )


def fit_wind_model(observations: DataFrame, seed: int = 11, holdout: float = 0.2):
    """(fitted pipeline, held-out RMSE, held-out RMSE of predicting the mean).

    Missing feature values are imputed with medians learned on the training
    rows; the regression is MLlib's distributed linear model.
    """
    known = wind_features(observations).where(F.col("wind_spd").isNotNull())
    train, test = known.randomSplit([1 - holdout, holdout], seed=seed)
    imputed = [f"{c}_i" for c in WIND_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=WIND_FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="wind_spd", regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    evaluator = RegressionEvaluator(labelCol="wind_spd", predictionCol="prediction", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("wind_spd")).first()[0]
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return model, rmse, baseline


def fill_wind_gaps(observations: DataFrame, model) -> DataFrame:
    """Observations with ``wind_spd_filled`` (the reported value, or the
    model's non-negative prediction where it is missing) and ``wind_filled``."""
    scored = model.transform(wind_features(observations))
    return scored.select(
        *observations.columns,
        F.coalesce(F.col("wind_spd"), F.greatest(F.col("prediction"), F.lit(0.0))).alias("wind_spd_filled"),
        F.col("wind_spd").isNull().alias("wind_filled"),
    )


def anchorage_clusters(silver: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Cluster all zero-speed fixes into anchorages and ports.

    Fixes are binned into a fine grid; occupied grid cells that touch
    (8-neighbourhood) form one cluster, named after its first cell. Work grows
    with the number of occupied cells, not messages. Every fix is in a cluster;
    one without a ship counts as a message but not as a ship.
    """
    cell = F.struct(
        F.floor(F.col("latitude") / cell_degrees).cast("long").alias("y"),
        F.floor(F.col("longitude") / cell_degrees).cast("long").alias("x"),
    )
    stopped = silver.where(F.col("speed_over_ground_d") == 0).select(
        "device_id", "latitude", "longitude", cell.alias("cell")
    )
    ensure_checkpoint_dir(silver.sparkSession)
    cells = stopped.select("cell").distinct().checkpoint()
    # Half of the eight neighbours: the others find this cell from their side.
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                      for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    beside = cells.select(F.col("cell").alias("a"), F.inline(steps)).select(
        "a", F.struct(F.try_add("a.y", "dy").alias("y"), F.try_add("a.x", "dx").alias("x")).alias("b")
    )
    touching = beside.join(cells.select(F.col("cell").alias("b")), "b")
    clusters = connected_components(touching).withColumnRenamed("node", "cell")
    first = F.coalesce("component", "cell")
    return (
        stopped.join(clusters, "cell", "left")
        .groupBy(F.concat_ws(":", first["y"].cast("string"), first["x"].cast("string")).alias("cluster_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("device_id").alias("ships"),
            F.avg("latitude").alias("center_latitude"),
            F.avg("longitude").alias("center_longitude"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
        )
    )
