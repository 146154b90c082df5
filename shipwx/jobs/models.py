"""Model jobs: wind gap filling and anchorage clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.jobs import inputs
from shipwx.plans import models


def wind_gap_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a wind model on observations with wind, report held-out error,
    and fill the observations that lack it."""
    obs = inputs.stored_observations(spark, data_dir)
    model, rmse, baseline = models.fit_wind_model(obs)
    filled = models.fill_wind_gaps(obs, model)
    return filled.withColumns(
        {"holdout_rmse": F.lit(rmse), "holdout_rmse_mean_baseline": F.lit(baseline)}
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchorages and ports: connected areas of zero-speed fixes."""
    return models.anchorage_clusters(inputs.stored_silver(spark, data_dir))
