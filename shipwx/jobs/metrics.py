"""Served metrics and fleet reports, each over the stored gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.jobs import inputs
from shipwx.plans import metrics
from shipwx.plans.gold import nearest_observation_per_cell_time
from shipwx.plans.messages import with_cells
from shipwx.store import Lake


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stored_gold(spark, data_dir)


def total_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_ships(_gold(spark, data_dir))


def ship_hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ship_hourly_avg_speed(_gold(spark, data_dir))


def ship_daily_wind_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ship_daily_wind_range(_gold(spark, data_dir))


def ship_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ship_route_weather(_gold(spark, data_dir))


def ship_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ship_day_rows(_gold(spark, data_dir))


def fleet_hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fleet_hourly_avg_speed(_gold(spark, data_dir))


def fleet_ship_hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fleet_ship_hourly_avg_speed(_gold(spark, data_dir))


def fleet_daily_wind_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fleet_daily_wind_range(_gold(spark, data_dir))


def fleet_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fleet_route_weather(_gold(spark, data_dir))


def daily_ship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_ship_counts(_gold(spark, data_dir))


def approx_daily_ship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_ship_counts(_gold(spark, data_dir))


def cell_message_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cell_message_density(_gold(spark, data_dir))


def cell_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cell_weather_coverage(_gold(spark, data_dir))


def ship_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ship_daily_summary(_gold(spark, data_dir))


def speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.speed_by_weather(_gold(spark, data_dir))


def match_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = inputs.stored_silver(spark, data_dir)
    nearest = nearest_observation_per_cell_time(silver, inputs.stored_observations(spark, data_dir))
    return metrics.match_gap_stats(with_cells(silver), nearest)


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four served metrics over gold and store each as a table.

    Readers (a dashboard or an API) then read small stored tables instead of
    scanning gold per request. Returns one row per stored metric table with
    its row count, read back from storage.
    """
    gold = _gold(spark, data_dir)
    lake = Lake.for_inputs(spark, data_dir)
    snapshot = {
        "metric_total_ships": metrics.total_ships(gold),
        "metric_fleet_hourly_avg_speed": metrics.fleet_hourly_avg_speed(gold),
        "metric_ship_daily_wind_range": metrics.ship_daily_wind_range(gold),
        "metric_ship_route_weather": metrics.ship_route_weather(gold),
    }
    counts = []
    for table, df in snapshot.items():
        stored = lake.overwrite(df.coalesce(1), "production", table)
        counts.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("metric_table"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cell_daily_traffic_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and ships per cell and day beside the cell's daily weather."""
    return metrics.cell_daily_traffic_weather(
        _gold(spark, data_dir), inputs.stored_observations(spark, data_dir)
    )
