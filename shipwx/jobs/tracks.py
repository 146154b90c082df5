"""Ship track and weather report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwx.jobs import inputs
from shipwx.plans import encounters, exposure, tracks, weather_reports


def ship_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.last_position(inputs.stored_silver(spark, data_dir))


def ship_hourly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.hourly_positions(inputs.stored_silver(spark, data_dir))


def ship_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.daily_distance(inputs.stored_silver(spark, data_dir))


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.voyage_segments(inputs.stored_silver(spark, data_dir))


def moored_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.moored_periods(inputs.stored_silver(spark, data_dir))


def ship_cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.cell_transitions(inputs.stored_gold(spark, data_dir))


def approx_hourly_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.hourly_speed_quantiles(inputs.stored_silver(spark, data_dir))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.quality_by_station(inputs.weather_rows(spark, data_dir))


def cell_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.cell_time_conflicts(inputs.stored_observations(spark, data_dir))


def cell_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.cell_hourly_weather(inputs.stored_observations(spark, data_dir))


def cell_daily_weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.cell_daily_extremes(inputs.stored_observations(spark, data_dir))


def weather_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.revisions(inputs.weather_rows(spark, data_dir))


def implausible_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounters.implausible_fixes(inputs.stored_silver(spark, data_dir))


def ship_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounters.ship_encounters(inputs.stored_silver(spark, data_dir))


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.storm_events(cell_hourly_weather(spark, data_dir), inputs.stored_silver(spark, data_dir))


def ship_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.weather_exposure(inputs.stored_gold(spark, data_dir))


def unmatched_message_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    current = inputs.stored_observations(spark, data_dir)
    stations = exposure.station_positions(inputs.weather_rows(spark, data_dir), current)
    unmatched = inputs.stored_gold(spark, data_dir, signed=True).where("station_id IS NULL")
    return exposure.weather_from_nearest_station(unmatched, stations, current)
