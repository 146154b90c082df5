"""Bronze profiling and quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwx.jobs import inputs
from shipwx.plans import profile


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(inputs.bronze(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(inputs.bronze(spark, data_dir))


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.device_counts(inputs.bronze(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_devices(inputs.bronze(spark, data_dir))


def approx_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.heavy_hitters(inputs.bronze(spark, data_dir))


def parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parse_quality(inputs.bronze(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.reject_reason_counts(inputs.rejects(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_message_report(inputs.bronze(spark, data_dir))


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.device_id_variants(inputs.bronze(spark, data_dir))


def bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.bronze_dedup(inputs.bronze(spark, data_dir))


def hemisphere_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hemisphere_mismatch_report(inputs.silver(spark, data_dir))


def sampled_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sample_messages(inputs.bronze(spark, data_dir))
