"""Files landing on storage as inputs.

Uploaded message CSV files and received weather JSON documents usually
arrive as files in a landing folder. These readers turn each file into one
row shaped like the ``message_uploads`` and ``weather_files`` tables, so the
same plans (``shipwx.sources.uploads``, ``shipwx.plans.weather``) run on
them. Spark's ``_metadata`` column supplies the file name and modification
time; the id is a hash of the full path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (
        spark.read.option("pathGlobFilter", glob)
        .text(path, wholetext=True)
        .select(
            F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            F.col("value").alias("text"),
        )
    )


def read_upload_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """CSV files under ``path`` as rows of (file_id, file_name, uploaded_at, content)."""
    return _whole_files(spark, path, glob).select(
        "file_id", "file_name", F.col("arrived_at").alias("uploaded_at"), F.col("text").alias("content")
    )


def read_weather_documents(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """JSON documents under ``path`` as rows of (file_id, file_name, received_at, body)."""
    return _whole_files(spark, path, glob).select(
        "file_id", "file_name", F.col("arrived_at").alias("received_at"), F.col("text").alias("body")
    )
