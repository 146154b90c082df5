"""Input tables and the shared layers derived from them.

Silver is a pure projection of bronze and is recomputed where needed (the
scan is pruned to the columns used). Observations and gold need shuffles, so
each is built once per session and input folder, written to the input's lake
and then read back by every report that uses it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.plans.gold import build_gold
from shipwx.plans.messages import (
    build_silver,
    parse_outcomes,
    rejects_of_outcomes,
    silver_of_outcomes,
)
from shipwx.plans.weather import (
    clean_observations,
    current_observations,
    document_receipts,
    flatten_observations,
    merge_observations,
)
from shipwx.schemas import OBSERVATION_COLUMNS
from shipwx.sources.parquet import read_table
from shipwx.store import Lake

BRONZE_TABLE = ("staging", "raw_messages")
OBSERVATIONS_TABLE = ("production", "weather_observations")
WEATHER_RECEIPTS = ("staging", "weather_receipts")
GOLD_TABLE = ("production", "raw_messages_cleaned_weather")
SIGNED_GOLD_TABLE = ("production", "raw_messages_cleaned_weather_signed")

_built: dict[tuple[str, str, str], DataFrame] = {}
_lock = threading.RLock()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze messages."""
    return read_input(spark, data_dir, "position_messages")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "message_uploads")


def weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_files")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(bronze(spark, data_dir))


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bronze rows, from the same stored single parse as silver."""
    return stored_parsed(spark, data_dir)[1]


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(flatten_observations(weather_files(spark, data_dir)))


def _once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name)
    with _lock:
        if key not in _built:
            _built[key] = build()
        return _built[key]


def stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze as it is now, staged as a layer table once per session."""

    def build() -> DataFrame:
        return Lake.for_inputs(spark, data_dir).overwrite(bronze(spark, data_dir), *BRONZE_TABLE)

    return _once(spark, data_dir, "bronze", build)


def merge_weather(lake: Lake, files: DataFrame) -> DataFrame:
    """Merge the files not merged before into the stored current observations, and return these.

    The table is partitioned by day, and only days that new files report on
    are written again. Receipts name the files merged and those whose body
    cannot be read. They are written last: after a stop in between, the same
    files are merged again, which changes nothing.
    """
    pending = files
    if lake.exists(*WEATHER_RECEIPTS):
        pending = files.join(lake.read(*WEATHER_RECEIPTS).select("file_id"), "file_id", "left_anti")
    pending = pending.persist()
    if not pending.isEmpty():
        new = with_day(current_observations(clean_observations(flatten_observations(pending)))).persist()
        first = not lake.exists(*OBSERVATIONS_TABLE)
        current = lake.create(*OBSERVATIONS_TABLE, new.schema, partition_by="obs_date")
        days = [r["obs_date"] for r in new.select("obs_date").distinct().collect()]
        merged = new if first else merge_observations(current.where(F.col("obs_date").isin(days)), new)
        if days:
            lake.replace_partitions(with_day(merged), *OBSERVATIONS_TABLE, partition_by="obs_date")
        lake.append(document_receipts(pending), *WEATHER_RECEIPTS)
        new.unpersist()
    pending.unpersist()
    if not lake.exists(*OBSERVATIONS_TABLE):
        return current_observations(clean_observations(flatten_observations(files)))
    return lake.read(*OBSERVATIONS_TABLE).select(*OBSERVATION_COLUMNS)


def with_day(observations: DataFrame) -> DataFrame:
    return observations.withColumn("obs_date", F.to_date("obs_time"))


def stored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations, with files received since the last merge merged in once per session."""

    def build() -> DataFrame:
        return merge_weather(Lake.for_inputs(spark, data_dir), weather_files(spark, data_dir))

    return _once(spark, data_dir, "observations", build)


PARSED_TABLE = "raw_messages_parsed"


def write_parsed(
    lake: Lake, bronze_rows: DataFrame, table: str = PARSED_TABLE
) -> tuple[DataFrame, DataFrame]:
    """Parse bronze once and store silver and rejects together; returns
    (silver, rejects) read back from storage."""
    outcomes = lake.overwrite(
        parse_outcomes(bronze_rows), "production", table, partition_by=["accepted", "event_date"]
    )
    return silver_of_outcomes(outcomes), rejects_of_outcomes(outcomes)


def stored_parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(silver, rejects) of all bronze rows, parsed and stored once per session."""

    def build():
        return write_parsed(Lake.for_inputs(spark, data_dir), bronze(spark, data_dir))

    return _once(spark, data_dir, "parsed", build)


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of all bronze rows, stored by event_date once per session."""
    return stored_parsed(spark, data_dir)[0]


def stored_gold(spark: SparkSession, data_dir: str, signed: bool = False) -> DataFrame:
    """Gold over all bronze rows and weather files, stored once per session."""

    def build() -> DataFrame:
        lake = Lake.for_inputs(spark, data_dir)
        gold = build_gold(
            stored_silver(spark, data_dir), stored_observations(spark, data_dir), signed=signed, to_store=True
        )
        table = SIGNED_GOLD_TABLE if signed else GOLD_TABLE
        return lake.overwrite(gold, *table, partition_by="event_date", balanced=True)

    return _once(spark, data_dir, "gold_signed" if signed else "gold", build)
