"""Jobs that build and read the stored layers: silver, rejects, weather
observations and gold."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.functions import epoch_text_to_timestamp, scrub_noise, truncate_cell
from shipwx.jobs import inputs
from shipwx.plans import gold as gold_plan
from shipwx.plans import messages, weather
from shipwx.sources.csv_files import read_csv_folder, write_csv_folder
from shipwx.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from shipwx.store import Lake

#: The layer tables with their columns and the column they are partitioned by.
LAYER_TABLES = [
    ("staging", "raw_messages", BRONZE_SCHEMA, ()),
    ("production", "raw_messages_cleaned", SILVER_SCHEMA, "event_date"),
    ("production", "raw_messages_cleaned_weather", GOLD_SCHEMA, "event_date"),
]


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze message once into silver (stored by event_date)
    and rejects with their reason, written together in one pass."""
    return inputs.stored_silver(spark, data_dir)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that cannot be parsed, with the first reason that applies."""
    return inputs.rejects(spark, data_dir)


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten weather documents to one row per hourly observation; bodies that
    are not JSON are written to the quarantine."""
    files = inputs.weather_files(spark, data_dir)
    Lake.for_inputs(spark, data_dir).overwrite(
        weather.unparsable_documents(files), "staging", "weather_quarantine"
    )
    return weather.flatten_observations(files)


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened observations with typed times and whole-degree cells."""
    return inputs.weather_rows(spark, data_dir)


def weather_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations, one per station and hour, latest receipt winning."""
    return inputs.stored_observations(spark, data_dir)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every silver row with the nearest observation of its cell."""
    return inputs.stored_gold(spark, data_dir)


def gold_build_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with hemisphere-signed positions and cells, as a separate table."""
    return inputs.stored_gold(spark, data_dir, signed=True)


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest observation per distinct message cell and time."""
    return gold_plan.nearest_observation_per_cell_time(
        inputs.stored_silver(spark, data_dir), inputs.stored_observations(spark, data_dir)
    )


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-degree cell of each distinct parsed position."""
    positions = inputs.silver(spark, data_dir).select("latitude", "longitude").distinct()
    return positions.select(
        "latitude",
        "longitude",
        truncate_cell(F.col("latitude")).alias("lat"),
        truncate_cell(F.col("longitude")).alias("lon"),
    )


def scrub_noise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw payload beside its scrubbed form."""
    raw = inputs.bronze(spark, data_dir).select("raw_message").distinct()
    return raw.select("raw_message", scrub_noise(F.col("raw_message")).alias("scrubbed_message"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct epoch text beside its UTC time (null when invalid)."""
    texts = inputs.bronze(spark, data_dir).select("datetime").distinct()
    return texts.select("datetime", epoch_text_to_timestamp(F.col("datetime")).alias("event_time"))


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station objects each parsable weather document holds."""
    return weather.station_objects(inputs.weather_files(spark, data_dir))


def layer_table_scan(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "staging",
    table: str = "raw_messages",
) -> DataFrame:
    """Read a stored layer table by namespace and name.

    Bronze is staged into ``staging.raw_messages`` first; an unknown namespace
    or a missing table raises instead of falling back.
    """
    lake = Lake.for_inputs(spark, data_dir)
    lake.path(namespace, table)
    inputs.stored_bronze(spark, data_dir)
    return lake.read(namespace, table)


def message_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n messages in event-time order, payload beside parsed fields."""
    timed = inputs.bronze(spark, data_dir).withColumn(
        "event_time", epoch_text_to_timestamp(F.col("datetime"))
    )
    first = timed.orderBy(
        F.asc_nulls_last("event_time"),
        F.asc_nulls_last("device_id"),
        F.asc_nulls_last("original_message_id"),
        F.asc_nulls_last("raw_message"),
    ).limit(n)
    # Only the n selected payloads are parsed.
    parsed = messages.parse_messages(first)
    return parsed.select("event_time", "device_id", "raw_message", "msg.*")


def gold_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2019, 2, 10),
    last_day: dt.date = dt.date(2019, 2, 12),
) -> DataFrame:
    """Rebuild gold for event days first_day..last_day only.

    Only silver rows of those days are enriched (the partition filter prunes
    the silver scan), against all observations, since the nearest one may lie
    outside the range. The stored gold table takes these days and keeps the
    files of all others; a day that has no rows any more ends up empty.
    """
    in_range = F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    inputs.stored_gold(spark, data_dir)
    silver = inputs.stored_silver(spark, data_dir).where(in_range)
    rebuilt = gold_plan.build_gold(silver, inputs.stored_observations(spark, data_dir), to_store=True)
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    stored = Lake.for_inputs(spark, data_dir).replace_partitions(
        rebuilt, *inputs.GOLD_TABLE, partition_by="event_date", emptied=days, balanced=True
    )
    return stored.where(in_range)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold to a headed CSV folder and read it back with gold's schema."""
    gold = inputs.stored_gold(spark, data_dir)
    path = f"{Lake.for_inputs(spark, data_dir).root}/exports/gold_csv_{uuid.uuid4().hex}"
    write_csv_folder(gold, path)
    return read_csv_folder(spark, path, gold.schema)


def drop_layer_tables(lake: Lake) -> None:
    """Drop bronze, silver and gold where they exist."""
    for namespace, table, _, _ in LAYER_TABLES:
        lake.drop(namespace, table)


def create_layer_tables(lake: Lake) -> None:
    """Create bronze, silver and gold empty; one that exists keeps its rows and columns."""
    for namespace, table, schema, partition_by in LAYER_TABLES:
        lake.create(namespace, table, schema, partition_by)


def describe_layer_tables(lake: Lake) -> DataFrame:
    """One row per column of each layer table, beside the table's row count."""
    described = None
    for namespace, table, _, _ in LAYER_TABLES:
        stored = lake.read(namespace, table)
        columns = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("column_type"),
                )
                for i, f in enumerate(stored.schema, 1)
            ]
        )
        rows = stored.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), F.inline(columns), "table_rows"
        )
        described = rows if described is None else described.unionByName(rows)
    return described


def layer_tables_reset(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Set up bronze, silver and gold anew: drop, create and refill them.

    ``lake`` holds the tables, by default one that no other job uses; other
    tables in it stay as they are. Returns the columns and row counts of the
    refilled tables. The first refill that does not fit a table's columns stops
    the job with an error.
    """
    lake = lake or Lake.for_inputs(spark, data_dir).child("layer_tables")
    layers = [inputs.bronze(spark, data_dir), silver_build(spark, data_dir), gold_build(spark, data_dir)]
    drop_layer_tables(lake)
    create_layer_tables(lake)
    for (namespace, table, _, _), rows in zip(LAYER_TABLES, layers):
        lake.append(rows, namespace, table)
    return describe_layer_tables(lake)
