"""Streaming jobs over the input tables.

``run_*`` functions take a streaming DataFrame and a lake, start the query,
and return it; the ``stream_*`` jobs read the input folder as a stream, run
until all available files are processed (``availableNow``), and return the
result table as written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipwx.functions.time import instant_to_ntz, ntz_to_instant
from shipwx.jobs import inputs
from shipwx.jobs.ingest import load_new_uploads, uploaded_bronze
from shipwx.plans.gold import build_gold
from shipwx.plans.messages import (
    build_silver, parse_outcomes, rejected_messages, rejects_of_outcomes, silver_of_outcomes,
)
from shipwx.plans.profile import device_counts, reject_reason_counts
from shipwx.plans.tracks import merge_parts, segment_parts, segments_of_parts
from shipwx.schemas import BRONZE_COLUMNS, GOLD_SCHEMA, OBSERVATION_COLUMNS
from shipwx.store import Lake, is_folder

SESSION_PARTS = ("production", "ship_session_parts")
PARSED = ("production", inputs.PARSED_TABLE)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of part files, as a stream.

    A batch takes all new files, or at most ``max_files_per_trigger``.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/_streams/{name}/checkpoint"


def _file_sink(df: DataFrame, lake: Lake, name: str, table: tuple[str, str], partition_by: str | None):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(lake, name))
        .option("path", lake.path(*table))
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start()


def _complete_to_table(df: DataFrame, lake: Lake, name: str, table: tuple[str, str]) -> StreamingQuery:
    """Write the full result of a stateful query after each batch, replacing
    the table: re-running a batch rewrites the same result."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        lake.overwrite(batch, *table)

    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", _checkpoint(lake, name))
        .trigger(availableNow=True)
        .start()
    )


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _stream_lake(spark: SparkSession, data_dir: str, name: str) -> Lake:
    return Lake.for_inputs(spark, data_dir).child(f"stream_{name}")


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse arriving bronze rows once per micro-batch into silver (by
    event_date) and rejects.

    Each batch is one append to a table partitioned by (accepted, event_date),
    which remembers the last batch, so one replayed after a failure adds
    nothing twice.
    """
    lake = _stream_lake(spark, data_dir, "silver")
    outcomes = parse_outcomes(inputs.bronze(spark, data_dir))
    lake.create(*PARSED, outcomes.schema, partition_by=["accepted", "event_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.append(parse_outcomes(batch), *PARSED, batch=batch_id)

    q = (
        table_stream(spark, data_dir, "position_messages")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(lake, "silver"))
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return silver_of_outcomes(lake.read(*PARSED))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects side output of stream_silver (run it first)."""
    lake = _stream_lake(spark, data_dir, "silver")
    return rejects_of_outcomes(lake.read(*PARSED))


def stream_gold_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arriving messages against the stored observation table.

    Each micro-batch is joined as a table of its own, so no streaming state is
    kept, and appended once however often it is replayed.
    """
    lake = _stream_lake(spark, data_dir, "gold")
    observations = inputs.stored_observations(spark, data_dir)
    lake.create(*inputs.GOLD_TABLE, GOLD_SCHEMA, partition_by="event_date")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        # The join reads its messages twice; kept on disk, they are parsed once.
        silver = build_silver(batch).persist(StorageLevel.DISK_ONLY)
        gold = build_gold(silver, observations, to_store=True)
        lake.append(gold, *inputs.GOLD_TABLE, batch=batch_id, balanced=True)
        silver.unpersist()

    q = (
        table_stream(spark, data_dir, "position_messages")
        .writeStream.foreachBatch(enrich)
        .option("checkpointLocation", _checkpoint(lake, "gold"))
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return lake.read(*inputs.GOLD_TABLE)


def stream_hourly_fleet_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean speed per event-time hour; late rows still count."""
    lake = _stream_lake(spark, data_dir, "hourly_speed")
    silver = build_silver(table_stream(spark, data_dir, "position_messages"))
    hourly = silver.groupBy(F.window("datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("speed_over_ground_d").alias("avg_speed")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "messages", "avg_speed",
    )
    table = ("production", "hourly_fleet_speed")
    _finish(_complete_to_table(hourly, lake, "hourly_speed", table))
    return lake.read(*table)


def merge_sessions(lake: Lake, messages: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of bronze rows into the stored parts of ship sessions.

    The table holds one part per ship, day and session. Only days that the
    batch has messages of are written again, and there only the parts of its
    ships are joined anew. A batch that was merged before changes nothing.
    """
    new = segment_parts(build_silver(messages)).withColumn("event_date", F.to_date("start_time")).persist()
    stored = lake.create(*SESSION_PARTS, new.schema, partition_by="event_date")
    days = [r["event_date"] for r in new.select("event_date").distinct().collect()]
    if days:
        merged = merge_parts(stored.where(F.col("event_date").isin(days)), new).select(*new.columns)
        lake.replace_partitions(merged, *SESSION_PARTS, partition_by="event_date", batch=batch_id)
    new.unpersist()


def stream_ship_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each ship's messages split by more than thirty minutes of
    silence; late rows that bridge or extend sessions merge them.

    Parts of sessions are kept by day and joined across midnight when read.
    """
    lake = _stream_lake(spark, data_dir, "sessions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_sessions(lake, batch, batch_id)

    q = (
        table_stream(spark, data_dir, "position_messages")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", _checkpoint(lake, "session_parts"))
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return segments_of_parts(lake.read(*SESSION_PARTS))


def stream_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message count per exact device id."""
    lake = _stream_lake(spark, data_dir, "device_counts")
    counts = device_counts(table_stream(spark, data_dir, "position_messages"))
    table = ("production", "device_counts")
    _finish(_complete_to_table(counts, lake, "device_counts", table))
    return lake.read(*table)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of rejected bronze rows per reason."""
    lake = _stream_lake(spark, data_dir, "reject_monitor")
    counts = reject_reason_counts(rejected_messages(table_stream(spark, data_dir, "position_messages")))
    table = ("production", "reject_counts")
    _finish(_complete_to_table(counts, lake, "reject_monitor", table))
    return lake.read(*table)


def stream_watermarked_hourly_counts(
    spark: SparkSession, data_dir: str, delay: str = "2 hours"
) -> DataFrame:
    """Hourly message counts by event time, final once the watermark passes.

    Rows arriving more than ``delay`` behind the latest event time seen are
    dropped; each hour is emitted once, in append mode, to a file sink.
    """
    lake = _stream_lake(spark, data_dir, "watermarked_counts")
    silver = build_silver(table_stream(spark, data_dir, "position_messages"))
    counts = (
        silver.withColumn("_instant", ntz_to_instant(F.col("datetime")))
        .withWatermark("_instant", delay)
        .groupBy(F.window("_instant", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            instant_to_ntz(F.col("w.start")).alias("window_start"),
            instant_to_ntz(F.col("w.end")).alias("window_end"),
            "messages",
        )
    )
    table = ("production", "watermarked_hourly_counts")
    _finish(_file_sink(counts, lake, "watermarked_counts", table, None))
    return spark.read.parquet(lake.path(*table))


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving weather files into the current observation table.

    Each micro-batch writes only the days its files report on. Since the merge
    keeps the latest receipt per station hour whatever the order, arrival order
    and replays do not change the result.
    """
    lake = _stream_lake(spark, data_dir, "weather_upsert")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        inputs.merge_weather(lake, batch)

    q = (
        table_stream(spark, data_dir, "weather_files")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", _checkpoint(lake, "weather_upsert"))
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return lake.read(*inputs.OBSERVATIONS_TABLE).select(*OBSERVATION_COLUMNS)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving upload files into bronze, each distinct file once.

    Re-uploads and replays are recognised by the files loaded before, which
    are recorded together with their rows.
    """
    lake = _stream_lake(spark, data_dir, "upload_ingest")

    def load(batch: DataFrame, _batch_id: int) -> None:
        load_new_uploads(spark, batch, lake)

    q = (
        table_stream(spark, data_dir, "message_uploads")
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", _checkpoint(lake, "upload_ingest"))
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return uploaded_bronze(lake).select(*BRONZE_COLUMNS)
