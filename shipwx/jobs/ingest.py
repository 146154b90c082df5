"""Incremental ingest jobs: uploaded CSV files, incremental silver, weather
merges and the daily refresh.

Every step can be stopped and started again: a load's rows appear in their
table together with the record of the files they came from, or not at all.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.functions.time import ntz_literal
from shipwx.jobs import inputs
from shipwx.plans.gold import build_gold, enrichment_side
from shipwx.plans.messages import (
    build_silver,
    parse_outcomes,
    silver_of_outcomes,
    with_cells,
)
from shipwx.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS
from shipwx.sources.uploads import first_uploads, upload_records, upload_report
from shipwx.store import Lake

UPLOADS = ("staging", "upload_records")
UPLOADED_PARSED = ("production", "uploaded_messages_parsed")

_UPLOAD_TEXTS = ["reason", *BRONZE_COLUMNS, "file_name", "content_sha", "kind"]


def _as_upload_rows(df: DataFrame, kind: str) -> DataFrame:
    """Rows in the columns of the table of uploads, null where ``df`` has no such column."""
    texts = {c: (F.col(c) if c in df.columns else F.lit(None)).cast("string") for c in _UPLOAD_TEXTS}
    texts["kind"] = F.lit(kind)
    line = F.col("line") if "line" in df.columns else F.lit(None).cast("int")
    return df.select("file_id", line.alias("line"), *[c.alias(n) for n, c in texts.items()])


def load_new_uploads(spark: SparkSession, uploads: DataFrame, lake: Lake) -> DataFrame | None:
    """Load the records of files not loaded before.

    Valid records, malformed ones with line and reason, and the list of files
    loaded go into one table, partitioned by these three kinds. They appear
    together or not at all, so a stopped load starts again without loss or
    repeats. Returns the valid records of all files loaded so far (bronze
    columns and ``file_id``), or None when there are none.
    """
    firsts = first_uploads(uploads)
    pending = uploads.join(
        firsts.select(F.col("first_file_id").alias("file_id")), "file_id", "left_semi"
    )
    pending = pending.withColumn("content_sha", F.sha2("content", 256))
    if lake.exists(*UPLOADS):
        # By name and content, so a file uploaded again under a new id is skipped too.
        done = lake.read(*UPLOADS).where("kind = 'file'").select("file_name", "content_sha")
        pending = pending.join(done, ["file_name", "content_sha"], "left_anti")
    pending = pending.persist()
    if not pending.isEmpty():
        records = upload_records(pending)
        kind = F.when(F.col("reason").isNull(), "valid").otherwise("malformed")
        rows = _as_upload_rows(records, "valid").withColumn("kind", kind)
        lake.append(rows.unionByName(_as_upload_rows(pending, "file")), *UPLOADS, partition_by="kind")
    pending.unpersist()
    return uploaded_bronze(lake) if lake.exists(*UPLOADS) else None


def uploaded_bronze(lake: Lake) -> DataFrame:
    """Valid records of all uploads loaded, as bronze rows with their ``file_id``."""
    valid = lake.read(*UPLOADS).where("kind = 'valid'")
    return valid.select(*BRONZE_COLUMNS, "file_id").withColumn("address_port", F.col("address_port").cast("int"))


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each distinct uploaded CSV file into bronze once."""
    lake = Lake.for_inputs(spark, data_dir)
    loaded = load_new_uploads(spark, inputs.uploads(spark, data_dir), lake)
    if loaded is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return loaded.select(*BRONZE_COLUMNS)


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: records, valid, malformed, and the first identical upload."""
    return upload_report(inputs.uploads(spark, data_dir))


def append_new_silver(spark: SparkSession, uploaded: DataFrame, lake: Lake) -> DataFrame | None:
    """Parse uploaded bronze rows of files not parsed before, and append them
    to silver and rejects of uploads, both stored by event_date.

    One append holds all of a run's rows, with their file, so the table itself
    tells which files are done.
    """
    pending = uploaded
    if lake.exists(*UPLOADED_PARSED):
        done = lake.read(*UPLOADED_PARSED).select("file_id").distinct()
        pending = uploaded.join(done, "file_id", "left_anti")
    if not pending.isEmpty():
        outcomes = parse_outcomes(pending, carry=("file_id",))
        lake.append(outcomes, *UPLOADED_PARSED, partition_by=["accepted", "event_date"])
    if not lake.exists(*UPLOADED_PARSED):
        return None
    return silver_of_outcomes(lake.read(*UPLOADED_PARSED), ("file_id",))


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of uploaded records, each file parsed and appended once."""
    lake = Lake.for_inputs(spark, data_dir)
    uploaded = load_new_uploads(spark, inputs.uploads(spark, data_dir), lake)
    silver = append_new_silver(spark, uploaded, lake) if uploaded is not None else None
    if silver is None:
        return spark.createDataFrame([], build_silver(inputs.bronze(spark, data_dir)).schema)
    return silver.select(*SILVER_COLUMNS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new uploads, rebuild silver and rejects, merge new weather files
    and rebuild gold. Each step is idempotent, so a stopped run simply runs
    again; a run with no new files rebuilds the same tables."""
    lake = Lake.for_inputs(spark, data_dir).child("refresh")
    uploaded = load_new_uploads(spark, inputs.uploads(spark, data_dir), lake)
    bronze = inputs.bronze(spark, data_dir)
    if uploaded is not None:
        bronze = bronze.unionByName(uploaded.select(*BRONZE_COLUMNS))
    silver, _ = inputs.write_parsed(lake, bronze)
    observations = inputs.merge_weather(lake, inputs.weather_files(spark, data_dir))
    gold = build_gold(silver, observations, to_store=True)
    return lake.overwrite(gold, *inputs.GOLD_TABLE, partition_by="event_date", balanced=True)


def affected_cell_days(before: DataFrame, after: DataFrame, silver_days: DataFrame) -> DataFrame:
    """Cells and event days whose gold rows can change when the enrichment side
    changes from ``before`` to ``after`` (both one row per cell and hour).

    A message's nearest observation can change only if a changed observation
    lies between that message's neighbouring observations, so it suffices to
    recompute the days spanned by each changed observation's neighbours, on
    the side where it occurs. Open ends are clamped to the days present.
    """
    cell = ["lat", "lon"]

    def spans(side: DataFrame, changed: DataFrame) -> DataFrame:
        w = Window.partitionBy(*cell).orderBy("obs_time")
        with_nb = side.withColumns(
            {"_prev": F.lag("obs_time").over(w), "_next": F.lead("obs_time").over(w)}
        )
        return with_nb.join(changed, [*cell, "obs_time"], "left_semi").select(
            *cell, F.to_date("_prev").alias("_lo"), F.to_date("_next").alias("_hi")
        )

    cols = before.columns
    removed = before.exceptAll(after.select(*cols)).select(*cell, "obs_time")
    added = after.select(*cols).exceptAll(before).select(*cell, "obs_time")
    ranges = spans(before, removed).unionByName(spans(after, added))
    first, last = silver_days.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        return ranges.limit(0).select(*cell, F.col("_lo").alias("event_date"))
    ranges = ranges.select(
        *cell,
        F.greatest(F.coalesce("_lo", F.lit(first)), F.lit(first)).alias("_lo"),
        F.least(F.coalesce("_hi", F.lit(last)), F.lit(last)).alias("_hi"),
    ).where("_lo <= _hi")
    return ranges.select(*cell, F.explode(F.sequence("_lo", "_hi")).alias("event_date")).distinct()


def refresh_gold(lake: Lake, silver: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring stored gold, built with the observations ``before``, to ``after``.

    Only rows of affected cells and days are matched anew, and moved by day
    before the weather widens them. Others of those days are copied, and other
    days keep their files.
    """
    key = ["lat", "lon", "event_date"]
    days = silver.select("event_date").distinct()
    # Each side is read several times to compare them, and the later one again to match rows anew.
    sides = [enrichment_side(before).persist(), enrichment_side(after).persist()]
    affected = affected_cell_days(*sides, days).persist()
    touched = [r["event_date"] for r in affected.select("event_date").distinct().collect()]
    gold = lake.read(*inputs.GOLD_TABLE)
    if touched:
        on_days = F.col("event_date").isin(touched)
        same = gold.where(on_days).join(affected, key, "left_anti").select(*gold.columns)
        changed = with_cells(silver.where(on_days)).join(affected, key, "left_semi").select(*silver.columns)
        rows = same.hint("rebalance", "event_date").unionByName(build_gold(changed, after, to_store=True))
        gold = lake.replace_partitions(rows, *inputs.GOLD_TABLE, partition_by="event_date", balanced=True)
    for held in (affected, *sides):
        held.unpersist()
    return gold


def late_weather_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2019, 2, 20),
) -> DataFrame:
    """Build gold from weather received before ``cutoff``, then merge the late
    files and refresh only what they affect; the result equals a full rebuild
    over all files."""
    lake = Lake.for_inputs(spark, data_dir).child(f"late_refresh_{uuid.uuid4().hex}")
    files = inputs.weather_files(spark, data_dir)
    silver = inputs.stored_silver(spark, data_dir)
    before = inputs.merge_weather(lake, files.where(F.col("received_at") < ntz_literal(cutoff)))
    first = build_gold(silver, before, to_store=True)
    lake.overwrite(first, *inputs.GOLD_TABLE, partition_by="event_date", balanced=True)
    return refresh_gold(lake, silver, before, inputs.merge_weather(lake, files))
