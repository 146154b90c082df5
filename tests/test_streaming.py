"""Streaming jobs over a table split into several files equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shipwx.jobs import inputs
from shipwx.plans.messages import build_silver, rejected_messages
from shipwx.plans.profile import device_counts
from shipwx.plans.tracks import segments_of_parts, voyage_segments
from shipwx.store import Lake
from shipwx.streaming import jobs as streams
from tests.compare import assert_same_frames


def _split_copy(src_dir: str, parts: int) -> str:
    """A scratch folder holding each table as a folder of several Parquet files."""
    out = tempfile.mkdtemp(prefix="shipwx-stream-")
    for name in ("position_messages", "weather_files", "message_uploads"):
        table = pq.read_table(f"{src_dir}/{name}.parquet")
        step = max(1, -(-table.num_rows // parts))
        order = list(range(0, table.num_rows, step))[::-1]
        os.makedirs(os.path.join(out, f"{name}.parquet"))
        for i, start in enumerate(order):
            pq.write_table(table.slice(start, step), os.path.join(out, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return out


def _same(a, b):
    assert_same_frames(a, b)
    return True


def test_streams_equal_batch_and_restart_adds_nothing(spark, data_root):
    src = f"{data_root}/sf0.001"
    split = _split_copy(src, 4)
    batch_silver = build_silver(inputs.bronze(spark, src))
    assert _same(streams.stream_silver(spark, split), batch_silver)
    assert _same(streams.stream_silver(spark, split), batch_silver)
    assert _same(streams.stream_rejects(spark, split), rejected_messages(inputs.bronze(spark, src)))
    assert _same(streams.stream_device_counts(spark, split), device_counts(inputs.bronze(spark, src)))
    sessions = streams.stream_ship_sessions(spark, split)
    assert _same(sessions, voyage_segments(batch_silver))
    obs = streams.stream_weather_upsert(spark, split)
    assert _same(obs, inputs.stored_observations(spark, src))


def test_sessions_write_only_the_days_of_a_batch(spark, data_root, tmp_path):
    """Interleaved batches, one of them repeated, then one of a single ship and day."""
    bronze = inputs.bronze(spark, f"{data_root}/sf0.001").persist()
    silver = build_silver(bronze).persist()
    first = silver.where("device_id IS NOT NULL").orderBy("event_date", "device_id").first()
    lake = Lake(spark, str(tmp_path))
    for batch, part in ((0, 1), (1, 0), (1, 0), (2, 2)):
        streams.merge_sessions(lake, bronze.where(F.pmod(F.xxhash64(*bronze.columns), F.lit(3)) == part), batch)
    before = lake.read(*streams.SESSION_PARTS)
    assert _same(segments_of_parts(before), voyage_segments(silver))

    # One ship's messages of one day come once more.
    sent = build_silver(bronze.withColumn("sent", F.col("datetime")), ("sent",))
    sent = sent.where((F.col("device_id") == first["device_id"]) & (F.col("event_date") == first["event_date"]))
    again = bronze.join(sent.select("device_id", F.col("sent").alias("datetime")).distinct(), ["device_id", "datetime"], "left_semi")
    streams.merge_sessions(lake, again, 3)
    after = lake.read(*streams.SESSION_PARTS)
    assert _same(segments_of_parts(after), voyage_segments(silver.unionByName(build_silver(again))))
    rewritten = set(after.inputFiles()) - set(before.inputFiles())
    assert rewritten and all(f"event_date={first['event_date']}" in path for path in rewritten)
