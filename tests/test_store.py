"""Stored tables: states, partitions, repeated batches, and setting up the layer tables."""

import pytest
from pyspark.sql import functions as F

from shipwx.jobs import layers
from shipwx.store import ConcurrentWriteError, Lake, MissingTableError, UnknownNamespaceError


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def _numbers(spark, n, day=1):
    return spark.range(n).select("id", F.lit(day).alias("day"))


def test_rebuilt_tables_leave_their_readers_alone(spark, lake):
    first = lake.overwrite(spark.range(5), "staging", "numbers")
    lake.overwrite(_numbers(spark, 7), "staging", "numbers")
    assert first.count() == 5
    assert lake.read("staging", "numbers").columns == ["id", "day"]


def test_partitions_are_replaced_alone(spark, lake):
    table = ("staging", "numbers")
    whole = lake.overwrite(_numbers(spark, 5, 1).union(_numbers(spark, 5, 2)).union(_numbers(spark, 5, 3)), *table, "day")
    after = lake.replace_partitions(_numbers(spark, 9, 2), *table, "day", emptied=[2, 3])
    assert {r["day"]: r["count"] for r in after.groupBy("day").count().collect()} == {1: 5, 2: 9}
    kept = set(whole.where("day = 1").inputFiles()) & set(after.inputFiles())
    assert kept and len(set(after.inputFiles()) - kept) == 1
    assert whole.count() == 15


def test_a_batch_is_added_once(spark, lake):
    for batch in (0, 1, 1, 0):
        lake.append(_numbers(spark, 3), "staging", "numbers", "day", batch=batch)
    assert lake.read("staging", "numbers").count() == 6
    with pytest.raises(ValueError):
        lake.append(spark.range(3), "staging", "numbers")


def test_of_two_writers_at_once_one_fails(spark, lake):
    path = lake.path("staging", "numbers")
    seen, state = lake._latest(path)
    lake.overwrite(spark.range(5), "staging", "numbers")
    with pytest.raises(ConcurrentWriteError):
        lake._publish(path, seen, {"dropped": True})
    assert lake.read("staging", "numbers").count() == 5


def test_drop_and_create(spark, lake):
    lake.drop("staging", "numbers")
    with pytest.raises(MissingTableError):
        lake.read("staging", "numbers")
    schema = _numbers(spark, 1).schema
    assert lake.create("staging", "numbers", schema).count() == 0
    lake.append(_numbers(spark, 4), "staging", "numbers")
    assert lake.create("staging", "numbers", spark.range(1).schema).columns == ["id", "day"]
    assert lake.read("staging", "numbers").count() == 4
    lake.drop("staging", "numbers")
    assert not lake.exists("staging", "numbers")
    for act in (lake.drop, lake.exists):
        with pytest.raises(UnknownNamespaceError):
            act("prod", "numbers")


def test_layer_tables_are_set_up_anew(spark, data_root, lake):
    data_dir = f"{data_root}/sf0.001"
    lake.overwrite(spark.range(5), "production", "other")
    lake.overwrite(spark.range(5), "production", "raw_messages_cleaned")  # as a failed setup left it
    first = layers.layer_tables_reset(spark, data_dir, lake).collect()
    assert sorted(layers.layer_tables_reset(spark, data_dir, lake).collect()) == sorted(first)
    assert lake.read("production", "other").count() == 5
    rows = {r["table_name"]: r["table_rows"] for r in first}
    assert rows == {
        "raw_messages": layers.inputs.bronze(spark, data_dir).count(),
        "raw_messages_cleaned": layers.silver_build(spark, data_dir).count(),
        "raw_messages_cleaned_weather": layers.gold_build(spark, data_dir).count(),
    }
    bronze = sorted((r["position"], r["column_name"], r["column_type"]) for r in first if r["table_name"] == "raw_messages")
    assert bronze[0] == (1, "device_id", "string") and bronze[3] == (4, "address_port", "int") and len(bronze) == 6
    last = {r["table_name"]: r["column_type"] for r in first if r["column_name"] == "event_date"}
    assert set(last.values()) == {"date"} and len(last) == 2
