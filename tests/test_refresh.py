"""Stored-table jobs: idempotent reloads, CSV round trip, namespaces."""

import pytest
from pyspark.sql import functions as F

from shipwx.jobs import ingest, inputs, layers
from shipwx.store import Lake, UnknownNamespaceError
from tests.compare import _rows


def _multiset(df):
    return _rows(df.toPandas(), list(df.columns))


def test_reloads_add_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = ingest.bronze_csv_load(spark, d).count()
    assert ingest.bronze_csv_load(spark, d).count() == first > 0
    silver_first = ingest.silver_incremental_append(spark, d).count()
    assert ingest.silver_incremental_append(spark, d).count() == silver_first
    gold = ingest.daily_refresh(spark, d)
    rows = gold.count()
    assert ingest.daily_refresh(spark, d).count() == rows
    assert rows == inputs.silver(spark, d).count() + silver_first


def test_late_weather_refresh_equals_full_rebuild(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert _multiset(ingest.late_weather_refresh(spark, d)) == _multiset(layers.gold_build(spark, d))


def test_refresh_moves_messages_before_the_weather_widens_them(spark, data_root, monkeypatch):
    plans = []
    replace = Lake.replace_partitions

    def recorded(lake, df, namespace, table, *args, **options):
        if (namespace, table) == inputs.GOLD_TABLE:
            plans.append((df._jdf.queryExecution().optimizedPlan().toString(), options.get("balanced", False)))
        return replace(lake, df, namespace, table, *args, **options)

    monkeypatch.setattr(Lake, "replace_partitions", recorded)
    ingest.late_weather_refresh(spark, f"{data_root}/sf0.001")
    [(plan, balanced)] = plans
    # Copied rows and rows matched anew are each moved by day on their own, the latter below the joins with weather.
    assert balanced and plan.count("RebalancePartitions") == 2
    assert plan.rindex("RebalancePartitions") > plan.index("Join LeftOuter")


def test_layer_scan_rejects_unknown_namespace(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert layers.layer_table_scan(spark, d).count() == inputs.bronze(spark, d).count()
    with pytest.raises(UnknownNamespaceError):
        layers.layer_table_scan(spark, d, namespace="prod")
    with pytest.raises(LookupError):
        layers.layer_table_scan(spark, d, namespace="production", table="missing")


def test_backfill_gives_gold_of_its_days(spark, data_root):
    import datetime as dt

    d, day = f"{data_root}/sf0.001", dt.date(2019, 2, 11)
    got = layers.gold_day_backfill(spark, d, day, day)
    want = layers.gold_build(spark, d).where(F.col("event_date") == day)
    assert _multiset(got) == _multiset(want)
