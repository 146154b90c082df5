"""Physical plan properties that matter at scale."""

from shipwx.jobs import inputs, metrics
from shipwx.plans.gold import build_gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_metric_prunes_partitions_and_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = metrics.ship_hourly_avg_speed(spark, d)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "ReadSchema: struct<device_id:string,datetime:timestamp_ntz,speed_over_ground_d:double>" in text
