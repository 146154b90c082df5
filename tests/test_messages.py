"""Payload parsing and epoch conversion on hand-built rows."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipwx.functions import epoch_text_to_timestamp, scrub_noise
from shipwx.plans.messages import build_silver, parse_messages, parse_outcomes, rejected_messages
from shipwx.schemas import BRONZE_SCHEMA

# The payloads and envelopes below are samples of the feed with plain values; many are deliberately corrupted.
VALID = "A,51.31831,N,4.18015,E,0.0,1.59,150218,0.8,W"

PAYLOAD_CASES = [
    (VALID, None, (51.31831, 4.18015)),
    ("Invalid message", "too_few_fields", None),
    ("A,51.31831,N", "too_few_fields", None),
    ("A,5$1.#5,N,4.5,E,1,2,150218,0.8,E", None, (51.5, 4.5)),
    ("A,-51.5,N,4.5,E,1,2,150218,0.8,E", None, (51.5, 4.5)),
    ("V,951.5,N,4.5,E,1,2,150218,0.8,E,extra", None, (951.5, 4.5)),
    ("A,51.5,N,4.5,E,1,2,150218,0.8,", None, (51.5, 4.5)),
    ("A,51.,N,.5,E,1e1,2,010218,0.8,E", None, (51.0, 0.5)),
    ("A,51.5,N,4.5,E,1,2,150218,0.8", "too_few_fields", None),
    ("A,51.5d,N,4.5,E,1,2,150218,0.8,E", "bad_number", None),
    ("A,51.5.1,N,4.5,E,1,2,150218,0.8,E", "bad_number", None),
    ("A,,N,4.5,E,1,2,150218,0.8,E", "bad_number", None),
    ("A,51.5,N,4.5,E,nan,2,150218,0.8,E", "bad_number", None),
    ("A,51.5,N,4.5,E,1e999,2,150218,0.8,E", "bad_number", None),
    ("A,５1.5,N,4.5°,E,1,2,150218,0.8,E", None, (1.5, 4.5)),
    (None, "null_message", None),
    ("", "too_few_fields", None),
]


def _bronze(spark, payloads, times=None):
    times = times or ["1550066999"] * len(payloads)
    rows = [("st-1a2090", t, "192.0.2.1", 4000, f"msg_{i}", p) for i, (p, t) in enumerate(zip(payloads, times))]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.mark.parametrize("payload,reason,position", PAYLOAD_CASES)
def test_payload_cases(spark, payload, reason, position):
    bronze = _bronze(spark, [payload])
    silver = build_silver(bronze).collect()
    rejects = rejected_messages(bronze).collect()
    assert len(silver) + len(rejects) == 1
    if reason is None:
        assert (silver[0]["latitude"], silver[0]["longitude"]) == position
        assert silver[0]["datetime"] == dt.datetime(2019, 2, 13, 14, 9, 59)
        assert silver[0]["event_date"] == dt.date(2019, 2, 13)
    else:
        assert rejects[0]["reject_reason"] == reason
        assert rejects[0]["raw_message"] == payload


def test_valid_message_has_all_ten_fields(spark):
    msg = parse_messages(_bronze(spark, [VALID])).select("msg.*").first().asDict()
    assert msg == {
        "data_status": "A", "latitude": 51.31831, "latitude_direction": "N",
        "longitude": 4.18015, "longitude_direction": "E", "speed_over_ground_d": 0.0,
        "true_course": 1.59, "ut_date": 150218.0, "mag_var_d": 0.8, "mag_var_dir": "W",
    }


EPOCH_CASES = [
    ("1550066999", dt.datetime(2019, 2, 13, 14, 9, 59)),
    (" 1550066999", dt.datetime(2019, 2, 13, 14, 9, 59)),
    ("1550066999.5", dt.datetime(2019, 2, 13, 14, 9, 59, 500000)),
    ("1550066999.1234567", dt.datetime(2019, 2, 13, 14, 9, 59, 123456)),
    ("1550066999000", None),
    ("2019-02-13T14:09:59", None),
    ("-1550066999", None),
    ("1e9", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("253402300799", dt.datetime(9999, 12, 31, 23, 59, 59)),
    ("253402300800", None),
    ("0", dt.datetime(1970, 1, 1)),
]


def test_epoch_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in EPOCH_CASES], "t string")
    got = df.select(epoch_text_to_timestamp(F.col("t")).alias("x")).collect()
    assert [r["x"] for r in got] == [want for _, want in EPOCH_CASES]


def test_bad_timestamp_is_rejected_after_payload_checks(spark):
    bronze = _bronze(spark, [VALID, "A,51.31831,N"], ["junk", "junk"])
    reasons = sorted(r["reject_reason"] for r in rejected_messages(bronze).collect())
    assert reasons == ["bad_timestamp", "too_few_fields"]


def test_silver_plus_rejects_is_bronze_with_repeats(spark):
    payloads = [VALID, VALID, None, "x", "A,51.5d,N,4.5,E,1,2,150218,0.8,E"]
    bronze = _bronze(spark, payloads, ["1550066999", "1550066999", "1", "2", "3"])
    assert build_silver(bronze).count() + rejected_messages(bronze).count() == 5
    assert build_silver(bronze).count() == 2


noise = st.sampled_from(list("$#*~ -° "))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), noise), max_size=4))
def test_symbol_noise_never_changes_a_parse(spark, insertions):
    noisy = VALID
    for pos, ch in insertions:
        pos = pos % (len(noisy) + 1)
        noisy = noisy[:pos] + ch + noisy[pos:]
    df = _bronze(spark, [VALID, noisy])
    msgs = [r["msg"] for r in parse_messages(df).collect()]
    assert msgs[0] == msgs[1]


@settings(max_examples=10, deadline=None)
@given(st.text(max_size=40))
def test_scrub_is_idempotent_and_clean(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once, twice = df.select(
        scrub_noise(F.col("t")).alias("a"), scrub_noise(scrub_noise(F.col("t"))).alias("b")
    ).first()
    assert once == twice
    assert all(c.isascii() and (c.isalnum() or c in ".,") for c in once)


def test_silver_plan_has_no_shuffle_and_no_python(spark):
    plan = build_silver(_bronze(spark, [VALID]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parsing_stays_within_what_java_compiles(spark):
    rows = spark.createDataFrame([], BRONZE_SCHEMA).union(spark.range(3).selectExpr(*["null"] * len(BRONZE_SCHEMA)))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = parse_outcomes(rows)._jdf.queryExecution().explainString(mode)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # bytes; a longer method is interpreted on every call


def test_payload_fields_are_not_looked_at_one_by_one(spark):
    plan = parse_outcomes(_bronze(spark, [VALID]))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # Spark interprets these for every row


def test_long_runs_of_digits_are_read_once(spark):
    # Made up for the test: a number of 300 digits is finite, one of 400 is not.
    payloads = [f"A,{'1' * n},N,4.5,E,1,2,150218,0.8,E" for n in (300, 400)]
    reasons = [r["reject_reason"] for r in parse_outcomes(_bronze(spark, payloads)).collect()]
    assert reasons == [None, "bad_number"]
