"""Uploaded CSV files: format edge cases and re-uploads."""

import datetime as dt

import pyarrow as pa

from shipwx.jobs.ingest import load_new_uploads
from shipwx.sources import uploads
from shipwx.sources.uploads import load_uploads, upload_report
from shipwx.store import Lake

# File contents below are made up for the test, with deliberately malformed records.
HEADER = "device_id,datetime,address_ip,address_port,original_message_id,raw_message"


def _uploads(spark, files):
    rows = [(i + 1, name, dt.datetime(2019, 2, 1, i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp_ntz, content string")


def test_csv_rules(spark):
    content = (
        "﻿" + HEADER + "\r\n"
        'st-a,1550066999,192.0.2.1,4000,msg_1,"A,51.5,N,4.5,E,1,2,150218,0.8,E"\r\n'
        "\r\n"
        'st-b,,192.0.2.1,,msg_2,""\r\n'
        'st-c,1,192.0.2.1,p4000,msg_3,x\r\n'
        'st-d,1,192.0.2.1,4000,msg_4\r\n'
        'st-e,1,192.0.2.1,99999999999,msg_5,x\r\n'
        'st-f,1, 192.0.2.1 ,4000,msg_6,"say ""hi""\nnext line"'
    )
    valid, bad = load_uploads(_uploads(spark, [("a.csv", content)]))
    rows = {r["device_id"]: r for r in valid.collect()}
    assert set(rows) == {"st-a", "st-b", "st-f"}
    assert rows["st-b"]["datetime"] is None and rows["st-b"]["raw_message"] == ""
    assert rows["st-b"]["address_port"] is None
    assert rows["st-f"]["address_ip"] == " 192.0.2.1 "
    assert rows["st-f"]["raw_message"] == 'say "hi"\nnext line'
    reasons = {r["device_id"]: (r["reason"], r["line"]) for r in bad.collect()}
    assert reasons == {"st-c": ("bad_port", 5), "st-d": ("wrong_field_count", 6), "st-e": ("bad_port", 7)}


def test_reupload_is_loaded_once(spark):
    content = HEADER + "\nst-a,1,192.0.2.1,4000,msg_1,x\n"
    ups = _uploads(spark, [("a.csv", content), ("a.csv", content), ("b.csv", content)])
    valid, _ = load_uploads(ups)
    assert sorted(r["file_id"] for r in valid.collect()) == [1, 3]
    report = {r["file_id"]: r["first_file_id"] for r in upload_report(ups).collect()}
    assert report == {1: 1, 2: 1, 3: 3}


def test_reupload_in_a_later_batch_is_skipped(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    content = HEADER + "\nst-a,1,192.0.2.1,4000,msg_1,x\n"
    ups = _uploads(spark, [("a.csv", content), ("a.csv", content), ("b.csv", content)])
    assert load_new_uploads(spark, ups.where("file_id = 1"), lake).count() == 1
    loaded = load_new_uploads(spark, ups.where("file_id > 1"), lake)
    assert sorted(r["file_id"] for r in loaded.collect()) == [1, 3]


def test_records_leave_a_task_in_bounded_batches():
    # Made-up files: one upload much longer than a batch, one without content.
    text = "a,b,c,d,e,f\n" + "x,1,ip,2,m,r\n" * 25_000
    files = pa.RecordBatch.from_pydict({"file_id": [1, 2, 3], "content": [text, None, text]})
    sizes = [b.num_rows for b in uploads._split_files(iter([files]))]
    assert sum(sizes) == 50_000 and max(sizes) <= 10_000
