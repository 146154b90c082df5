"""Uploaded message CSV files to bronze records.

Each upload row holds one whole CSV file. Spark spreads the files over tasks
and, inside a task, Python's C-implemented ``csv`` reader splits each file
into records; everything else (de-duplication of re-uploads, validity,
typing, quarantine) is Spark. CSV rules: a leading byte-order mark is
ignored, the first record is the header, LF and CRLF both end records, blank
lines are skipped, and double-quoted fields may hold commas, doubled quotes
and line breaks. An unquoted empty field is null; a quoted empty field is an
empty string. A record is valid with exactly six fields and an
``address_port`` that is empty or an integer in int range.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.schemas import BRONZE_COLUMNS

_RECORD_SCHEMA = (
    "file_id long, line int, n_fields int, "
    + ", ".join(f"f{i} string" for i in range(len(BRONZE_COLUMNS)))
)
_RECORDS_PER_BATCH = 10_000
_PORT = r"^[+-]?[0-9]+$"

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def restored(field: str | None, lone: str) -> str | None:
    return field.replace(lone, "\r") if field else field


def _records(content: str) -> Iterator[tuple[int, list[str | None]]]:
    """First line and fields of each record after the header."""
    if content.startswith("\ufeff"):
        content = content[1:]
    # Records end with LF or CRLF; a return by itself belongs to its field.
    lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in content)
    content = re.sub(r"\r(?!\n)", lone, content)
    header_seen = False
    start = 1
    reader = csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL)
    for record in reader:
        line = start
        start = reader.line_num + 1
        if not record:
            continue
        if header_seen:
            yield line, [restored(field, lone) for field in record]
        header_seen = True


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of all files, a bounded number at a time, holding one file's text at a time."""
    width = len(BRONZE_COLUMNS)
    types = [pa.int64(), pa.int32(), pa.int32(), *[pa.string()] * width]
    names = ["file_id", "line", "n_fields", *[f"f{i}" for i in range(width)]]
    csv.field_size_limit(sys.maxsize)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows: list[tuple] = []
    for files in batches:
        for file_id, content in zip(files["file_id"], files["content"], strict=True):
            if not content.is_valid:
                continue
            for line, record in _records(content.as_py()):
                fields = (record + [None] * width)[:width]
                rows.append((file_id.as_py(), line, len(record), *fields))
                if len(rows) == _RECORDS_PER_BATCH:
                    yield batch(rows)
                    rows = []
    if rows:
        yield batch(rows)


def first_uploads(uploads: DataFrame) -> DataFrame:
    """One upload per distinct (file_name, content): the earliest by
    ``uploaded_at``, then ``file_id``. Grouping uses a content hash, so the
    shuffle carries fixed-size keys, not file bodies."""
    keyed = uploads.withColumn("content_sha", F.sha2(F.col("content"), 256))
    first = keyed.groupBy("file_name", "content_sha").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("_first")
    )
    return first.select(
        "file_name", "content_sha", F.col("_first.file_id").alias("first_file_id")
    )


def upload_records(uploads: DataFrame) -> DataFrame:
    """Every CSV record of every given upload, with validity and reason.

    Columns: ``file_id``, ``line`` (first physical line of the record),
    ``n_fields``, the six bronze columns (``address_port`` typed) and
    ``reason`` (null for a valid record).
    """
    raw = uploads.select("file_id", "content").mapInArrow(_split_files, _RECORD_SCHEMA)
    port_text = F.col("f3")
    port = port_text.try_cast("int")
    port_ok = port_text.isNull() | (port_text == "") | (port_text.rlike(_PORT) & port.isNotNull())
    reason = (
        F.when(F.col("n_fields") != len(BRONZE_COLUMNS), F.lit("wrong_field_count"))
        .when(~port_ok, F.lit("bad_port"))
    )
    return raw.select(
        "file_id",
        "line",
        "n_fields",
        *[
            (F.when(port_ok, port) if name == "address_port" else F.col(f"f{i}")).alias(name)
            for i, name in enumerate(BRONZE_COLUMNS)
        ],
        reason.alias("reason"),
    )


def load_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid bronze rows with ``file_id``, quarantined records) of the
    distinct files among ``uploads``; re-uploads are skipped."""
    firsts = first_uploads(uploads).select(F.col("first_file_id").alias("file_id"))
    distinct_files = uploads.join(firsts, "file_id", "left_semi")
    records = upload_records(distinct_files)
    valid = records.where(F.col("reason").isNull()).select("file_id", *BRONZE_COLUMNS)
    quarantine = records.where(F.col("reason").isNotNull()).select(
        "file_id", "line", "reason", *[F.col(c).cast("string").alias(c) for c in BRONZE_COLUMNS]
    )
    return valid, quarantine


def upload_report(uploads: DataFrame) -> DataFrame:
    """Per upload: record counts and the first upload of the same file."""
    firsts = first_uploads(uploads)
    keyed = uploads.withColumn("content_sha", F.sha2(F.col("content"), 256)).join(
        firsts, ["file_name", "content_sha"]
    )
    counts = upload_records(uploads).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )
    return keyed.join(counts, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("malformed", F.lit(0)).alias("malformed"),
        "first_file_id",
    )
