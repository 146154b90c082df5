r"""Headed CSV folders that read back to the same rows.

Fields with commas, quotes or line breaks are quoted with doubled quotes.
Null and empty text must stay apart: nulls are written as ``\N`` (the
PostgreSQL COPY convention) and empty strings as a quoted empty field. A text
that is itself ``\N``, after any number of backslashes, gets one more backslash
when written and loses it when read.
Surrounding blanks are kept, and times are written with microseconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: A file whose fields may hold line breaks is read by one task from start to end, so files are kept short.
_RECORDS_PER_FILE = 100_000
_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(df[c]).alias(c) if c in texts else df[c] for c in df.columns])


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N\z"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv_folder(df: DataFrame, path: str, records_per_file: int = _RECORDS_PER_FILE) -> None:
    """Write ``df`` as a new folder of headed CSV files; an error if the folder exists.

    No file has more than ``records_per_file`` records.
    """
    rows = _with_texts(df, _escaped)
    rows.write.options(**_OPTIONS, maxRecordsPerFile=records_per_file).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv_folder with the given schema."""
    return _with_texts(spark.read.schema(schema).options(**_OPTIONS).csv(path), _unescaped)
