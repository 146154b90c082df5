"""Bronze to silver: parse position payloads and epoch times.

The whole parse is one projection of native expressions, so it runs inside
whole-stage codegen with no shuffle and no Python. A payload is scrubbed of
noise, split on commas and needs at least ten fields; the six numeric fields
must each match the number grammar and be finite. The envelope time must be
epoch-seconds text. Rows failing any test go to the rejects with the first
reason that applies, so silver plus rejects always equals bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwx.functions import (
    epoch_text_to_timestamp,
    scrub_noise,
    signed_degrees,
    truncate_cell,
)
from shipwx.functions.text import UNSIGNED_NUMBER
from shipwx.schemas import BRONZE_COLUMNS, ENVELOPE_COLUMNS, PAYLOAD_FIELDS, SILVER_COLUMNS

REJECT_REASONS = ["null_message", "too_few_fields", "bad_number", "bad_timestamp"]
MIN_FIELDS = len(PAYLOAD_FIELDS)
#: A scrubbed payload with enough fields and a number wherever one belongs.
PAYLOAD_PATTERN = "^" + ",".join(UNSIGNED_NUMBER if numeric else "[^,]*+" for _, numeric in PAYLOAD_FIELDS) + "(?:,|$)"


def _split_payload(bronze: DataFrame, payload_col: str) -> DataFrame:
    """Add ``_parts``, the fields of the scrubbed payload, and ``_numbers``, its numeric
    ones: null unless there are enough fields and a number wherever one belongs.

    One pattern tests the whole payload, so no field is looked at by itself.
    """
    scrubbed = bronze.withColumn("_scrubbed", scrub_noise(F.col(payload_col)))
    parts = scrubbed.withColumn("_parts", F.split("_scrubbed", ",", -1))
    values = [F.get("_parts", F.lit(i)).try_cast("double") for i, (_, numeric) in enumerate(PAYLOAD_FIELDS) if numeric]
    numbers = F.when(F.col("_scrubbed").rlike(PAYLOAD_PATTERN), F.array(*values))
    return parts.withColumn("_numbers", numbers).drop("_scrubbed")


def _payload_outcome() -> tuple[Column, Column]:
    """(parsed struct or null, all-numbers-valid flag) of a payload split by ``_split_payload``.

    A number such as ``1e999`` fits the grammar but is infinite, and so not valid.
    """
    values, n = [], 0
    for i, (name, numeric) in enumerate(PAYLOAD_FIELDS):
        values.append((F.get("_numbers", F.lit(n)) if numeric else F.get("_parts", F.lit(i))).alias(name))
        n += numeric
    numbers_ok = F.coalesce(F.array_max("_numbers") < F.lit(float("inf")), F.lit(False))
    return F.when(numbers_ok, F.struct(*values)), numbers_ok


def parse_messages(bronze: DataFrame, payload_col: str = "raw_message") -> DataFrame:
    """Add ``msg``: the ten parsed payload fields as a struct, null if invalid."""
    msg, _ = _payload_outcome()
    return _split_payload(bronze, payload_col).withColumn("msg", msg).drop("_parts", "_numbers")


def _parse_outcomes(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One column ``o``: per bronze row, the row with ``_msg``, ``_event_time``
    and ``reject_reason`` (null when accepted).

    The scrubbed, split payload is projected once as a column; the outcome is
    then built inside a one-element ``explode``. A Filter on the generated
    column cannot be pushed below the generator, so the parse is evaluated
    once per row; a Filter on plain derived columns would instead have the
    whole parse inlined into its condition and computed again above it.
    """
    raw = F.col("raw_message")
    staged = _split_payload(bronze.select(*BRONZE_COLUMNS, *carry), "raw_message").withColumn(
        "_event_time", epoch_text_to_timestamp(F.col("datetime"))
    )
    msg, numbers_ok = _payload_outcome()
    reason = (
        F.when(raw.isNull(), F.lit("null_message"))
        .when(F.size("_parts") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(F.col("_event_time").isNull(), F.lit("bad_timestamp"))
    )
    outcome = F.struct(
        *[F.col(c) for c in BRONZE_COLUMNS],
        *[F.col(c) for c in carry],
        msg.alias("_msg"),
        F.col("_event_time"),
        reason.alias("reject_reason"),
    )
    return staged.select(F.explode(F.array(outcome)).alias("o"))


def build_silver(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed silver rows: one per accepted bronze row, repeats kept.

    ``carry`` names extra bronze columns (such as a source file id) passed
    through unchanged after the silver columns.
    """
    parsed = _parse_outcomes(bronze, carry).where(F.col("o.reject_reason").isNull()).select("o.*")
    envelope = [
        F.col("_event_time").alias("datetime") if c == "datetime" else F.col(c)
        for c in ENVELOPE_COLUMNS
    ]
    return parsed.select(
        *envelope,
        *[F.col(f"_msg.{name}").alias(name) for name, _ in PAYLOAD_FIELDS],
        F.to_date(F.col("_event_time")).alias("event_date"),
        *carry,
    )


def rejected_messages(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows that cannot be parsed, unchanged, with the first reason."""
    return (
        _parse_outcomes(bronze, carry)
        .where(F.col("o.reject_reason").isNotNull())
        .select("o.*")
        .select(*BRONZE_COLUMNS, "reject_reason", *carry)
    )


def parse_outcomes(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every bronze row with its parse outcome, for writing silver and rejects
    in one pass.

    Columns: the silver columns, ``accepted``, ``reject_reason``, and the
    original ``datetime_text`` and ``raw_message`` (kept for rejected rows
    only, null otherwise), then ``carry``.
    """
    o = _parse_outcomes(bronze, carry).select("o.*")
    accepted = F.col("reject_reason").isNull()
    return o.select(
        *[
            F.col("_event_time").alias("datetime") if c == "datetime" else F.col(c)
            for c in ENVELOPE_COLUMNS
        ],
        *[F.col(f"_msg.{name}").alias(name) for name, _ in PAYLOAD_FIELDS],
        F.to_date(F.col("_event_time")).alias("event_date"),
        accepted.alias("accepted"),
        "reject_reason",
        F.when(~accepted, F.col("datetime")).alias("datetime_text"),
        F.when(~accepted, F.col("raw_message")).alias("raw_message"),
        *carry,
    )


def silver_of_outcomes(outcomes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return outcomes.where(F.col("accepted")).select(*SILVER_COLUMNS, *carry)


def rejects_of_outcomes(outcomes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return outcomes.where(~F.col("accepted")).select(
        *[F.col("datetime_text").alias("datetime") if c == "datetime" else F.col(c) for c in BRONZE_COLUMNS],
        "reject_reason",
        *carry,
    )


def with_cells(silver: DataFrame, signed: bool = False) -> DataFrame:
    """Add whole-degree cells ``lat`` and ``lon`` to silver rows.

    Unsigned (the default) truncates the parsed values as they are; signed
    first negates southern latitudes and western longitudes, and replaces
    ``latitude`` and ``longitude`` by the signed values.
    """
    df = silver
    if signed:
        df = df.withColumns(
            {
                "latitude": signed_degrees(F.col("latitude"), F.col("latitude_direction"), "S"),
                "longitude": signed_degrees(F.col("longitude"), F.col("longitude_direction"), "W"),
            }
        )
    return df.withColumns(
        {"lat": truncate_cell(F.col("latitude")), "lon": truncate_cell(F.col("longitude"))}
    )


def _sql_number(index: int) -> str:
    f = f"parts[{index + 1}]"
    return (
        f"CASE WHEN regexp_matches({f}, '^([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][0-9]+)?$') "
        f"AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END"
    )


def _sql_field(index: int, numeric: bool) -> str:
    return _sql_number(index) if numeric else f"parts[{index + 1}]"


# Reference SQL (DuckDB) of the parse: every bronze row with its parsed fields,
# event time and first reject reason. Silver and rejects are selections of it.
PARSED_BRONZE_SQL = (
    "WITH b AS (SELECT *, "
    "string_split(regexp_replace(raw_message, '[^A-Za-z0-9.,]', '', 'g'), ',') AS parts, "
    "regexp_replace(datetime, '^\\s+|\\s+$', '', 'g') AS dt FROM position_messages), "
    "f AS (SELECT *, "
    + ", ".join(f"{_sql_field(i, num)} AS p_{name}" for i, (name, num) in enumerate(PAYLOAD_FIELDS))
    + ", CASE WHEN regexp_matches(dt, '^[0-9]+([.][0-9]+)?$') THEN "
    "TRY_CAST(regexp_extract(dt, '^([0-9]+)', 1) || '.' || "
    "rpad(regexp_extract(dt, '[.]([0-9]{1,6})', 1), 6, '0') AS DECIMAL(38,6)) END AS secs "
    "FROM b), "
    "t AS (SELECT *, CASE WHEN secs < 253402300800 THEN TIMESTAMP '1970-01-01 00:00:00' + "
    "to_microseconds(CAST(secs * 1000000 AS BIGINT)) END AS event_time, "
    + " AND ".join(f"p_{name} IS NOT NULL" for name, num in PAYLOAD_FIELDS if num)
    + " AS numbers_ok FROM f) "
    "SELECT *, CASE WHEN raw_message IS NULL THEN 'null_message' "
    f"WHEN len(parts) < {MIN_FIELDS} THEN 'too_few_fields' "
    "WHEN NOT numbers_ok THEN 'bad_number' "
    "WHEN event_time IS NULL THEN 'bad_timestamp' END AS reject_reason FROM t"
)

# Reference SQL (DuckDB) of silver: accepted rows, typed.
SILVER_SQL = (
    "SELECT device_id, event_time AS datetime, address_ip, address_port, original_message_id, "
    + ", ".join(f"p_{name} AS {name}" for name, _ in PAYLOAD_FIELDS)
    + f", CAST(event_time AS DATE) AS event_date FROM ({PARSED_BRONZE_SQL}) "
    "WHERE reject_reason IS NULL"
)

# Reference SQL (DuckDB) of the rejects: bronze rows with their first reason.
REJECTS_SQL = (
    "SELECT " + ", ".join(BRONZE_COLUMNS) + f", reject_reason FROM ({PARSED_BRONZE_SQL}) "
    "WHERE reject_reason IS NOT NULL"
)

# Reference SQL (DuckDB) of the scrub of each distinct payload.
SCRUB_NOISE_SQL = (
    "SELECT raw_message, regexp_replace(raw_message, '[^A-Za-z0-9.,]', '', 'g') AS scrubbed_message "
    "FROM (SELECT DISTINCT raw_message FROM position_messages)"
)

# Reference SQL (DuckDB) of the epoch conversion of each distinct time text.
EPOCH_TO_TIMESTAMP_SQL = (
    "SELECT DISTINCT datetime, event_time FROM (" + PARSED_BRONZE_SQL + ")"
)

# Reference SQL (DuckDB) of the preview: first ten messages in event-time order.
MESSAGE_PREVIEW_SQL = (
    "SELECT event_time, device_id, raw_message, "
    + ", ".join(
        f"CASE WHEN reject_reason IS NULL OR reject_reason = 'bad_timestamp' THEN p_{n} END AS {n}"
        for n, _ in PAYLOAD_FIELDS
    )
    + f" FROM ({PARSED_BRONZE_SQL}) ORDER BY event_time NULLS LAST, device_id NULLS LAST, "
    "original_message_id NULLS LAST, raw_message NULLS LAST LIMIT 10"
)
