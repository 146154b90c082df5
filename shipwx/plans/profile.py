"""Bronze profiling and data-quality reports.

Each report is a single aggregation pass (column statistics are computed
together in one ``agg`` and unpivoted afterwards), or a two-level grouping
that combines repeats map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwx.functions import signed_degrees, truncate_cell
from shipwx.plans.messages import PARSED_BRONZE_SQL, REJECTS_SQL, SILVER_SQL, parse_messages
from shipwx.schemas import BRONZE_COLUMNS


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, non-null count, rows."""
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: the number of null values."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return stats.unpivot([], df.columns, "column_name", "nulls")


def device_counts(bronze: DataFrame) -> DataFrame:
    """Messages per exact device id; null ids left out."""
    return (
        bronze.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def top_devices(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest device ids, ties by id; ``rank`` runs 1 to k.

    ``orderBy().limit()`` plans a per-partition top-k, so only k rows per
    partition reach the final sort.
    """
    top = device_counts(bronze).orderBy(F.desc("messages"), F.asc("device_id")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("device_id"))
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "messages")


def heavy_hitters(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Device ids holding at least ``share`` of all bronze rows, with counts.

    Counting is exact: the per-id count is combined map-side, so the shuffle
    carries one row per id and partition, and a hot id costs nothing extra.
    """
    threshold = bronze.count() * share
    return (
        device_counts(bronze)
        .where(F.col("messages") >= F.lit(threshold))
        .select("device_id", F.col("messages").cast("double").alias("messages_estimate"))
    )


def parse_quality(bronze: DataFrame) -> DataFrame:
    """Rows whose payload parses, and rows whose payload does not."""
    msg = parse_messages(bronze).select("msg")
    return msg.agg(
        F.count("msg").alias("valid_messages"),
        F.count_if(F.col("msg").isNull()).alias("invalid_messages"),
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_message_report(bronze: DataFrame) -> DataFrame:
    """Message ids sent more than once by one device, with distinct variants."""
    keyed = bronze.where(
        F.col("device_id").isNotNull() & F.col("original_message_id").isNotNull()
    )
    per_variant = keyed.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("device_id", "original_message_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
    )


def canonical_device_id(device_id: Column) -> Column:
    return F.lower(F.regexp_replace(device_id, r"^\s+|\s+$", ""))


def device_id_variants(bronze: DataFrame) -> DataFrame:
    """Canonical ids (trimmed, lower case) seen under two or more spellings."""
    spellings = device_counts(bronze)
    return (
        spellings.groupBy(canonical_device_id(F.col("device_id")).alias("canonical"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("messages").alias("messages"))
        .where(F.col("spellings") >= 2)
    )


def bronze_dedup(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows over all columns; nulls compare equal."""
    return bronze.select(*BRONZE_COLUMNS).distinct()


def hemisphere_mismatch_report(silver: DataFrame) -> DataFrame:
    """Counts of rows whose unsigned cell differs from the hemisphere-signed one."""
    lat_s = signed_degrees(F.col("latitude"), F.col("latitude_direction"), "S")
    lon_s = signed_degrees(F.col("longitude"), F.col("longitude_direction"), "W")
    cells = silver.select(
        truncate_cell(F.col("latitude")).alias("lat"),
        truncate_cell(F.col("longitude")).alias("lon"),
        truncate_cell(lat_s).alias("signed_lat"),
        truncate_cell(lon_s).alias("signed_lon"),
    )
    differs = ~(
        F.col("lat").eqNullSafe(F.col("signed_lat")) & F.col("lon").eqNullSafe(F.col("signed_lon"))
    )
    return (
        cells.where(differs)
        .groupBy("lat", "lon", "signed_lat", "signed_lon")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def sample_messages(bronze: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a stored table: each row is kept with probability ``fraction``.

    The draw hashes the seed with the row's file and place in it, so the same
    seed over the same files gives the same sample however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return bronze.where(F.pmod(place, F.lit(1_000_000)) < F.lit(fraction * 1_000_000))


# Reference SQL (DuckDB) of the bronze reports.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM position_messages"
    for c in BRONZE_COLUMNS
)
TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{'int' if c == 'address_port' else 'string'}' AS data_type, count({c}) AS non_null, "
    "count(*) AS rows FROM position_messages"
    for i, c in enumerate(BRONZE_COLUMNS)
)
DEVICE_COUNTS_SQL = (
    "SELECT device_id, count(*) AS messages FROM position_messages "
    "WHERE device_id IS NOT NULL GROUP BY 1"
)
TOP_DEVICES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY messages DESC, device_id) AS INTEGER) AS rank, "
    f"device_id, messages FROM ({DEVICE_COUNTS_SQL}) ORDER BY messages DESC, device_id LIMIT 5"
)
PARSE_QUALITY_SQL = (
    "SELECT count(*) FILTER (WHERE reject_reason IS NULL OR reject_reason = 'bad_timestamp') "
    "AS valid_messages, count(*) FILTER (WHERE reject_reason IN "
    "('null_message', 'too_few_fields', 'bad_number')) AS invalid_messages "
    f"FROM ({PARSED_BRONZE_SQL})"
)
REJECT_REASON_COUNTS_SQL = f"SELECT reject_reason, count(*) AS rows FROM ({REJECTS_SQL}) GROUP BY 1"
DUPLICATE_MESSAGE_REPORT_SQL = (
    "SELECT device_id, original_message_id, count(*) AS copies, "
    "count(DISTINCT (device_id, datetime, address_ip, address_port, original_message_id, "
    "raw_message)) AS variants FROM position_messages WHERE device_id IS NOT NULL "
    "AND original_message_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"
)
DEVICE_ID_VARIANTS_SQL = (
    "SELECT lower(regexp_replace(device_id, '^\\s+|\\s+$', '', 'g')) AS canonical, "
    "count(DISTINCT device_id) AS spellings, count(*) AS messages FROM position_messages "
    "WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT device_id) >= 2"
)
BRONZE_DEDUP_SQL = "SELECT DISTINCT * FROM position_messages"
HEMISPHERE_MISMATCH_REPORT_SQL = (
    "WITH c AS (SELECT TRY_CAST(trunc(latitude) AS INTEGER) AS lat, "
    "TRY_CAST(trunc(longitude) AS INTEGER) AS lon, "
    "TRY_CAST(trunc(CASE WHEN upper(latitude_direction) = 'S' THEN -latitude ELSE latitude END) "
    "AS INTEGER) AS signed_lat, "
    "TRY_CAST(trunc(CASE WHEN upper(longitude_direction) = 'W' THEN -longitude ELSE longitude END) "
    f"AS INTEGER) AS signed_lon FROM ({SILVER_SQL})) "
    "SELECT lat, lon, signed_lat, signed_lon, count(*) AS messages FROM c "
    "WHERE lat IS DISTINCT FROM signed_lat OR lon IS DISTINCT FROM signed_lon GROUP BY 1, 2, 3, 4"
)
