"""Sharding by sampled splitters: ranges of a key with near equal bytes.

Records are placed by the hash of their text, so equal texts lie together. A
size-weighted sample of keys gives the quantiles that bound the ranges; all
records are then counted, and a range that turns out overfull, as one text
with very many copies makes it, is subdivided by the record's own id.
"""

from __future__ import annotations

import heapq
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.llm.common import let, read_table, stored, whole_text

RANGES_PER_SHARD = 64
#: Keys sampled for the splitters, about; the counts that decide sizes cover all records.
SAMPLED_KEYS = 65_536


def _share(hashed: Column) -> Column:
    """A 64-bit hash as a number in 0 .. 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(2**53))


def splitters(records: DataFrame, total_bytes: int, ranges: int) -> list[int]:
    """Ascending keys that bound ``ranges`` ranges of near equal bytes, fewer where keys repeat.

    A record is drawn once for each of ``SAMPLED_KEYS`` equal steps of all
    bytes that it fills, and one that fills less than a step by that chance.
    """
    steps = F.col("size") * F.lit(SAMPLED_KEYS / max(total_bytes, 1))
    draws = F.floor(steps + _share(F.xxhash64(F.col("spread"), F.lit("draw")))).cast("int")
    sample = records.select("key", draws.alias("draws")).where("draws > 0")
    sample = sample.select("key", F.explode(F.sequence(F.lit(1), "draws")))
    fractions = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", fractions, 20_000)).first()[0]
    return sorted(set(found or []))


def _range_of(bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most the key, counted by groups of bounds first."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    key = F.col("key")

    def literal(values: list[int]) -> Column:
        return F.array(*[F.lit(x).cast("long") for x in values])

    before = F.size(F.filter(literal([g[0] for g in groups]), lambda b: b <= key))
    members = F.array(*[literal(g) for g in groups])
    return F.when(before == 0, F.lit(0)).otherwise(
        let(before, lambda n: (n - 1) * width + F.size(F.filter(F.get(members, n - 1), lambda b: b <= key)))
    )


def _balanced(cells: list, shards: int, most: float) -> list[tuple[int, int, int, int, int]]:
    """Shard and first slot of every cell: fullest units first, each to the shard with the fewest bytes so far.

    The cells of one unit stay together, unless it has more than ``most`` bytes.
    """
    units: dict[tuple, list] = {}
    sizes = Counter()
    for cell in cells:
        sizes[cell["range"], cell["unit"]] += cell["size"]
    for cell in cells:
        unit = cell["range"], cell["unit"]
        units.setdefault((*unit, cell["cut"] if sizes[unit] > most else -1), []).append(cell)
    loads, placed = [(0, shard, 0) for shard in range(shards)], []
    for _, unit in sorted(units.items(), key=lambda u: (-sum(c["size"] for c in u[1]), u[0])):
        load, shard, rows = heapq.heappop(loads)
        for cell in sorted(unit, key=lambda c: c["cut"]):
            placed.append((cell["range"], cell["unit"], cell["cut"], shard, rows))
            load, rows = load + cell["size"], rows + cell["rows"]
        heapq.heappush(loads, (load, shard, rows))
    return placed


def shard_by_size(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``records`` has ``key`` and ``spread`` (64-bit hashes: where a record
    belongs, and how to divide records of one key) and ``size`` in bytes, and
    is read several times, so it should be stored. An overfull range is divided
    by key, so records of one key share a shard. Only a key that alone would
    fill more than half a shard is spread over several. A key with more bytes
    than a range is numbered in parts of about that size. What reaches the
    driver is a few rows for each range, at most ``RANGES_PER_SHARD`` ranges a
    shard. An empty table gives an empty result.
    """
    spark = records.sparkSession
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    usual = max(total / ranges, 1)
    # Fewer keys than ranges can have more bytes than a range.
    heavy = records.groupBy("key").agg(F.sum("size").alias("heavy")).where(F.col("heavy") > usual)
    placed = (
        records.withColumn("range", _range_of(splitters(records, total, ranges)).cast("int"))
        .join(F.broadcast(heavy), "key", "left")
    )
    light = placed.where("heavy IS NULL").groupBy("range").agg(F.sum("size").alias("size")).collect()
    divided = spark.createDataFrame([(r["range"], max(1, round(r["size"] / usual))) for r in light], "range int, parts int")
    part = F.floor(_share(F.xxhash64("key")) * F.coalesce("parts", F.lit(1)))
    cut = F.floor(_share(F.col("spread")) * F.ceil(F.col("heavy") / usual))
    cell = ["range", "unit", "cut"]
    placed = placed.join(F.broadcast(divided), "range", "left").withColumns(
        {
            "unit": F.when(F.col("heavy").isNull(), part).otherwise(F.col("key")).cast("long"),
            "cut": F.coalesce(cut, F.lit(0)).cast("int"),
        }
    )
    cells = placed.groupBy(*cell).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    homes = spark.createDataFrame(
        _balanced(cells, shards, total / shards / 2), "range int, unit long, cut int, shard int, first long"
    )
    within = Window.partitionBy(*cell).orderBy("key", "spread")
    return (
        placed.withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(homes), cell)
        .withColumn("slot", F.col("slot") + F.col("first"))
        .drop(*cell, "parts", "heavy", "first")
    )


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents into one folder per shard; ``placed`` has doc_id and shard."""
    rows = documents.join(placed.select("doc_id", "shard"), "doc_id")
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with shards of near equal bytes.

    A null text has no bytes and the checksum of an empty one; every record
    counts 8 bytes more.
    """
    text = whole_text()
    records = stored(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64("doc_id").alias("spread"),
        ),
        "shard-records",
    )
    return shard_by_size(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
