"""Draws documents that resemble a target text collection, by importance resampling.

Words and word runs are hashed into buckets. A bucket's gain is the logarithm
of how much more usual it is in the target than in the corpus; a document's
weight is the sum of its buckets' gains, looked up in one array. Noise from the
document's id makes the best scores a draw without replacement in proportion
to the weights.

No global sort finds the best: count jobs over the stored scores halve the
range in which the lowest drawn score lies, then that of the ids tied there.
Only drawn rows are then ranked, in ranges that are sorted side by side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.llm.common import let, read_table, stored, whole_text

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but ASCII letters and digits and characters beyond ASCII, in lower-cased text.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Halvings of the range that one count job makes.
_HALVINGS = 4


def target_words(text: Column) -> Column:
    """Words of a text; only A to Z are lower-cased."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BREAKS), lambda w: w != "")


def feature_buckets(words: Column, longest: int, buckets: int) -> Column:
    """Bucket of every run of one to ``longest`` consecutive words, repeats included."""

    def bucket(feature: Column) -> Column:
        return F.pmod(F.crc32(feature), F.lit(buckets)).cast("int")

    def runs(n: int) -> Column:
        if n == 1:
            return F.transform(words, bucket)
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: bucket(F.concat_ws(" ", F.slice(words, i + 1, F.lit(n)))))

    return F.flatten(F.array(*[runs(n) for n in range(1, longest + 1)])) if longest > 1 else runs(1)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """Features of all texts in each bucket: one number per bucket, whatever the texts."""
    found = texts.select(F.explode(feature_buckets(target_words(whole_text()), longest, buckets)).alias("bucket"))
    counts = [0] * buckets
    for bucket, n in found.groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Gain of each bucket, in thousandths, with one feature added to every count."""
    buckets, s_all, t_all = len(corpus), sum(corpus), sum(target)
    return [
        math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
        for s, t in zip(corpus, target)
    ]


def scored(documents: DataFrame, gains: list[int], longest: int, seed: int) -> DataFrame:
    """doc_id with ``n_words``, ``n_features``, ``weight`` and ``score`` of each row."""
    known = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")

    def of_buckets(found: Column) -> Column:
        weight = F.aggregate(found, F.lit(0).cast("long"), lambda total, b: total + F.get(known, b))
        return F.struct(F.size(found).cast("long").alias("n_features"), weight.alias("weight"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), let(feature_buckets(words, longest, len(gains)), of_buckets).alias("found")
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    return (
        documents.select("doc_id", let(target_words(whole_text()), of_words).alias("_"))
        .select("doc_id", "_.n_words", "_.found.*")
        .withColumn("score", F.col("weight") + noise)
    )


def threshold(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The largest t for which at least ``wanted`` values are t or more, and how many are more.

    Needs 1 to as many as there are rows. Values are whole numbers, none null.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        # At least ``wanted`` values reach low; ``above`` of them, too few, exceed high.
        parts = 2**_HALVINGS
        marks = sorted({low + -(-(high - low) * i // parts) for i in range(1, parts + 1)})
        counts = rows.agg(*[F.count_if(F.col(column) >= m) for m in marks]).first()
        reached = [m for m, n in zip(marks, counts) if n >= wanted]
        missed = [(m, n) for m, n in zip(marks, counts) if n < wanted]
        low = max(reached, default=low)
        if missed:
            high, above = missed[0][0] - 1, missed[0][1]
    return low, above


def draw(rows: DataFrame, wanted: int) -> DataFrame:
    """``rank`` of the ``wanted`` rows of highest ``score``, ties to the smaller doc_id; null for others.

    ``rows`` are stored and have ``eligible``. Null ids come before all others.
    Of rows alike in score and id, any may be the last one drawn.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = rows.withColumn("_place", place)
    able = rows.where("eligible")
    if wanted <= 0 or able.isEmpty():
        return rows.withColumn("rank", F.lit(None).cast("long")).drop("_place")
    score, above = threshold(able, "score", wanted)
    tied = able.where(F.col("score") == score).select((-F.col("_place").cast("decimal(38,0)")).alias("back"))
    last = -threshold(tied, "back", wanted - above)[0]
    chosen = F.col("eligible") & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("_place") <= F.lit(last))))
    order = [F.desc("score"), F.asc("_place")]
    ranges = stored(rows.where(chosen).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "drawn")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    rank = F.col("_first") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.join(F.broadcast(firsts), "_range").withColumn("rank", F.when(rank <= wanted, rank))
    others = rows.where(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("_range", "_first").unionByName(others).drop("_place")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """doc_id, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred, rounded down, are drawn and ranked from 1; the others' rank is
    null. Null texts are empty: no features, weight 0. Repeated rows count and
    compete each on their own. Columns other than doc_id and text are not used.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    rows = scored(documents, gains, longest, seed).withColumn("eligible", F.col("n_words") >= least_words)
    rows = stored(rows.drop("n_words"), "importance")
    wanted = percent * rows.where("eligible").count() // 100
    return draw(rows, wanted).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents that best resembles the benchmark's texts, drawn by importance."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(documents, read_table(spark, data_dir, "benchmark").select("text"))
