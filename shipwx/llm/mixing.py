"""Mixing document sources to target weights by capped water-filling.

Every source has a weight and wants that share of the words to draw. A source
may not be repeated more than ``max_epochs`` times, so sources that would be
are clamped there and their excess is shared out again by weight, until none
is above its cap. A source drawn 2.4 times gives every document twice and a
seeded choice of documents, 0.4 of its words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.llm.common import WORD, read_table, stored, whole_text

SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def _order(seed: int) -> Column:
    """Seeded place of a document in its source's drawing order, in 0 .. 2^62."""
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    return F.shiftrightunsigned(mixed, 2)


def sized_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and drawing order of every document."""
    return documents.select(
        "doc_id", "source", word_count().alias("size"), _order(seed).alias("place")
    )


def cycling_weights(sized: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating over the sources by code point, null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.select("source").distinct()
    return sources.select(
        "source", ((F.row_number().over(by_name) - 1) % cycle + 1).cast("double").alias("weight")
    )


def source_targets(sizes: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All targets together are the words of all sources, or all caps where these
    are less. Each step sums the table into three numbers; a source once
    clamped stays so, and the loop ends when no more are.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, level, clamped = total[0] or 0, 0.0, -1
    held, weight, count = 0.0, total[1] or 0.0, 0
    while count > clamped and weight:
        clamped, level = count, (budget - held) / weight
        full = F.col("weight") * level > cap
        held, weight, count = sizes.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count_if(full),
        ).first()
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def repetition_plan(sized: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and ``cut``.

    A document is drawn ``whole`` times, and once more if its place is at most
    ``cut``. The cut is where the words in drawing order come nearest to the
    fraction wanted. It is found in two steps, so that no source is sorted
    whole: sums over ``SLICES`` slices of the order find the slice it falls
    in, and only that slice's documents are ranked.
    """
    slice_of = F.floor(F.col("place") / F.lit(2**62 // SLICES)).cast("int")
    slices = stored(
        sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("size")), "mix-slices"
    )
    sizes = stored(
        slices.groupBy("source").agg(F.sum("size").alias("source_size")).join(
            weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
        ).drop("_source"),
        "mix-sources",
    )
    targets = source_targets(sizes, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs).cast("long")).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size")
    )
    upto = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("upto", F.sum("size").over(upto)).withColumnRenamed("source", "_source")
    crossing = (
        targets.join(reached, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("upto") - F.col("size") < F.col("wanted")) & (F.col("upto") >= F.col("wanted")))
        .select("_source", "slice", (F.col("wanted") - F.col("upto") + F.col("size")).alias("rest"))
    )
    ranked = Window.partitionBy("source").orderBy("place")
    within = (
        sized.join(
            crossing, F.col("source").eqNullSafe(F.col("_source")) & (slice_of == F.col("slice"))
        )
        .withColumn("upto", F.sum("size").over(ranked))
        .groupBy("source", "slice")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("last"))
        .select(
            F.col("source").alias("_source"),
            F.coalesce("last", F.col("slice") * F.lit(2**62 // SLICES) - 1).alias("cut"),
        )
    )
    plan = targets.join(within, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")
    )
    return stored(plan, "mix-plan")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``place`` and ``source``, joined with their source's plan, and
    ``copies``, how often the mix takes each."""
    own = plan.withColumnRenamed("source", "_source")
    return (
        documents.join(own, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("whole") + (F.col("place") <= F.col("cut")).cast("long"))
        .drop("_source")
    )


def mix(documents: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged.

    ``weights`` has source and weight; unset, sources weigh 1, 2, 3 in turn. A
    null source is a source of its own. Documents without words count nothing;
    they follow their source's whole repetitions. Rows equal in doc_id and text
    are taken alike.
    """
    sized = stored(sized_documents(documents, seed), "mix-sizes")
    plan = repetition_plan(sized, cycling_weights(sized) if weights is None else weights, max_epochs)
    columns = documents.columns
    rows = documents.select(F.struct(*columns).alias("row"), "source", _order(seed).alias("place"))
    copies = with_copies(rows, plan).where("copies > 0")
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    sized = stored(sized_documents(read_table(spark, data_dir, "documents")), "mix-sizes")
    return with_copies(sized, repetition_plan(sized, cycling_weights(sized))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
