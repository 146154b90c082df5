"""Quality rules whose thresholds adapt to each language and source.

Ratios of every document are summed up in mergeable quantile sketches, one
set per language and source. What is usual there, the middle half of its
documents, sets the bounds; a document far outside them is dropped. The fewer
documents a source has, the more its language's other sources count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, stored
from shipwx.llm.text_stats import n_repeat_words, with_text_stats

#: With this many documents, a source's own quartiles count as much as its language's.
HALF_KNOWN = 20
#: Bounds lie this many spreads beyond the middle half of the documents.
REACH = 4.0
#: Least spread of each ratio, so that bounds keep a distance where nearly all documents agree.
LEAST_SPREAD = {"chars_per_word": 0.3, "symbols_per_word": 0.05, "dup_lines": 0.05, "repeats": 0.05}


def ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }


def base_failed() -> Column:
    """Under 50 words, or over half of the words in runs that repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def adaptive_bounds(stats: DataFrame) -> DataFrame:
    """Lower and upper bound of every ratio, one row per language and source.

    Quartiles of a source are blended with those of its language. Its own have
    the weight n / (n + ``HALF_KNOWN``), which grows smoothly with its number of
    documents n. The language's are the mean of its sources' by the same
    weights, so a source that has most of the documents counts as one source.
    """
    passing = stats.where(~base_failed()).select("lang", "source", *[r.alias(k) for k, r in ratios().items()])
    sketches = passing.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in LEAST_SPREAD]
    )
    quartiles = {f"{end}_{k}": (k, at) for k in LEAST_SPREAD for end, at in (("low", 0.25), ("high", 0.75))}
    own = stored(
        sketches.select(
            "lang", "source", (F.col("n") / (F.col("n") + HALF_KNOWN)).alias("weight"),
            *[F.kll_sketch_get_quantile_double(k, F.lit(at)).alias(q) for q, (k, at) in quartiles.items()],
        ),
        "quality-quartiles",
    )
    by_lang = own.groupBy(F.col("lang").alias("_lang")).agg(
        *[(F.sum(F.col("weight") * F.col(q)) / F.sum("weight")).alias(f"all_{q}") for q in quartiles]
    )
    both = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))

    def bounds(name: str, least: float) -> list[Column]:
        low, high = (
            F.col("weight") * F.col(q) + (1 - F.col("weight")) * F.col(f"all_{q}") for q in (f"low_{name}", f"high_{name}")
        )
        reach = F.greatest(high - low, F.lit(least)) * REACH
        return [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]

    return both.select("lang", "source", *[b for k, least in LEAST_SPREAD.items() for b in bounds(k, least)])


def judge(documents: DataFrame) -> DataFrame:
    """doc_id, the counts of each text, ``base_failed`` and ``kept``.

    Null language and null source are groups like any other; a null text
    counts as empty and fails. Repeated rows are judged alike.
    """
    stats = stored(with_text_stats(documents, ["doc_id", "lang", "source"], n_repeat_words), "quality-stats")
    bounds = stored(adaptive_bounds(stats), "quality-bounds")
    bounds = bounds.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for name, ratio in ratios().items():
        usual = usual & ratio.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        stats.join(bounds, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .select(*stats.columns, "base_failed", "kept")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the counts behind its verdict and whether it is kept."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
