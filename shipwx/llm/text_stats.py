"""Statistics of a text as one native column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwx.llm.common import WORD, let, whole_text, words_of

SYMBOLS = "[#*$%&|<>]"


def _repeated_positions(hashes: Column) -> Column:
    """Ascending positions whose hash occurs at another position too."""

    def among(ranked: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before, after = F.get(ranked, i - 1)["h"], F.get(ranked, i + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ranked, repeated), lambda x: x["i"]))

    return let(
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), among
    )


def n_repeat_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a run of ``window`` words found twice or more.

    Runs are compared by 64-bit hash. Texts whose runs all differ, nearly all
    texts, stop after one hash-set pass; only the others are sorted. The
    covered words of consecutive repeated runs are counted once.
    """

    def count(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda p, i: F.least(F.lit(window), F.coalesce(F.get(positions, i + 1) - p, F.lit(window))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(0)))
    hashes = F.transform(
        starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)])
    )
    return let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(_repeated_positions(h), count)
        ),
    )


def text_stats(text: Column, *word_counts: Callable[[Column], Column]) -> Column:
    """Struct of counts (all long) for a non-null text.

    n_words, word_chars (code points in words), n_lines (lines that hold a
    word), n_dup_lines (such lines equal to an earlier one) and n_symbols;
    before the lines come ``word_counts``, functions of the array of words.
    """

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            *[count(words).alias(count.__name__) for count in word_counts],
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD[:-1]))
    return F.struct(
        let(words_of(text), of_words).alias("of_words"),
        let(lines, of_lines).alias("of_lines"),
        count_of(text, SYMBOLS).alias("n_symbols"),
    )


def count_of(text: Column, chars: str) -> Column:
    """How many characters of a text match a regular expression for one character."""
    return F.regexp_count(text, F.lit(chars)).cast("long")


def n_distinct_words(words: Column) -> Column:
    return F.size(F.array_distinct(words)).cast("long")


def with_text_stats(
    documents: DataFrame, keep: list[str | Column], *word_counts: Callable[[Column], Column]
) -> DataFrame:
    """The columns ``keep``, then each count of ``text_stats`` as a column of its own."""
    stats = documents.select(*keep, text_stats(whole_text(), *word_counts).alias("_stats"))
    keep = stats.columns[:-1]
    return stats.select(*keep, "_stats.of_words.*", "_stats.of_lines.*", "_stats.n_symbols")
