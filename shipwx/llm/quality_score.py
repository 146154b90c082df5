"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of
comparisons. A lasso logistic regression keeps the few that matter, and those
are compiled into one column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, stored, whole_text
from shipwx.llm.text_stats import count_of, n_distinct_words, with_text_stats

#: Labelled rows to fit on, about; with more, a share is drawn by hash.
MOST_LABELLED = 20_000

#: A comparison: name of a statistic, whether it must be above, and the threshold.
Test = tuple[str, bool, float]
Rule = tuple[Test, ...]


def statistics_of() -> dict[str, Column]:
    """Statistics the rules compare; all are 0 for an empty text."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "bangs_per_word": F.col("n_bangs") / words,
        "capitals_per_char": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "stops_per_word": F.col("n_stops") / words,
        "distinct_words": F.col("n_distinct_words") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text, stored."""
    text = whole_text()
    counts = with_text_stats(
        documents,
        [
            "doc_id",
            count_of(text, "!").alias("n_bangs"),
            count_of(text, "[A-Z]").alias("n_upper"),
            count_of(text, "[.,;:?]").alias("n_stops"),
        ],
        n_distinct_words,
    )
    return stored(counts.select("doc_id", *[c.alias(k) for k, c in statistics_of().items()]), "text-statistics")


def paths(tree_text: str, names: list[str]) -> set[Rule]:
    """Every path from the root in a tree's printed form, as a sorted conjunction."""
    rules, path = set(), []
    for line in tree_text.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [x for x in path if x[0] < depth]
            path.append((depth, (names[int(found[3])], found[4] == ">", float(found[5]))))
            rules.add(tuple(sorted({x[1] for x in path})))
    return rules


def holds(rule: Rule) -> Column:
    return reduce(and_, [F.col(n) > t if above else F.col(n) <= t for n, above, t in rule])


def fit_rules(
    labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001
) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from statistics and a 0/1 ``label``.

    With labels of one kind only, or none, there are no rules and the
    intercept alone tells that kind's share.
    """
    shares = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(shares) < 2:
        return (4.0 if 1 in shares else -4.0 if 0 in shares else 0.0), []
    names = list(statistics_of())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7
    ).fit(vectors)
    rules = sorted(set().union(*(paths(t.toDebugString, names) for t in forest.trees)))
    if not rules:
        return 0.0, []
    tested = labelled.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    tested = VectorAssembler(inputCols=tested.columns[1:], outputCol="features").transform(tested)
    model = LogisticRegression(
        labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(tested.select("label", "features"))
    weighted = [(r, float(w)) for r, w in zip(rules, model.coefficients) if w]
    return float(model.intercept), weighted


def score_column(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """Probability of label 1 as an expression over the statistics."""
    terms = [F.when(holds(r), F.lit(w)).otherwise(0.0) for r, w in rules]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(intercept))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; one in five, by checksum of its id, is held out of the fit."""
    stats = document_statistics(read_table(spark, data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    labels = labels.where(F.col("label").isin(0, 1) & ~held_out)
    share = MOST_LABELLED / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    labelled = stored(stats.join(drawn, "doc_id"), "quality-labelled")
    score = score_column(*fit_rules(labelled))
    return stats.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
