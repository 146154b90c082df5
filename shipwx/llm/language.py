"""Language identification by unigram pieces, with the segmentation summed out.

Each language has a probability for every piece of a fixed public vocabulary.
The chance of a word in a language is the sum over all ways to build it from
pieces, found by the forward algorithm; a text's is the product over its
words. Expectation maximisation learns the piece probabilities from labelled
documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, stored, tokenizer_file
from shipwx.llm.lattice import Lattice, WordCache, Words, text_groups
from shipwx.llm.sentencepiece import load_model

UNKNOWN = "und"
START = "▁"
_RUN = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are learnt from in slices of this length; they are scored whole.
LONGEST_RUN = 40
#: Chance of a letter that is no piece, in every language.
UNSEEN = 1e-6


def letter_runs(text: str) -> list[str]:
    """Lower-case runs of letters, each after the sign for a word's start."""
    runs = ("".join(filter(str.isalpha, r)) for r in _RUN.findall(text.lower()))
    return [START + r for r in runs if r]


def letter_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces that consist of letters, in lower case."""
    pieces = {p.lower() for p in load_model(model_path).pieces}
    return sorted(p for p in pieces if p == START or p.removeprefix(START).isalpha())


def count_runs(labelled: DataFrame) -> DataFrame:
    """lang, run and how often it occurs in that language's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in text_groups(batch):
                seen = Counter(
                    (lang, START + run[i : i + LONGEST_RUN])
                    for lang, text in zip(langs[first:], texts)
                    for run in letter_runs(text)
                    for i in range(1, len(run), LONGEST_RUN)
                )
                if seen:
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [k[0] for k in seen], "run": [k[1] for k in seen], "n": list(seen.values())}
                    )

    counts = labelled.select("lang", "text").mapInArrow(count, "lang string, run string, n long")
    return counts.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def learn_pieces(runs: DataFrame, pieces: list[str], rounds: int = 4) -> dict[str, np.ndarray]:
    """Piece probabilities of each language in ``runs`` (lang, run, n).

    Every round counts, in parallel, the use of each piece under the present
    probabilities. What reaches the driver is a number per language and piece.
    """
    spark = runs.sparkSession
    langs = [r[0] for r in runs.select("lang").distinct().collect()]
    chances = {lang: np.full(len(pieces), 1 / len(pieces)) for lang in langs}
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, chances))

        def use(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own_pieces, own_chances = shared.value
            lattice = Lattice(own_pieces)
            for frame in frames:
                for lang, part in frame.groupby("lang"):
                    used = lattice.expected_counts(
                        Words(part["run"].tolist()), own_chances[lang], UNSEEN, part["n"].to_numpy(float)
                    )
                    some = np.nonzero(used > 1e-6)[0]
                    yield pd.DataFrame({"lang": lang, "piece": some, "used": used[some]})

        totals = runs.mapInPandas(use, "lang string, piece int, used double").groupBy("lang", "piece").agg(F.sum("used"))
        counts = {lang: np.full(len(pieces), 0.01) for lang in langs}
        for lang, piece, used in totals.collect():
            counts[lang][piece] += used
        chances = {lang: c / c.sum() for lang, c in counts.items()}
    return chances


class LanguageScorer:
    """Most likely language of texts."""

    def __init__(self, pieces: list[str], chances: dict[str, np.ndarray]):
        self.langs = sorted(chances)
        self.lattice = Lattice(pieces)
        self.chances = np.stack([chances[x] for x in self.langs], axis=1)
        self.known = WordCache(self._score_words)

    def _score_words(self, words: list[str]) -> list[tuple[float, ...]]:
        """For each word the number of its letter runs, then its log chance in each language."""
        runs = [letter_runs(w) for w in words]
        flat = Words([r for own in runs for r in own])
        scaled = np.zeros((len(flat.lengths), len(self.langs)))
        mass = self.lattice.forward(flat, self.chances, UNSEEN, logs=scaled)[flat.nodes + flat.lengths]
        logs = np.zeros((len(flat.lengths) + 1, len(self.langs) + 1))
        logs[flat.order, 0] = 1
        logs[flat.order, 1:] = np.log(mass) + scaled
        sums = np.vstack([np.zeros(logs.shape[1]), np.cumsum(logs, axis=0)])
        ends = np.cumsum([0, *map(len, runs)])
        return list(sums[ends[1:]] - sums[ends[:-1]])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        split = [t.split() for t in texts]
        self.known.learn(w for words in split for w in words)
        names, scores = [], np.zeros(len(texts))
        for i, words in enumerate(split):
            total = np.sum([self.known[w] for w in words], axis=0) if words else np.zeros(1)
            if total[0] < 0.5 or not self.langs:
                names.append(UNKNOWN)
                continue
            logs = total[1:]
            best = int(logs.argmax())
            names.append(self.langs[best])
            scores[i] = 1 / np.exp(logs - logs[best]).sum()
        return names, scores


def identify(
    documents: DataFrame, pieces: list[str], chances: dict[str, np.ndarray],
    prediction: str = "lang_pred", certainty: str = "score",
) -> DataFrame:
    """Documents with ``prediction`` and ``certainty``, its probability among the learned languages.

    A null text, or one without a letter, is ``und`` with score 0. Columns of
    these names are replaced. Repeated rows are judged alike, each on its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast((pieces, chances))
    documents = documents.drop(prediction, certainty)
    names = documents.columns
    schema = documents.withColumns({prediction: F.lit(""), certainty: F.lit(0.0)}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(*shared.value)
        for batch in batches:
            for first, texts in text_groups(batch):
                langs, scores = scorer.predict(texts)
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(langs, pa.string()), pa.array(scores)], names=[*names, prediction, certainty]
                )

    return documents.mapInArrow(score, schema)


def training_sample(documents: DataFrame, usable: Column, most_per_language: int = 500) -> DataFrame:
    """About ``most_per_language`` labelled documents of each language, drawn by hash of their id."""
    labelled = documents.where(usable & F.col("lang").isNotNull())
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n") < F.lit(1_000_000 * most_per_language)
    return labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(drawn).select("lang", "text")


def train(documents: DataFrame, usable: Column, vocabulary: str | None = None) -> tuple[list[str], dict[str, np.ndarray]]:
    """Pieces and their chances in each language, from the labelled documents that are ``usable``."""
    pieces = letter_pieces(vocabulary or tokenizer_file("piece_bpe_32k.model"))
    runs = stored(count_runs(training_sample(documents, usable)), "letter-runs")
    return pieces, learn_pieces(runs, pieces)


def held_out() -> Column:
    """One document in four, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with those held out of the training marked."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, ~held_out())
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify(texts, *model).drop("text")
