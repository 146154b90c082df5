"""Prepares a corpus for training, from raw documents to piece ids.

Every stage takes the session, the documents its predecessor kept and the
folder of input tables. Between stages the documents are written to shared
storage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm import language, mixing, near_copies, privacy, sentencepiece
from shipwx.llm.common import read_table, stored, tokenizer_file, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and fill in missing languages."""
    found, certainty = unused_name(docs, "lang_pred"), unused_name(docs, "certainty")
    judged = language.identify(docs, *language.train(docs, F.lit(True)), found, certainty)
    known = judged.where(F.col(found) != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; n_chars follows the new text."""
    return privacy.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as piece ids, beside its document's columns."""
    return sentencepiece.encode_documents(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
