"""Stages of a corpus pipeline keep columns that are not theirs."""

from pyspark.sql import functions as F

from shipwx.llm import language, mixing, near_copies, privacy
from shipwx.llm.common import unused_name


def test_own_columns_survive(spark):
    """Made-up texts with columns named as the operators name theirs."""
    rows = [(i, f"the calm sea number {i} lies still " * 9, "en", "a", 1, 5.0, i, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, _row long, lang_pred string")
    found, certainty = unused_name(docs, "lang_pred"), unused_name(docs, "score")
    judged = language.identify(docs, *language.train(docs, F.lit(True)), found, certainty).select(*docs.columns)
    for kept in (judged, near_copies.drop_near_copies(docs), privacy.mask_personal_data(docs), mixing.mix(docs)):
        assert set(docs.columns) <= set(kept.columns)
        own = {r["doc_id"]: (r["score"], r["_row"], r["lang_pred"]) for r in kept.collect()}
        assert own and all(v == (5.0, k, "x") for k, v in own.items())
