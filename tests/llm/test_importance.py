"""Importance resampling against a plain version."""

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from shipwx.llm import importance

TARGET = ["the calm sea and the ship", None, "Wind, wind and rain 42 é"]
#: Texts made up for the test: some near the target, some far from it, empty ones and signs that part words.
TEXTS = [None, "", "... !!", "The SHIP; and the Sea " * 6, "É é wind42 ÀB " * 9, "x" * 50_000] + [
    f"word{i} sea ship {'rain ' * (i % 7)} calm " * 5 for i in range(60)
]


def plain(rows, longest, percent, buckets=500, least=20, seed=7):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    def counted(texts):
        found = [b for t in texts for b in features(t)[1]]
        return [found.count(b) for b in range(buckets)], len(found)

    (s, s_all), (t, t_all) = counted([r[1] for r in rows]), counted(TARGET)
    gain = [math.floor(1000 * math.log((y + 1) * (s_all + buckets) / ((x + 1) * (t_all + buckets)))) for x, y in zip(s, t)]
    out, able = [], []
    for doc_id, text in rows:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        able += [out[-1]] if n_words >= least else []
    drawn = sorted(able, key=lambda r: (-r[3], r[0] if r[0] is not None else -math.inf))[: percent * len(able) // 100]
    return out, drawn


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 45), (3, 100), (1, 0)])
def test_equals_plain_version(spark, longest, percent):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[3]), (3, TEXTS[3]), (3, TEXTS[3])]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = [tuple(r) for r in importance.resample(documents, target, percent, longest, 500, 20, 7).collect()]
    want, drawn = plain(rows, longest, percent)
    assert sorted((r[:4] for r in got), key=str) == sorted(want, key=str)
    ranked = sorted((r for r in got if r[4] is not None), key=lambda r: r[4])
    assert [r[:4] for r in ranked] == drawn and [r[4] for r in ranked] == list(range(1, len(drawn) + 1))
    assert importance.resample(documents.limit(0), target).count() == 0


def test_threshold_splits_ties_by_count(spark):
    values = [5] * 4 + [9, 9, -(10**12), 7, 10**12, 5]
    rows = spark.createDataFrame([(v,) for v in values], "v long").persist()
    for wanted in range(1, len(values) + 1):
        t, above = importance.threshold(rows, "v", wanted)
        assert t == sorted(values, reverse=True)[wanted - 1] and above == sum(v > t for v in values)


def test_equal_scores_go_to_smaller_ids(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(3).cast("long").alias("score"), (F.col("id") % 2 == 0).alias("eligible"))
    got = {r["doc_id"]: r["rank"] for r in importance.draw(rows.repartition(5).persist(), 20).collect() if r["rank"]}
    assert got == {2 * i: i + 1 for i in range(20)}
