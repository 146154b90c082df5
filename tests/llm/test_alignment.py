"""Token alignment against a plain version that compares every pair of tokens."""

import random
from collections import Counter

import numpy as np
import pytest

from shipwx.llm import alignment
from shipwx.llm.common import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def aligner():
    with open(tokenizer_file(A), encoding="utf-8") as f, open(tokenizer_file(B), "rb") as g:
        return alignment.PairAligner(f.read(), g.read())


def plain(aligner, text):
    """Groups as text and the linked id pairs, from the whole text's tokens."""
    full = (" " + (text or "")).encode()
    a = aligner.a.encode(full.decode(), add_special_tokens=False).ids
    b = aligner.b.encode(text or "")
    sides = []
    for ids, known in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
        if not text or b"".join(known[i] for i in ids) != full:
            return "", Counter()
    left, right = sides
    common = sorted({e for *_, e in left} & {e for *_, e in right})
    groups = [
        "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in sides)
        for low, high in zip([0, *common], common)
    ]
    return ";".join(groups), Counter((i, j) for i, s, e in left for j, t, f in right if s < f and t < e)


def odd_texts():
    """Texts made up for the test from signs that tokenizers treat in special ways."""
    rnd = random.Random(1)
    signs = [" ", "\n", "\t", "a", "b", "1", "é", "日", "▁", "\xa0", "\r", ".", "'s", "<s>", "<|endoftext|>", "　", "😀", "\0", " the", "ship"]
    return ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 14))) for _ in range(600)] + ["x" * 3000, " ", "  "]


def test_gallop_gives_ranks():
    rng = np.random.default_rng(2)
    for size, other in ((0, 5), (1, 1), (3, 4000), (500, 700)):
        short, longer = (np.unique(rng.integers(0, 5000, n)) for n in (size, other))
        assert alignment.gallop(short, longer).tolist() == np.searchsorted(longer, short).tolist()


def test_alignment_equals_all_pairs(aligner):
    texts = odd_texts()
    aligner.words.limit = 300  # so that words are forgotten and learnt again
    for start in range(0, len(texts), 50):
        group = texts[start : start + 50]
        for text, (n_a, n_b, n_groups, groups, pairs, times) in zip(group, aligner.texts_aligned(group)):
            want, links = plain(aligner, text)
            assert groups == want, text
            assert Counter(dict(zip(((p >> 32, p & 0xFFFFFFFF) for p in pairs.tolist()), times.tolist()))) == links
            sides = [g.split("|") for g in groups.split(";")] if groups else []
            assert (n_a, n_b, n_groups) == (*(sum(s[i].count(",") + 1 for s in sides) for i in (0, 1)), len(sides))


@pytest.mark.parametrize("broadcast_pairs", [4_000_000, 0])
def test_links_are_counted_over_documents(spark, aligner, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "_BROADCAST_PAIRS", broadcast_pairs)
    texts = [None, "", "the ship sails", "the ship sails", "the the wind", "unsinkable ships, 日本 wind", "own ▁ sign"]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(2, texts[2], 2, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int, _row string").repartition(3)
    aligned = alignment.align_documents(table, tokenizer_file(A), tokenizer_file(B)).drop("_row").persist()
    got = [r.asDict() for r in alignment.with_link_support(aligned).collect()]
    assert len(got) == len(rows)
    links = [plain(aligner, r[1])[1] for r in rows]
    counts = Counter(pair for found in links for pair in found)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for r in got:
        own = links[r["doc_id"]]
        assert r["n_links"] == sum(own.values())
        assert r["count_sum"] == sum(n * counts[p] for p, n in own.items())
        assert r["n_best"] == sum(n for p, n in own.items() if counts[p] == most[p[0]])
        assert (r["n_a"] == 0) == (r["groups"] == "") == (r["doc_id"] in (0, 1, 6))
    assert alignment.with_link_support(aligned.limit(0)).count() == 0
