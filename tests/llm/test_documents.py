"""Document operators against brute force, exact round trips and odd rows."""

import json
import re
import zlib
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipwx.llm import (
    language, mixing, near_copies, nearest_vectors, privacy, quality_rules, quality_score,
    sentencepiece, sharding, token_files,
)
from shipwx.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int"
WORDS = "the ship sails over a calm sea while wind and rain move slowly north along this old coast".split()


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, with personal data that belongs to nobody, nulls, copies and very long words."""
    base = sentence(1, 90)
    return [
        (1, None, "en", "a", None, 1), (2, "", None, None, 0, 1), (3, base, "en", "a", 1, 1), (4, base, "en", "b", 1, 1),
        (5, base.replace("sea", "lake", 1), "en", None, 1, 1), (6, "two words", "en", "b", 1, 1), (7, "Two  WORDS", "en", "b", 1, 1),
        (8, "x" * 30_000 + "7" * 20_000, None, "c", 1, 1), (9, "é▁日本 \U0001F600\n\n a.b@c.d@e.f.g +1 (234) 567-8901 1.2.3.4.5 999.1.1.1", "fr", "c", 1, 1),
        (10, "card 4111 1111-1111 1111 and token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f9\"", "en", "c", 1, 1), (11, "!!! ...", "en", "c", 1, 1),
    ] + [(20 + i, sentence(100 + i, 60), "en", "d", 1, 1) for i in range(20)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_near_copies_equal_all_pairs(documents, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in near_copies.near_copy_groups(documents, 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.near_copy_groups(documents.limit(0)).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    """Made-up texts under repeated and missing ids."""
    a, b, c = (sentence(i, 90) for i in (1, 2, 3))
    near = a + " again"
    table = [(1, a, None), (1, a, None), (2, near, "x"), (2, b, "x"), (3, a, None), (None, near, "x"), (None, c, None), (None, c, None)]
    documents = spark.createDataFrame(table, "doc_id long, text string, source string")
    got = [tuple(r) for r in near_copies.drop_near_copies(documents).collect()]
    assert sorted(got, key=str) == sorted([(1, a, None), (2, b, "x"), (None, c, None)], key=str)


def test_similar_sets_share_a_signature():
    rng, bands, none = np.random.default_rng(3), near_copies.Bands(85), np.zeros(0, np.uint64)
    for size in (1, 5, 7, 13, 20, 40, 90, 200, 700, 2500):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        drop = int(len(a) * 0.15)
        b = np.sort(rng.choice(a, len(a) - drop, replace=False))
        common = np.sort(rng.choice(a, len(a) // 2, replace=False))
        for known in (none, common):
            shared = np.intersect1d(near_copies.signatures(a, known, bands), near_copies.signatures(b, known, bands))
            assert len(shared)


def test_outlines_never_hide_a_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 7, 300, 90_000):
        domain = rng.integers(0, 2**64, size * 2, dtype=np.uint64)
        a, b = (np.unique(rng.choice(domain, size)) for _ in "ab")
        drawn = near_copies.outline_counts([near_copies.outline(s) for s in (a, b)])
        assert drawn.sum(axis=1).tolist() == [len(a), len(b)]
        assert np.minimum(*drawn).sum() >= len(np.intersect1d(a, b))
        similar = 100 * len(np.intersect1d(a, b)) // len(np.union1d(a, b))
        assert near_copies.links_by_outline(drawn, similar) == [(0, 1)]


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Copies with one changed word each, all in one bucket of several blocks, and a stranger."""
    monkeypatch.setattr(near_copies, "OUTLINE_BLOCK", 5)
    monkeypatch.setattr(near_copies, "TEXT_BLOCK", 5)
    words = sentence(3, 200).split()
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(40)] + [(99, sentence(4, 200))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(table).collect()}
    assert got == {i: 0 for i in range(40)} | {99: 99}


def test_personal_data_equals_plain_patterns(documents, rows):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
        ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(digits[::-1][:19])]
            return 16 <= len(digits) <= 19 and sum(x // 10 + x % 10 for x in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    weights = privacy.fit_span_classifier(documents)
    found = documents.select("doc_id", privacy.personal_spans(F.coalesce("text", F.lit("")), weights).alias("s"))
    got = {r[0]: [tuple(s) for s in r[1] if s[0] != privacy.SECRET] for r in found.collect()}
    for doc_id, text, *_ in rows:
        spans = [(k, m.start(), m.end()) for k, p in patterns for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert got[doc_id] == spans
    masked = {r["doc_id"]: r["text"] for r in privacy.mask_personal_data(documents).collect()}
    assert masked[1] is None and "4111" not in masked[10] and masked[3] == rows[2][1]


def test_token_files_round_trip(documents, rows, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    files = token_files.write_tokens(documents, str(tmp_path / "tokens"), path, 2)
    got = {r[0]: tuple(r)[1:] for r in token_files.read_documents(files, str(tmp_path / "tokens")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    storage, root = token_files.open_storage(str(tmp_path / "tokens"))
    ids, mask = token_files.TokenFile(storage, files.orderBy("part").first()["path"]).sequence(0)
    assert len(ids) == len(mask) == token_files.SEQUENCE and mask[0]


#: Made up for the test: signs that tokenizers treat in special ways.
SIGNS = [
    " ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "\x00", "a", "Zz", "é", "привет", "日本", "'", "'s", "'re", "'LL",
    "1", "23", "²", "٣", "!", "...", "«", "-", "_", "\U0001F600", "\u0301", "\u200b", "<|endoftext|>", "<|endof", "Ġ", "ª", "x" * 120, " " * 130,
]


@pytest.mark.parametrize("change", [
    {}, {"normalizer": {"type": "NFKC"}},
    {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}},
])
def test_token_ids_are_those_of_whole_texts(change):
    from tokenizers import Tokenizer

    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = json.dumps(json.load(f) | change)
    rng = np.random.default_rng(3)
    texts = ["", *("".join(rng.choice(SIGNS, n)) for n in rng.integers(0, 14, 3000)), " ", ""]
    ids, sizes = (tokenizer := token_files.PieceTokenizer(definition)).encode(texts, 2)
    plain = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert sizes.tolist() == [len(e.ids) + 1 for e in plain]
    assert np.frombuffer(ids, tokenizer.dtype).tolist() == [i for e in plain for i in (*e.ids, 2)]


def test_words_are_encoded_once_whatever_sign_follows():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_files._tokenizer(f.read())
    tokenizer.pieces.clear()
    solve, learned = tokenizer.pieces.solve, []
    tokenizer.pieces.solve = lambda pieces: learned.extend(pieces) or solve(pieces)
    tokenizer.encode(["sails, sails. sails", "(sails) sails!"], 2)
    tokenizer.encode([" sails) sails, sails("], 2)
    tokenizer.pieces.solve = solve
    assert sorted(learned) == sorted([b"sails", b" sails", b",", b".", b"(", b")", b"!"])


def test_pieces_decode_to_the_text(documents):
    got = sentencepiece.encode_documents(documents, tokenizer_file("piece_bpe_32k.model")).collect()
    assert all(r["exact"] for r in got) and {len(r["pieces"]) for r in got if not r["text"]} == {0}


def test_languages(spark, documents):
    model = language.train(documents, F.lit(True))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(documents, *model).collect()}
    assert got[1] == got[2] == got[11] == "und" and got[3] == "en"


def test_mix_meets_its_targets(documents):
    sized = mixing.sized_documents(documents).persist()
    plan = mixing.repetition_plan(sized, mixing.cycling_weights(sized))
    taken = mixing.with_copies(sized, plan).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("own"), F.max("size").alias("largest"), F.max("copies").alias("copies"),
    ).collect()
    assert abs(sum(r["target"] for r in taken) - sum(r["own"] for r in taken)) < 1e-6
    for r in taken:
        assert r["copies"] <= 3 and abs(r["taken"] - r["target"]) <= r["largest"]
    assert mixing.mix(documents).columns == documents.columns
    assert mixing.mix(documents.limit(0)).count() == 0


def test_shards_are_gapless(spark):
    records = spark.range(4000).select(
        "id", F.when(F.col("id") < 1500, 7).otherwise(F.xxhash64("id")).cast("long").alias("key"),
        F.xxhash64("id", F.lit(1)).alias("spread"), (F.col("id") % 50 + 8).alias("size"),
    ).persist()
    shards = sharding.shard_by_size(records, 6).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")
    ).collect()
    sizes = [r["size"] for r in shards]
    assert len(shards) == 6 and max(sizes) < 1.05 * min(sizes)
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in shards)
    assert sharding.shard_by_size(records.limit(0), 6).count() == 0


def test_equal_texts_share_a_shard(spark):
    """Made-up sizes: one key with a third of all bytes, some with more than a range, and many small ones."""
    heavy = F.when(F.col("id") < 2000, 1).when(F.col("id") < 3000, F.col("id") % 10 + 10).otherwise(F.xxhash64(F.col("id") % 2000))
    records = spark.range(6000).select("id", heavy.cast("long").alias("key"), F.xxhash64("id").alias("spread"), F.lit(10).alias("size")).persist()
    placed = sharding.shard_by_size(records, 6).persist()
    spread = {r["key"]: r["n"] for r in placed.groupBy("key").agg(F.count_distinct("shard").alias("n")).collect()}
    assert spread.pop(1) > 1 and set(spread.values()) == {1}
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert sum(sizes) == 6000 and len(sizes) == 6 and max(sizes) < 1.1 * min(sizes)


def test_long_runs_of_letters_are_summed_whole():
    """Chances made up for the test; the plain sums are kept as whole fractions."""
    pieces, chances = ["a", "ab", "b", "bba"], np.array([[0.2, 0.01], [0.3, 0.2], [0.1, 0.4], [0.05, 0.02]])
    scorer = language.LanguageScorer(pieces, {"x": chances[:, 0], "y": chances[:, 1]})
    for word in ("abba" * 150, "b" * 33, "a"):
        got = scorer._score_words([word])[0][1:]
        for col, log in enumerate(got):
            sums = [Fraction(1), Fraction(language.UNSEEN)]  # the sign for a word's start is no piece here
            for end in range(1, len(word) + 1):
                ways = (sums[end + 1 - len(p)] * Fraction(c) for p, c in zip(pieces, chances[:, col]) if word[:end].endswith(p))
                sums.append(sum(ways))
            assert abs(log - float(Decimal(sums[-1].numerator).ln() - Decimal(sums[-1].denominator).ln())) < 1e-6


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in (rng.normal(size=4) if i % 3 else np.ones(4))]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = nearest_vectors.top_matches(nearest_vectors.whole_vectors(table, "embedding"), "vec_id % 50 = 0").collect()
    whole = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(float) * 256)
    for q in range(0, 300, 50):
        order = [i for i in np.lexsort((np.arange(300), -(whole @ whole[q]))) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [
            (i, whole[i] @ whole[q]) for i in order
        ]


def test_repeated_query_rows_ask_once(spark):
    vectors = [(0, [1.0, 0.0])] * 2 + [(0, [0.0, 1.0])] + [(i, [i / 4, -i / 4]) for i in range(1, 9)] + [(8, [2.0, -2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = nearest_vectors.top_matches(nearest_vectors.whole_vectors(table, "embedding"), "vec_id = 0").collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got if r["score"] > 0) == [(1, 8), (2, 8), (3, 7), (4, 6), (5, 5)]
    assert sorted((r["rank"], r["vec_id"]) for r in got if r["score"] < 0) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_quality_operators_judge_every_document(documents):
    got = {r["doc_id"]: r for r in quality_rules.judge(documents).collect()}
    assert len(got) == documents.count() and got[1]["base_failed"] and got[3]["kept"]
    assert quality_score.paths("If (feature 0 <= 1.5)\n Predict: 0.0\nElse (feature 0 > 1.5)\n Predict: 1.0", ["words"]) == {
        (("words", False, 1.5),), (("words", True, 1.5),)
    }
    stats = quality_score.document_statistics(documents).withColumn("label", (F.col("words") > 50).cast("int"))
    intercept, rules = quality_score.fit_rules(stats)
    scored = stats.select("label", quality_score.score_column(intercept, rules).alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)


def test_quality_counts_equal_plain_counting(documents, rows, spark):
    """Repeated lines and words, white space of all kinds, and signs, made up for the test."""
    odd = [
        "a b c a b c a", "same line\nother\nsame line\n\n \nsame line ", "x\ty\x0bz\x0cw\rv\u00a0u #*$ <|>", "# " * 70,
        "one two three four " * 20, " \n\t\n ", "\U0001F600 \U0001F600 \U0001F600 \U0001F600", "a a a a", sentence(9, 55) + "\n" + sentence(9, 55),
    ]
    table = documents.select("doc_id", "text", "lang", "source").unionByName(
        spark.createDataFrame([(1000 + i, t, "en", "odd") for i, t in enumerate(odd)], "doc_id long, text string, lang string, source string")
    )
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in quality_rules.judge(table).collect()}
    for doc_id, text in [(r[0], r[1] or "") for r in rows] + [(1000 + i, t) for i, t in enumerate(odd)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert got[doc_id] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        ), text[:80]


def test_small_sources_have_bounds_of_their_own(spark):
    """Made-up texts: a large source of short words, a small one of long words, and a single text of huge words."""
    rows = [(i, sentence(i, 60), "en", "large") for i in range(400)]
    rows += [(1000 + i, " ".join(w * 3 for w in sentence(i, 60).split()), "en", "small") for i in range(40)]
    rows += [(2000, " ".join(w * 20 for w in sentence(7, 60).split()), "en", "single")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    others = quality_rules.judge(table).where("doc_id >= 1000").collect()
    assert [r["doc_id"] for r in others if not r["kept"]] == [2000]
