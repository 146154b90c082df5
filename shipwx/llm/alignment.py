"""Alignment of two tokenizers' tokens over the same text.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text's bytes
in different places. Where both end a token, the text falls into groups, which
neither tokenizer crosses. Within a group, tokens are linked if they share a
byte.

The two ascending lists of token ends are intersected by galloping: every end
of the shorter list steps ahead in the longer one, twice as far each time,
then searches between its last two steps. Ends found in both lists close the
groups, and the ranks of a token's start and end are the range of tokens that
it overlaps. This runs over whole batches of words at once: both tokenizers
always cut before the white space that follows a word, so words are aligned
once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwx.llm.common import read_table, stored, tokenizer_file
from shipwx.llm.lattice import WordCache, text_groups

#: A word begins with a space or line feed that follows a character that is surely not white space.
_WORD_STARTS = re.compile(r"(?<=[^\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f\u2060\u3000\ufeff])(?=[ \n])")
#: Counted id pairs up to this number are broadcast (some 50 bytes each); beyond it they are shuffled.
_BROADCAST_PAIRS = 4_000_000

LINKS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("a", "b", "times")]))


def gallop(driver: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Rank of each element of ``driver`` in ``longer`` (how many of it are smaller); both ascend.

    Each search begins at the element's share of the longer list and doubles
    its steps, down or up, until they enclose the element.
    """
    size = len(longer)
    low = np.arange(len(driver)) * size // max(len(driver), 1)
    high, step = low.copy(), 1
    while len(far := np.nonzero((low > 0) & (longer[low - 1] >= driver))[0]):
        high[far] = low[far] - 1
        low[far] = np.maximum(low[far] - step, 0)
        step *= 2
    step = 1
    while len(far := np.nonzero((high < size) & (longer[np.minimum(high, size - 1)] < driver))[0]):
        low[far] = high[far] + 1
        high[far] = np.minimum(high[far] + step, size)
        step *= 2
    while len(open_ := np.nonzero(low < high)[0]):
        middle = (low[open_] + high[open_]) // 2
        smaller = longer[middle] < driver[open_]
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
    return low


class Alignment(NamedTuple):
    """Last token of each group on both sides, and all overlapping pairs of tokens, by position."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two lists of token ends over the same bytes; both ascend to the same last end."""
    if len(ends_b) < len(ends_a):
        turned = align(ends_b, ends_a)
        return Alignment(turned.group_b, turned.group_a, turned.link_b, turned.link_a)
    rank = gallop(ends_a, ends_b)
    common = np.nonzero(ends_b[rank] == ends_a)[0]
    # A token overlaps all from the first that ends after its start to the first that ends at or after its end.
    first = np.append(0, rank[:-1] + (ends_b[rank[:-1]] == ends_a[:-1]))[: len(rank)]
    width = rank - first + 1
    link_a = np.repeat(np.arange(len(rank)), width)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    return Alignment(common, rank[common], link_a, link_b)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes in turn for those from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Word(NamedTuple):
    """What is known of a word: counts of tokens and groups, groups as text, and a number for each link."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class PairAligner:
    """Aligns texts; remembers words."""

    def __init__(self, definition: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep every core busy
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            known = all(c in alphabet for c in token)
            self.bytes_a[i] = bytes(map(alphabet.__getitem__, token)) if known else token.encode()
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.lengths = [np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b)]
        # Each id as text with what may follow it: the next token, the other side or the next group.
        self.texts = [
            [np.array([f"{i}{c}" for i in range(len(known))], dtype=object) for c in (",", close)]
            for known, close in ((self.bytes_a, "|"), (self.bytes_b, ";"))
        ]
        self.lead = self.b.piece_to_id("▁")
        self.words = WordCache(self._align_words, limit=250_000)

    def _ids_b(self, words: list[str]) -> list[list[int] | None]:
        """Ids of each word; the model puts a space in front, which only words that begin with one want."""
        ids = self.b.encode([w.removeprefix(" ") for w in words], num_threads=1)
        for i, w in enumerate(words):
            if w == " ":
                ids[i] = [self.lead]
            elif not w.startswith(" "):
                ids[i] = ids[i][1:] if ids[i][:1] == [self.lead] else None
        return ids

    def _align_words(self, words: list[str]) -> list[_Word | None]:
        """The alignment of each word, or None where the tokens of a side don't give the word's bytes."""
        encoded = self.a.encode_batch_fast(words, add_special_tokens=False)
        ids = [[e.ids for e in encoded], self._ids_b(words)]
        same = []
        for i, w in enumerate(words):
            raw, a, b = w.encode(), ids[0][i], ids[1][i]
            if b and b"".join([self.bytes_a[t] for t in a]) == raw == b"".join([self.bytes_b[t] for t in b]):
                same.append(i)
        result: list[_Word | None] = [None] * len(words)
        if not same:
            return result
        sides = []
        for known, lengths in zip(ids, self.lengths):
            kept = [known[i] for i in same]
            flat = np.fromiter(chain.from_iterable(kept), np.int64)
            sides.append((flat, np.cumsum(lengths[flat]), np.cumsum([0, *map(len, kept)])))
        (a, ends_a, cut_a), (b, ends_b, cut_b) = sides
        found = align(ends_a, ends_b)
        # Tokens in the order of the text form: a group's on side A, then its on side B.
        texts = np.empty(len(a) + len(b), dtype=object)
        for (own, own_last, other_last, names, after) in (
            (a, found.group_a, found.group_b, self.texts[0], 0), (b, found.group_b, found.group_a, self.texts[1], 1),
        ):
            group = np.searchsorted(own_last, np.arange(len(own)))
            others = np.append(0, other_last + 1)[group + after]
            closes = np.zeros(len(own), dtype=bool)
            closes[own_last] = True
            texts[np.arange(len(own)) + others] = np.where(closes, names[1][own], names[0][own])
        pieces = texts.tolist()
        links = ((a[found.link_a] << 32) | b[found.link_b]).tobytes()
        cut_groups = np.searchsorted(found.group_a, cut_a).tolist()
        cut_links = (np.searchsorted(found.link_a, cut_a) * 8).tolist()
        cut_a, cut_b = cut_a.tolist(), cut_b.tolist()
        for k, i in enumerate(same):
            a0, a1, b0, b1 = cut_a[k], cut_a[k + 1], cut_b[k], cut_b[k + 1]
            text = "".join(pieces[a0 + b0 : a1 + b1])
            result[i] = _Word(a1 - a0, b1 - b0, cut_groups[k + 1] - cut_groups[k], text, links[cut_links[k] : cut_links[k + 1]])
        return result

    def texts_aligned(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Tokens on both sides, groups, groups as text, and the id pairs linked with their times, of each text."""
        split = [_WORD_STARTS.split(" " + t) if t else [] for t in texts]
        self.words.learn(chain.from_iterable(split))
        nothing = np.zeros(0, np.int64)
        for words in split:
            known = list(map(self.words.__getitem__, words))
            if not known or None in known:
                yield 0, 0, 0, "", nothing, nothing
                continue
            n_a, n_b, n_groups, groups, links = zip(*known)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], pairs, times


@lru_cache(maxsize=1)
def _aligner(definition: str, pieces: bytes) -> PairAligner:
    return PairAligner(definition, pieces)


def align_documents(documents: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """Each document's columns but its text, with the alignment of the two tokenizers over it.

    Added are ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (id pairs that overlap, and how often).
    Special tokens' names in texts are plain text. The space that side B puts
    in front of a text belongs to both sides. A text that is null or empty, or
    that a side's tokens don't give back, has no tokens. Repeated rows are
    aligned each. Columns with the names of new ones are replaced.
    """
    new = [("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("links", LINKS)]
    kept = [c for c in documents.columns if c != "text" and c not in dict(new)]
    schema = T.StructType([documents.schema[c] for c in kept])
    for name, kind in new:
        schema = schema.add(name, kind)
    with open(byte_bpe_path, encoding="utf-8") as f, open(piece_model_path, "rb") as g:
        models = documents.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            for first, texts in text_groups(batch):
                n_a, n_b, n_groups, groups, pairs, times = zip(*aligner.texts_aligned(texts))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                code, often = np.concatenate(pairs), np.concatenate(times)
                link = pa.StructArray.from_arrays(
                    [pa.array((code >> 32).astype(np.int32)), pa.array((code & 0xFFFFFFFF).astype(np.int32)), pa.array(often.astype(np.int32))],
                    names=["a", "b", "times"],
                )
                own = [batch.column(c).slice(first, len(texts)) for c in kept]
                counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)]
                columns = [*own, *counts, pa.array(groups), pa.ListArray.from_arrays(ends, link)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(*kept, "text").mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each id pair linked: ``a``, ``b`` and ``documents``."""
    return aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to stored alignments, and drop ``links``.

    A link's count is the number of documents that hold its id pair linked.
    ``n_best`` counts the links whose count is the highest that their A id has
    with any B id. Pairs of a single document need no place in the table of
    counts, which is broadcast only if it is small. Every row has its own sums,
    also where all its columns repeat.
    """
    counts = stored(link_counts(aligned), "link-counts")
    # At most one row for each id of vocabulary A.
    best = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))
    shared = counts.where("documents > 1")
    if shared.count() <= _BROADCAST_PAIRS:
        shared = F.broadcast(shared)
    row = aligned.withColumn("_row", F.monotonically_increasing_id())
    documents, times = F.coalesce("documents", F.lit(1)), F.col("times").cast("long")
    sums = (
        row.select("_row", F.inline("links"))
        .join(shared, ["a", "b"], "left")
        .join(best, "a")
        .groupBy("_row")
        .agg(
            F.sum(times).alias("n_links"),
            F.sum(F.when(documents == F.col("most"), times).otherwise(0)).alias("n_best"),
            F.sum(times * documents).alias("count_sum"),
        )
    )
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    kept = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]
    return row.join(sums, "_row", "left").select(*kept, *totals)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align over every document, and how usual its links are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_documents(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return with_link_support(aligned).select(*columns)
