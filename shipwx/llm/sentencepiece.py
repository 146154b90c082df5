"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer reads a text and writes piece ids. Its parts, compiled from a
SentencePiece model file, are the normaliser (a space in front, spaces shown
as U+2581), an arc for each piece, and byte arcs for characters that no piece
covers. Composed with a text it is a lattice; the path of least total weight
is the encoding. No piece spans a space between words, so the path of a text
is made of the paths of its words.

Weights: a unigram model's scores are log probabilities and are used as they
are. A BPE model only ranks its pieces; by Zipf's law the weight is the log of
the rank, and one more per piece. Decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shipwx.llm.common import read_table, tokenizer_file
from shipwx.llm.lattice import Lattice, WordCache, Words, text_groups

SPACE = 0x2581
#: Stands for a U+2581 of the text itself, which must not turn into a space.
_OWN_SPACE = 0x110000


class PieceModel(NamedTuple):
    """What the transducer needs of a model file: pieces with id and weight, and the id of byte 0."""

    pieces: tuple[str, ...]
    ids: tuple[int, ...]
    weights: tuple[float, ...]
    first_byte: int


def load_model(path: str) -> PieceModel:
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    kinds = model.SentencePiece.Type
    ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that keep texts as they are can be decoded exactly")
    pieces, ids, weights, first_byte = [], [], [], None
    for i, p in enumerate(model.pieces):
        if p.type == kinds.BYTE and first_byte is None:
            first_byte = i
        if p.type in (kinds.NORMAL, kinds.USER_DEFINED):
            if chr(SPACE) in p.piece.lstrip(chr(SPACE)):
                raise ValueError("a piece spans two words")
            pieces.append(p.piece)
            ids.append(i)
            weights.append(math.log(min(-p.score, 1e6) + 10) + 1 if ranked else -p.score)
    if first_byte is None:
        raise ValueError("the model has no byte pieces")
    return PieceModel(tuple(pieces), tuple(ids), tuple(weights), first_byte)


class Transducer:
    """Encodes and decodes texts; ids are 32-bit integers."""

    def __init__(self, model: PieceModel):
        self.lattice = Lattice(list(model.pieces))
        self.weights = np.array(model.weights)
        self.unknown = max(model.weights, default=0.0) + 10
        self.ids = np.append(np.array(model.ids, dtype="<i4"), -1).astype("<i4")
        self.first_byte = model.first_byte
        self.bytes_of = {i: p.replace(chr(SPACE), " ").encode() for i, p in zip(model.ids, model.pieces)}
        self.bytes_of |= {model.first_byte + b: bytes([b]) for b in range(256)}
        self.words = WordCache(self._encode_words)

    def _encode_words(self, new: list[str]) -> list[bytes]:
        """Ids, as bytes, of words that follow a space."""
        words = Words([" " + w for w in new])
        own, space = words.codes == SPACE, words.codes == 0x20
        words.codes[own], words.codes[space] = _OWN_SPACE, SPACE
        pieces, codes, cut = self.lattice.shortest(words, self.weights, self.unknown)
        ids = self.ids[pieces]
        codes = np.where(codes == _OWN_SPACE, SPACE, np.where(codes == SPACE, 0x20, codes)).astype(np.int64)
        # A character without a piece becomes the one to four bytes of its UTF-8 form.
        width = np.where(ids < 0, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        at = np.append(0, np.cumsum(width))
        out = np.repeat(ids, width)
        for n, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
            which = np.nonzero((ids < 0) & (width == n))[0]
            for i in range(n):
                bits = codes[which] >> (6 * (n - 1 - i))
                out[at[which] + i] = self.first_byte + (lead + bits if i == 0 else 0x80 + (bits & 0x3F))
        flat, ends = out.astype("<i4").tobytes(), (at[cut] * 4).tolist()
        paths = [b""] * len(new)
        for i, place in enumerate(words.order.tolist()):
            paths[place] = flat[ends[i] : ends[i + 1]]
        return paths

    @staticmethod
    def split(text: str) -> list[str]:
        """Words without the space before them; further spaces stay with the word they precede."""
        words = text.split(" ")
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if "" in words else words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(t) if t else [] for t in texts]
        self.words.learn(w for words in split for w in words)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def _transducer(model: PieceModel) -> Transducer:
    return Transducer(model)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``pieces`` (ids of the text), and ``exact``, whether they decode to the same text.

    A null or empty text has no pieces. A column of either name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_model(model_path))
    kept = [c for c in documents.columns if c not in ("pieces", "exact")]
    fields = [documents.schema[c] for c in kept]
    schema = T.StructType(
        [*fields, T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in batches:
            for first, texts in text_groups(batch):
                ids = transducer.encode(texts)
                exact = [transducer.decode(x) == t for x, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pieces, pa.array(exact)], names=[*kept, "pieces", "exact"])

    return documents.select(*kept).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, tokenizer_file("piece_bpe_32k.model")).drop("text")
