"""Token ids in Arrow files that are read at random without copying.

Documents are encoded, closed with an end id and laid end to end. The ids are
cut into sequences of equal length, stored as fixed-size lists with a mask of
equal shape, true where a position holds an id; only a file's last sequence
is padded. All batches of a file but the last hold equally many sequences, so
sequence ``k`` is found by arithmetic. A second file lists the documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.llm.alignment import byte_alphabet
from shipwx.llm.common import read_table, shared_folder, stored, tokenizer_file
from shipwx.llm.lattice import WordCache, text_groups

SEQUENCE = 2048
BATCH = 256
#: New pieces of text encoded in one call.
_PIECES_PER_CALL = 500
#: Characters of the texts cut together; more would find more repeats, but take more memory.
_CHARS_PER_GROUP = 4_000_000
#: Bytes of the longest piece whose ids are kept for later texts.
_LONGEST_KEPT = 100
#: A byte that no text has in UTF-8.
_NO_BYTE = b"\xff"
_SPACE, _LETTER, _DIGIT, _SIGN, _UNKNOWN = range(5)
#: A character of each kind that the tokenizer keeps together.
_LIKE = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}


class PieceTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    The tokenizer cuts texts where letters, digits, other signs and white
    space meet, and never joins bytes across a cut. The same cuts are made
    here for all texts of a group together, and the tokenizer's model encodes
    the pieces that are new. Pieces where its cuts depend on more than that
    are left to the whole tokenizer, as are all texts if it is of another kind.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep every core busy
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model, cutter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        vocabulary, alphabet = self.tokenizer.get_vocab(with_added_tokens=False), byte_alphabet()
        self.cuts_known = (
            isinstance(model, models.BPE) and not model.dropout
            and not model.continuing_subword_prefix and not model.end_of_word_suffix
            and isinstance(cutter, pre_tokenizers.ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
            and self.tokenizer.normalizer is None and vocabulary.keys() >= alphabet.keys()
        )
        #: Finds pieces for the whole tokenizer: those with a special token's name or an apostrophe, as in "it's".
        self.uneven = re.compile("|".join(map(re.escape, ["'", *self.specials])).encode() if self.cuts_known else b"")
        # The model alone reads pieces in the byte alphabet, one to a line.
        self.model = Tokenizer(model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.symbols = np.zeros(256, dtype="<u2")
        self.symbols[list(alphabet.values())] = list(map(ord, alphabet))
        self.symbols[_NO_BYTE[0]] = ord("\n")  # ends a line
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self.pieces = WordCache(self._encode_pieces, limit=900_000)

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Letter, digit, other sign or white space, as the tokenizer takes each character."""
        kinds = self.kinds[chars]
        if len(new := np.unique(chars[kinds == _UNKNOWN])):
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for c in new.tolist():
                self.kinds[c] = next((k for k, like in _LIKE.items() if len(cut(like + chr(c))) == 1), _SPACE)
            kinds = self.kinds[chars]
        return kinds

    def _cuts(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each character; ``first`` marks those that begin a text."""
        if not self.cuts_known:
            return first
        kinds = self._kinds_of(chars)
        change = kinds[1:] != kinds[:-1]
        before, blank = chars[:-1], kinds == _SPACE
        # One space belongs to what follows it; what an apostrophe belongs to is left open.
        held = (before == ord(" ")) & ~blank[1:] | (before == ord("'")) & (kinds[1:] == _LETTER)
        cuts = first.copy()
        cuts[1:] |= change & ~held
        # White space before a word is cut in front of its last character.
        cuts[:-1] |= blank[:-1] & change & ~first[1:]
        return cuts

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as bytes."""
        uneven = [p for p in pieces if self.uneven.search(p)]
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in uneven], add_special_tokens=False)
        result = {p: np.array(e.ids, dtype=self.dtype).tobytes() for p, e in zip(uneven, encoded)}
        even = [p for p in pieces if p not in result]
        groups = [even[i : i + _PIECES_PER_CALL] for i in range(0, len(even), _PIECES_PER_CALL)]
        lines = [self.symbols[np.frombuffer(_NO_BYTE.join(g), np.uint8)].tobytes().decode("utf-16-le") for g in groups]
        for group, encoding in zip(groups, self.model.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(encoding.ids, dtype=self.dtype)
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
            stops = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right") * self.dtype.itemsize
            flat, start = ids.tobytes(), 0
            for piece, stop in zip(group, stops.tolist()):
                result[piece] = flat[start:stop]
                start = stop
        return [result[p] for p in pieces]

    def _ids_of(self, distinct: pa.LargeBinaryArray) -> list[bytes]:
        """Ids of each piece; those of long pieces, which hardly come again, are not kept."""
        _, places, data = distinct.buffers()
        places, data = np.frombuffer(places, np.int64)[: len(distinct) + 1], data.to_pybytes() if data else b""
        pieces = [data[a:b] for a, b in pairwise(places.tolist())]
        long = np.flatnonzero(np.diff(places) > _LONGEST_KEPT).tolist()
        apart = [pieces[i] for i in long]
        for i in long:
            pieces[i] = b""  # keeps the place
        ids = self.pieces.results(pieces)
        for i, own in zip(long, self._encode_pieces(apart)):
            ids[i] = own
        return ids

    def encode(self, texts: list[str], end_id: int) -> tuple[bytes, np.ndarray]:
        """Ids of all texts, each closed with the end id, and how many each text has."""
        joined = "".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        first = np.zeros(len(chars) + 1, dtype=bool)
        first[np.append(0, ends)] = True
        cuts = self._cuts(chars, first[:-1])
        if any(s in joined for s in self.specials):
            for text, end in zip(texts, ends.tolist()):
                if any(s in text for s in self.specials):
                    cuts[end - len(text) + 1 : end] = False
        counts = np.searchsorted(np.flatnonzero(cuts), ends)

        data = joined.encode()
        begins = np.zeros(len(data), dtype=bool)
        begins[(np.frombuffer(data, np.uint8) & 0xC0) != 0x80] = cuts
        offsets = np.append(np.flatnonzero(begins), len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()

        values = [*self._ids_of(pieces.dictionary), np.array([end_id], dtype=self.dtype).tobytes()]
        order = np.insert(pieces.indices.to_numpy(), counts, len(values) - 1)
        laid = pa.array(values, pa.large_binary()).take(pa.array(order))
        _, places, ids = laid.buffers()
        stops = np.frombuffer(places, np.int64)[counts + np.arange(1, len(texts) + 1)] // self.dtype.itemsize
        return ids.to_pybytes()[: int(stops[-1]) * self.dtype.itemsize], np.diff(stops, prepend=0)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> PieceTokenizer:
    return PieceTokenizer(definition)


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class _Packer:
    """Writes ids as they come into one Arrow file of equal-length sequences."""

    def __init__(self, sink, dtype: np.dtype):
        ids = pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.dtype, self.writer = dtype, pa.ipc.new_file(sink, self.schema)
        self.waiting, self.size, self.total = [], 0, 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        self.total += len(ids) // self.dtype.itemsize
        if self.size >= SEQUENCE * BATCH:
            self._write(self.size // (SEQUENCE * BATCH) * SEQUENCE * BATCH)

    def _write(self, upto: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        now, rest = ids[:upto], ids[upto:]
        mask = np.ones(-(-len(now) // SEQUENCE) * SEQUENCE, dtype=bool)
        mask[len(now) :] = False
        now = np.append(now, np.zeros(len(mask) - len(now), self.dtype))
        arrays = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE) for values in (now, mask)
        ]
        self.writer.write_table(pa.Table.from_arrays(arrays, schema=self.schema), max_chunksize=BATCH)
        self.waiting, self.size = [rest.tobytes()], len(rest)

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.writer.close()


class TokenFile:
    """Random access to one file of sequences; a local file is mapped into memory."""

    def __init__(self, storage: fs.FileSystem, path: str):
        local = isinstance(storage, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else storage.open_input_file(path))
        self._held: tuple[int, np.ndarray, np.ndarray] | None = None

    def _batch(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if self._held is None or self._held[0] != number:
            batch = self.reader.get_batch(number)
            ids = batch.column("ids").flatten().to_numpy()
            self._held = (number, ids, batch.column("mask"))
        return self._held[1:]

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the ``k``-th sequence; the ids are a view of the file."""
        ids, masks = self._batch(k // BATCH)
        row = k % BATCH
        mask = masks.slice(row, 1).flatten().to_numpy(zero_copy_only=False)
        return ids[row * SEQUENCE : (row + 1) * SEQUENCE], mask

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Ids of positions ``start`` to ``stop``, in one view for each batch they lie in."""
        width = SEQUENCE * BATCH
        while start < stop:
            number, offset = divmod(start, width)
            ids = self._batch(number)[0][offset : offset + stop - start]
            yield ids
            start += len(ids)


def write_tokens(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode doc_id and text into files in ``folder``, in ascending doc_id order.

    Returns one row per file: part, path, documents and tokens. A null text is
    empty and has the end id alone; null ids come first, repeated ids in any
    order. A task that runs again replaces its files whole.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        tokenizer = _tokenizer(definition.value)
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        part = task.partitionId()
        path, draft = f"{root}/tokens-{part:05d}.arrow", f"{root}/draft-{task.taskAttemptId()}"
        listed = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        count = 0
        with storage.open_output_stream(draft) as sink, storage.open_output_stream(draft + ".docs") as docs_sink:
            packer, docs = _Packer(sink, tokenizer.dtype), pa.ipc.new_file(docs_sink, listed)
            for batch in batches:
                for first, texts in text_groups(batch, most_chars=_CHARS_PER_GROUP):
                    ids, sizes = tokenizer.encode(texts, end_id)
                    starts = packer.total + np.cumsum(sizes) - sizes
                    packer.add(ids)
                    own = batch.column("doc_id").slice(first, len(texts))
                    columns = [own, pa.array(starts), pa.array(sizes)]
                    docs.write_batch(pa.RecordBatch.from_arrays(columns, schema=listed))
                    count += len(texts)
            packer.close()
            docs.close()
        storage.move(draft, path)
        storage.move(draft + ".docs", path + ".docs")
        if count:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "documents": [count], "tokens": [packer.total]}
            )

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "part long, path string, documents long, tokens long")
    return stored(written, "token-files")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start among all ids, n_tokens and ids_crc32 of each document, read from the files.

    ``files`` is what ``write_tokens`` returns: one row per file, which is all
    that a single task sums up.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens = TokenFile(storage, row["path"])
            listed = pa.ipc.open_file(storage.open_input_file(row["path"] + ".docs"))
            for i in range(listed.num_record_batches):
                docs = listed.get_batch(i)
                starts, sizes = docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()
                sums = []
                for start, size in zip(starts.tolist(), sizes.tolist()):
                    crc = 0
                    for ids in tokens.ids(start, start + size):
                        crc = zlib.crc32(ids.astype("<u4"), crc)
                    sums.append(crc)
                columns = [docs.column("doc_id"), pa.array(starts + row["first"]), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(max(files.count(), 1), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Every document's place and checksum in the token files written from the table."""
    folder = shared_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    files = write_tokens(documents, folder, tokenizer_file("byte_bpe_50k.json"), end_id)
    return read_documents(files, folder)
