"""Web pages in WARC archives, with an index that tells each page's history in order.

Every task writes one archive of compressed records. Of pages with equal
payloads one is kept as a response; the others are revisits that refer to it.
Archives are then read back, and each gives a run of index entries, sorted by
URL key and time. The runs are merged into one global order: the key space is
cut into ranges of about equal size, and each range is merged by a loser tree
from the blocks of all runs that reach into it. A task holds one block of each
run, never a whole run.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, shared_folder, stored
from shipwx.llm.token_files import open_storage

#: Entries in a block of a run, the least that a merge reads of it.
BLOCK = 256
#: Entries in a range of the merged index, about.
RANGE = 200_000
#: Keys per range that are drawn to find where ranges begin.
_DRAWN_KEYS = 50
#: Payloads found more than once that are broadcast (some 60 bytes each); beyond it they are shuffled.
_BROADCAST_PAYLOADS = 1_000_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = dt.datetime(1970, 1, 1)
_KEY = ["url_key", "captured_at", "page_id"]
_ENTRY = pa.schema(
    [
        ("url_key", pa.string()), ("captured_at", pa.timestamp("us")), ("page_id", pa.int64()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ]
)
_HISTORY = (
    "shard int, place long, url_key string, captured_at timestamp_ntz, page_id long, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def url_key(url: str) -> str:
    """A URL with its host name turned round, so that pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url.strip())
        host = parts.netloc.rpartition("@")[2].lower().removeprefix("www.")
    except ValueError:
        return url
    if not host:
        return url
    name, _, port = host.partition(":")
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(name.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, time: dt.datetime | None, payload: bytes, first: int | None, revisit: bool) -> bytes:
    """One WARC record of an HTTP answer, as a gzip member of its own.

    A revisit has the headers of the answer, its length among them, and no payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Target-URI: {quote(url or '', safe=_URL_SIGNS)}",
        f"WARC-Date: {(time or _START).isoformat(timespec='microseconds')}Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {_record_id(first)}", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


#: Signs that stay as they are in a written URL; control signs, blanks and others are percent-encoded.
_URL_SIGNS = "%:/?#[]@!$&'()*+,;=-._~|^`{}\"<>\\"


def read_records(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of each record of an archive."""
    start, waiting = 0, source.read(chunk)
    while waiting:
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while True:
            parts.append(unpacker.decompress(waiting))
            if unpacker.eof:
                used += len(waiting) - len(unpacker.unused_data)
                waiting = unpacker.unused_data or source.read(chunk)
                break
            used += len(waiting)
            waiting = source.read(chunk)
            if not waiting:
                raise ValueError(f"the archive breaks off in the record at {start}")
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield start, used, headers, block[: int(headers["Content-Length"])]
        start += used


def index_entries(source: BinaryIO, archive: str) -> list[tuple]:
    """One entry for each record, sorted by URL key, time and page; payloads are checked against their digest."""
    entries = []
    for offset, length, headers, block in read_records(source):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        if headers["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
        ):
            raise ValueError(f"damaged record at {offset} of {archive}")
        time = dt.datetime.fromisoformat(headers["WARC-Date"].removesuffix("Z"))
        entries.append(
            (
                url_key(headers["WARC-Target-URI"]), time, _page_of(headers["WARC-Record-ID"]), headers["WARC-Type"],
                _page_of(headers.get("WARC-Refers-To")), size, digest, archive, offset, length,
            )
        )
    return sorted(entries, key=_sort_key)


def _sort_key(entry: tuple) -> tuple:
    """URL key, time and page of an entry; a page without an id comes first."""
    return entry[0], entry[1], -(2**63) if entry[2] is None else entry[2]


class LoserTree:
    """Merges sorted sources: each inner node keeps the loser of its match, so the next item costs one match a level."""

    def __init__(self, sources: Iterable[Iterator[tuple]]):
        self.sources = list(sources)
        self.size = max(len(self.sources), 1)
        self.items = [next(s, None) for s in self.sources] or [None]
        self.keys = [None if item is None else _sort_key(item) for item in self.items]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def _beats(self, a: int, b: int) -> bool:
        """Whether source a's item comes first; a source at its end loses to all."""
        if self.keys[a] is None or self.keys[b] is None:
            return self.keys[b] is None
        return (self.keys[a], a) < (self.keys[b], b)

    def __iter__(self) -> Iterator[tuple]:
        while self.items[self.winner] is not None:
            winner = self.winner
            yield self.items[winner]
            item = self.items[winner] = next(self.sources[winner], None)
            self.keys[winner] = None if item is None else _sort_key(item)
            node = (winner + self.size) // 2
            while node:
                if self._beats(self.losers[node], winner):
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner


def with_first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload`` and ``first``: the smallest page_id with an equal payload of at least ``least_bytes``.

    ``first`` is null where no other page has the payload. Only payloads found
    more than once are looked up, by digest, so pages stay where they are
    unless these are very many.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.withColumn("payload", payload).withColumn("_sha1", F.sha1("payload"))
    firsts = (
        pages.where(F.length("payload") >= least_bytes)
        .groupBy("_sha1")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    firsts = stored(firsts, "repeated-payloads")
    if firsts.count() <= _BROADCAST_PAYLOADS:
        firsts = F.broadcast(firsts)
    return pages.join(firsts, "_sha1", "left").drop("_sha1")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write page_id, url and html, and ``captured_at`` if there is one, into archives in ``folder``.

    Returns the path of each archive. Pages without a time get the start of
    1970. A null html is empty. Of equal payloads that of the smallest page_id
    is the response, in every row that repeats this page; a page without an id
    is a response unless another page has its payload and an id. Other columns
    are not written.
    """
    time = F.col("captured_at").cast("timestamp_ntz") if "captured_at" in pages.columns else F.lit(None).cast("timestamp_ntz")
    chosen = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", time.alias("captured_at"))
    rows = with_first_pages(chosen, least_bytes).select(*chosen.columns[:2], "captured_at", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        task = TaskContext.get()
        # Each attempt has a file of its own; only that of the attempt that counts is named.
        path, sink = f"{root}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz", None
        for batch in batches:
            for page_id, url, time, payload, first in zip(*[batch.column(i) for i in range(5)]):
                page_id, first = page_id.as_py(), first.as_py()
                sink = sink or storage.open_output_stream(path, compression=None)
                revisit = first is not None and page_id != first
                sink.write(record(page_id, url.as_py(), time.as_py(), payload.as_py(), first, revisit))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return stored(rows.mapInArrow(write, "archive string"), "archives")


def write_runs(archives: DataFrame, folder: str) -> DataFrame:
    """Read every archive back into a sorted run of index entries in ``folder``.

    Returns one row for each block of a run: its place, its first and last key and its entries.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        for archive in (a.as_py() for batch in batches for a in batch.column(0)):
            with storage.open_input_stream(archive, compression=None) as source:
                entries = index_entries(source, archive)
            run = f"{root}/{archive.rsplit('/', 1)[1]}-{TaskContext.get().taskAttemptId()}.arrow"
            table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*entries), _ENTRY)], schema=_ENTRY)
            with storage.open_output_stream(run, compression=None) as sink, pa.ipc.new_file(sink, _ENTRY) as writer:
                writer.write_table(table, max_chunksize=BLOCK)
            firsts = [_sort_key(e) for e in entries[::BLOCK]]
            lasts = [_sort_key(entries[min(i + BLOCK, len(entries)) - 1]) for i in range(0, len(entries), BLOCK)]
            blocks = {"run": [run] * len(firsts), "block": list(range(len(firsts)))}
            for end, keys in (("first", firsts), ("last", lasts)):
                blocks |= {f"{end}_{name}": list(values) for name, values in zip(("url", "time", "page"), zip(*keys))}
            blocks["entries"] = [min(BLOCK, len(entries) - i) for i in range(0, len(entries), BLOCK)]
            yield pa.RecordBatch.from_pydict(blocks)

    schema = (
        "run string, block long, first_url string, first_time timestamp_ntz, first_page long, "
        "last_url string, last_time timestamp_ntz, last_page long, entries long"
    )
    spread = archives.repartition(max(archives.count(), 1), "archive")
    return stored(spread.mapInArrow(read, schema), "index-blocks")


def range_starts(blocks: DataFrame, ranges: int) -> list[tuple]:
    """Keys at which all ranges but the first begin, from a drawn number of block starts for each range."""
    key = ["first_url", "first_time", "first_page"]
    drawn = blocks.select(*key).orderBy(F.xxhash64(*key)).limit(_DRAWN_KEYS * ranges).collect()
    keys = sorted(tuple(r) for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def merge_runs(spark: SparkSession, blocks: DataFrame, ranges: int | None = None) -> DataFrame:
    """All index entries in global order: by ``shard``, then by ``place`` in it."""
    entries = blocks.agg(F.sum("entries")).first()[0] or 0
    ranges = ranges or max(spark.sparkContext.defaultParallelism, entries // RANGE)
    starts = range_starts(blocks, ranges)

    def shards_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each block once for every range that it reaches into."""
        for frame in frames:
            shards = []
            for b in frame.itertuples(index=False):
                first, last = (b.first_url, b.first_time, b.first_page), (b.last_url, b.last_time, b.last_page)
                shards.append(list(range(bisect.bisect_right(starts, first), bisect.bisect_right(starts, last) + 1)))
            yield frame.assign(shard=shards)[["run", "block", "shard"]].explode("shard").astype({"shard": "int32"})

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        shard = int(key[0])
        low = starts[shard - 1] if shard else None
        high = starts[shard] if shard < len(starts) else None
        storage, _ = open_storage(group["run"].iloc[0])

        def entries_of(run: str, numbers: list[int]) -> Iterator[tuple]:
            reader = pa.ipc.open_file(storage.open_input_file(open_storage(run)[1]))
            for number in numbers:
                for entry in zip(*[c.to_pylist() for c in reader.get_batch(number).columns]):
                    own = _sort_key(entry)
                    if (low is None or own >= low) and (high is None or own < high):
                        yield entry

        merged = LoserTree(entries_of(run, sorted(part["block"])) for run, part in group.groupby("run"))
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*merged), _ENTRY)] or [pa.array([], f.type) for f in _ENTRY], schema=_ENTRY)
        frame = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        frame.insert(0, "shard", shard)
        frame.insert(1, "place", range(len(frame)))
        return frame

    # The number is given, since tasks would otherwise be joined by the few bytes that name their blocks.
    placed = blocks.mapInPandas(shards_of, "run string, block long, shard int").repartition(len(starts) + 1, "shard")
    return placed.groupBy("shard").applyInPandas(merge, _HISTORY)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages into archives on shared storage and return the merged index of their records."""
    spark = pages.sparkSession
    archives = write_archives(pages, shared_folder(spark, "archives"), least_bytes)
    return merge_runs(spark, write_runs(archives, shared_folder(spark, "index-runs")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives written from the table hold of every page."""
    history = archive_pages(read_table(spark, data_dir, "pages"))
    return history.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "shard", "place"
    )
