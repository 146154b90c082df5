"""Near copies: an exact similarity join on word n-grams by PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. Sets are put into bands of nearly equal size. Within a band,
similar sets differ in at most ``k`` elements, so if the domain of shingles is
cut into groups of parts, some group differs in few parts only; every group
therefore gives one signature for each choice of parts left out. Similar sets
share a signature for certain, and those that share one are compared exactly.

Sets that share a signature form a bucket. Passages that many documents share
bring strangers together there, so the members of a bucket are first compared
by outlines: small counts for each set, by which two sets never seem less
similar than they are. A bucket of copies is settled by one look at each
member. Sets that still hang together form a cluster, and what is in a cluster
is compared exactly. Both comparisons work in blocks of bounded size that
return no more links than they hold sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, stored, unused_name
from shipwx.llm.lattice import text_groups
from shipwx.operators.components import connected_components

#: Sets compared with as many others at a time, by their texts and by their outlines.
TEXT_BLOCK, OUTLINE_BLOCK = 512, 8192
#: Counts in an outline.
OUTLINE = 256
#: Rows of two or three numbers each that may be sent to every executor; larger tables are shuffled.
MOST_BROADCAST = 1_000_000

_ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    both = []
    for base in (_ODD, pow(_ODD, -1, 2**64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, A-Z in lower case.

    A text with fewer words has one shingle of all; one without words none.
    """
    encoded = [t.encode().lower() + b"\n" for t in texts]
    data = np.frombuffer(b" " + b"".join(encoded), dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.nonzero(space[:-1] & ~space[1:])[0] + 1
    ends = np.nonzero(~space[:-1] & space[1:])[0] + 1
    forward, back = _powers(1 << max(20, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * forward[: len(data)], dtype=np.uint64))
    words = _mix((sums[ends] - sums[starts]) * back[starts])
    cuts = np.searchsorted(starts, np.cumsum([1, *map(len, encoded)]))
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        runs = (runs + words[i : len(runs) + i]) * np.uint64(_ODD)
    runs, sets = _mix(runs), []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = 0
            for w in words[a:b].tolist():
                whole = ((whole + w) * _ODD + 1) % 2**64
            sets.append(_mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for the whole set."""
    return int(_mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


class Scheme(NamedTuple):
    """How the domain is cut for one band: ``groups`` of ``parts``, any ``left_out`` of which may differ.

    ``spare`` groups more than needed are similar. So where at most that many
    groups of a set give signatures without any rare shingle, which strangers
    share, these can go: a similar set still shares another signature.
    """

    groups: int
    parts: int
    left_out: int
    spare: int


class Bands:
    """Size bands and their schemes for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]

    def of(self, size: int) -> int:
        """The band of a set; a similar set is in the same band or the next."""
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // self.percent))
        return int(np.searchsorted(self.tops, size))

    @lru_cache(maxsize=None)
    def scheme(self, band: int) -> Scheme:
        """The cheapest way to cut the domain that leaves enough shingles in a signature."""
        while len(self.tops) <= band:
            self.of(self.tops[-1] + 1)
        top, least = self.tops[band], self.tops[band - 1] + 1 if band else 1
        differ = 2 * top * (100 - self.percent) // (100 + self.percent)
        # With spare groups, signatures may be nearly as short as one group for each difference makes them.
        enough, ways = 0.7 * (100 + self.percent) / (2 * (100 - self.percent)), []
        for left_out in range(min(differ, 3) + 1):
            needed = differ // (left_out + 1) + 1
            for parts in range(left_out + 1, 8):
                # With many groups some are bound to be empty; the spare ones outnumber these.
                held = least * (parts - left_out) / (needed * parts)
                empty = needed * math.comb(parts, left_out) * math.exp(-held)
                spare = math.ceil(3 + empty + 5 * math.sqrt(empty)) if needed > 12 else 0
                groups = needed + spare
                held = least * (parts - left_out) / (groups * parts)
                ways.append((held < (enough if spare else 9), groups * math.comb(parts, left_out), -held, Scheme(groups, parts, left_out, spare)))
        return min(ways)[3]


def signatures(shingles: np.ndarray, common: np.ndarray, bands: Bands) -> np.ndarray:
    """All signatures of a set, for its own band and the next.

    ``common`` (sorted) are shingles that very many sets have. Any choice of
    them keeps the join exact; a good one saves comparing documents that share
    a passage only.
    """
    mixed, high, out = _mix(shingles), shingles >> np.uint64(32), []
    rare = np.ones(len(shingles) + 1, dtype=np.int64)
    if len(common):
        rare[1:] = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    rare[0] = 0
    rare = np.cumsum(rare)
    own = bands.of(len(shingles))
    for band in (own, own + 1):
        scheme = bands.scheme(band)
        cells = scheme.groups * scheme.parts
        # Sorted shingles lie in ascending parts, so each part is a slice.
        cuts = np.searchsorted(high * np.uint64(cells) >> np.uint64(32), np.arange(cells + 1))
        sums = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))[cuts]
        held = (sums[1:] - sums[:-1]).reshape(scheme.groups, scheme.parts)
        sizes = np.diff(rare[cuts]).reshape(held.shape)
        keep = list(combinations(range(scheme.parts), scheme.parts - scheme.left_out))
        chosen = np.stack([held[:, list(c)].sum(axis=1, dtype=np.uint64) for c in keep], axis=1)
        plain = np.stack([sizes[:, list(c)].sum(axis=1) for c in keep], axis=1) == 0
        place = np.arange(chosen.size, dtype=np.uint64).reshape(chosen.shape) + np.uint64(band << 32)
        found = _mix(chosen + _mix(place))
        out.append(found[~plain] if plain.any(axis=1).sum() <= scheme.spare else found.ravel())
    return np.concatenate(out).view(np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall to each of ``OUTLINE`` parts of the domain, in as few bytes as they need."""
    counts = np.bincount((shingles % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def outline_counts(outlines: list[bytes]) -> np.ndarray:
    """The counts of outlines, one row each."""
    if all(len(o) == OUTLINE for o in outlines):
        return np.frombuffer(b"".join(outlines), dtype=np.uint8).reshape(-1, OUTLINE)
    return np.stack([np.frombuffer(o, dtype=f"u{len(o) // OUTLINE}").astype(np.uint64) for o in outlines])


def links_by_outline(counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose outlines allow a similarity of ``percent``, at most one less than sets.

    Two sets have at most the smaller count of each part in common.
    """
    sizes, groups, links = counts.sum(axis=1, dtype=np.int64), np.arange(len(counts)), []
    for i in range(len(counts) - 1):
        apart = np.nonzero(groups[i + 1 :] != groups[i])[0] + i + 1
        if not len(apart):
            continue
        common = np.minimum(counts[apart], counts[i]).sum(axis=1, dtype=np.int64)
        for j in apart[100 * common >= percent * (sizes[apart] + sizes[i] - common)].tolist():
            if groups[j] != groups[i]:
                links.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return links


def shingle_counts(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, ``set``, the number of its shingle set, and ``outline`` (both null for an empty one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch):
                sets = shingle_sets(texts, width)
                columns = [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([outline(s) if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set", "outline"])

    schema = "doc_id long, n_shingles long, set long, outline binary"
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def common_shingles(documents: DataFrame, width: int, sampled: int = 20_000, least: int = 4) -> np.ndarray:
    """Sorted shingles that at least ``least`` of about ``sampled`` documents have."""
    share = sampled / max(documents.count(), 1)
    drawn = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(share * 1_000_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_groups(batch):
                sets = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["shingle"])

    counts = drawn.select("text").mapInArrow(read, "shingle long").groupBy("shingle").count()
    found = counts.where(F.col("count") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def buckets_by_signature(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``bucket`` and ``set`` of all sets that share a signature with another one.

    Similar sets share many signatures. Buckets of the same sets have the same
    number and are given once. Equal sets are sent on once per task, so copies
    don't fill a bucket. Rows arrive sorted, and two numbers for each set of
    one bucket are all that is held.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, sent = Bands(percent), set()
        for batch in batches:
            for _, texts in text_groups(batch):
                numbers, found = [], []
                for shingles in shingle_sets(texts, width):
                    if len(shingles) and (number := set_number(shingles)) not in sent:
                        sent.add(number)
                        numbers.append(number)
                        found.append(signatures(shingles, common.value, bands))
                if found:
                    sets = np.repeat(np.array(numbers, dtype=np.int64), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(sets)], names=["signature", "set"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def shared(keys: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
            starts = np.nonzero(np.append(True, keys[1:] != keys[:-1]))[0]
            sizes = np.diff(np.append(starts, len(keys)))
            numbers = np.add.reduceat(_mix(sets.view(np.uint64)), starts).view(np.int64)
            many = np.nonzero(sizes > 1)[0]
            once = many[np.unique(numbers[many], return_index=True)[1]]
            new = once[[n not in seen for n in numbers[once].tolist()]] if len(once) else once
            seen.update(numbers[new].tolist())
            own = np.isin(np.repeat(np.arange(len(starts)), sizes), new)
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(numbers, sizes)[own]), pa.array(sets[own])], names=["bucket", "set"])

        keys, sets = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys, sets = np.append(keys, batch.column(0).to_numpy()), np.append(sets, batch.column(1).to_numpy())
            first = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[: len(keys)]
            keys, sets = keys[first], sets[first]
            # The last bucket waits here, since it may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield shared(keys[:whole], sets[:whole])
                keys, sets = keys[whole:], sets[whole:]
        if len(keys):
            yield shared(keys, sets)

    signed = documents.select("text").mapInArrow(sign, "signature long, set long")
    ordered = signed.repartition("signature").sortWithinPartitions("signature", "set")
    return ordered.mapInArrow(members, "bucket long, set long").distinct()


def links_in_buckets(buckets: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that connect all sets of a bucket whose outlines allow their similarity.

    ``outlines`` has set and outline. Members of a bucket larger than a block
    are dealt so that each block meets every other; most buckets are far smaller.
    """
    large = buckets.groupBy("bucket").count().where(F.col("count") > OUTLINE_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / OUTLINE_BLOCK), F.lit(1)).cast("int")
    dealt = (
        buckets.join(large, "bucket", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )
    ordered = dealt.join(outlines, "set").select("part", "set", "outline").repartition("part").sortWithinPartitions("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> pa.RecordBatch:
            parts, sets = rows.column("part").to_numpy(), rows.column("set").to_numpy()
            cuts = [0, *(np.nonzero(parts[1:] != parts[:-1])[0] + 1).tolist(), len(parts)]
            drawn, a, b = rows.column("outline").to_pylist(), [], []
            for start, end in zip(cuts, cuts[1:]):
                for i, j in links_by_outline(outline_counts(drawn[start:end]), percent):
                    a.append(sets[start + i])
                    b.append(sets[start + j])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            parts = batch.column(0).to_numpy()
            last = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
            if waiting and len(parts) and parts[0] != waiting[-1].column(0)[-1].as_py():
                yield linked(pa.Table.from_batches(waiting))
                waiting = []
            if last:
                yield linked(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            if len(parts):
                waiting.append(batch.slice(last))
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return ordered.mapInArrow(compare, "a long, b long").distinct()


def spanning_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (place in ``left``, place in ``right``) that connect all similar sets of the two lists.

    Intersections of all sets at once are products of 0/1 matrices, whose
    columns are the shingles that more than one set has.
    """
    sizes = np.array([len(s) for s in left + right])
    shingles, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(column, minlength=len(shingles)) > 1
    column = (np.cumsum(often) - 1)[column[often[column]]], row[often[column]]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    by_column = np.argsort(column[0], kind="stable")
    columns, rows = column[0][by_column], column[1][by_column]
    for start in range(0, int(often.sum()), 2048):
        a, b = np.searchsorted(columns, [start, start + 2048])
        held = np.zeros((len(sizes), 2048), dtype=np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        common += held[: len(left)] @ held[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    linked = 100 * common.astype(np.float64) >= percent * union
    none = len(left)
    of_left, of_right = np.arange(none), np.full(len(right), none)
    while True:
        of_right = np.where(linked, of_left[:, None], none).min(axis=0)
        nearer = np.minimum(of_left, np.where(linked, of_right[None, :], none).min(axis=1))
        if (nearer == of_left).all():
            break
        of_left = nearer
    # A set's label is the first left set of its component. Left sets reach theirs by way of any right one.
    links = [(int(x), j) for j, x in enumerate(of_right) if x < none]
    moved = np.nonzero(of_left != np.arange(none))[0]
    return links + [(int(i), int(linked[i].argmax())) for i in moved]


def texts_of(documents: DataFrame, clustered: DataFrame, block: int) -> DataFrame:
    """set, cluster, its number of blocks and text, for ``clustered`` with set, cluster and doc_id."""
    blocks = clustered.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = clustered.join(blocks, "cluster").select("doc_id", "set", "cluster", "blocks")
    if clustered.count() <= MOST_BROADCAST:
        members = F.broadcast(members)
    return documents.select("doc_id", "text").join(members, "doc_id").select("set", "cluster", "blocks", "text")


def own_sets(texts: list[str], numbers: list[int], width: int) -> list[np.ndarray | None]:
    """The texts' shingle sets; none where a repeated doc_id brought a text that is not the set's own."""
    found, start, size = [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= 1_000_000 or end == len(texts):
            found += shingle_sets(texts[start:end], width)
            start, size = end, 0
    return [s if set_number(s) == n else None for s, n in zip(found, numbers)]


def links_within(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` within clusters, enough to connect what is similar.

    ``members`` is what ``texts_of`` returns.
    """
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    # Each block meets every other once: as (x, y) with x <= y, sent by both.
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        numbers = group["set"].to_numpy()
        sets = own_sets(group["text"].tolist(), numbers.tolist(), width)
        there = np.array([s is not None for s in sets])
        left, right = (np.nonzero(there & (group["own"] == group[c]).to_numpy())[0] for c in "xy")
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        links = spanning_links([sets[i] for i in left], [sets[i] for i in right], percent)
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        found = pd.DataFrame({"a": numbers[left[ends[:, 0]]], "b": numbers[right[ends[:, 1]]]})
        return found[found["a"] != found["b"]]

    return dealt.select("cluster", "x", "y", "own", "set", "text").groupBy("cluster", "x", "y").applyInPandas(compare, "a long, b long")


def near_copy_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A document without words links with nothing. Equal texts have equal sets
    and are always linked. Rows without a doc_id can't be named: they form no
    group and their component is null.
    """
    counts = stored(shingle_counts(documents, width), "near-counts")
    named_sets = counts.where("set IS NOT NULL AND doc_id IS NOT NULL")
    first = named_sets.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    buckets = stored(buckets_by_signature(documents, width, percent), "near-buckets")
    outlines = named_sets.groupBy("set").agg(F.any_value("outline").alias("outline"))
    alike = stored(links_in_buckets(buckets, outlines, percent), "near-outlines")

    clusters = connected_components(alike).select(F.col("node").alias("set"), F.col("component").alias("cluster"))
    texts = texts_of(documents, stored(first.join(clusters, "set"), "near-clusters"), TEXT_BLOCK)
    links = stored(links_within(texts, width, percent), "near-links")
    components = connected_components(links).withColumnRenamed("node", "set")

    group = F.coalesce("component", "set").alias("group")
    grouped = first.join(components, "set", "left").select("set", "doc_id", group)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(smallest, "group").select("set", "component_id"), "near-groups")
    return counts.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def without_repeats(documents: DataFrame, row: Column) -> DataFrame:
    """Documents with rows that are equal in all columns, and so in their number ``row``, taken once."""
    name = unused_name(documents, "_row")
    often = stored(documents.groupBy(row.alias(name)).count().where("count > 1").select(name), "near-repeats")
    if often.isEmpty():
        return documents
    numbered = documents.withColumn(name, row)
    once = numbered.join(often, name, "left_anti")
    return stored(once.unionByName(numbered.join(often, name, "left_semi").distinct()).drop(name), "near-distinct")


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The document of smallest doc_id of each group, with all its columns.

    Groups are of rows, not of ids: a doc_id may repeat or be missing. A row
    with a doc_id is preferred to one without, and the row's number decides
    between rows of one doc_id. Rows equal in all columns count as one.
    """
    row = F.xxhash64(*documents.columns, *[F.isnull(c) for c in documents.columns])
    documents = without_repeats(documents, row)
    groups = near_copy_groups(documents.select(row.alias("doc_id"), "text"), width, percent)
    ids = documents.select(row.alias("_row"), "doc_id")
    members = stored(groups.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row"), "near-members")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    extra = stored(members.join(kept, "_row", "left_anti").select("_row"), "near-extra")
    name = unused_name(documents, "_row")
    gone = extra.withColumnRenamed("_row", name)
    if extra.count() <= MOST_BROADCAST:
        gone = F.broadcast(gone)
    return documents.withColumn(name, row).join(gone, name, "left_anti").drop(name)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 85 % of their runs of four words in common."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
