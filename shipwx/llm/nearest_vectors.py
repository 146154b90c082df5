"""Exact top-k search by inner product: a Voronoi k-nearest-neighbour join.

Vectors are grouped by their nearest pivot. Each group is summed up by its
pivot and radius, and these bound every score between a query and the group.
A query is first solved within its own group, which gives a score it must
beat; it is then sent only to the groups whose bound reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwx.llm.common import read_table, stored

#: Vectors, and queries, that one task compares at most at a time, about.
BLOCK = 8192
PIVOTS = 64


def whole_vectors(table: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """vec_id and ``vector`` in whole steps of 1 / ``scale``, as an array of long.

    Rows without an id or vector, or with a component that is null, NaN or
    infinite, are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), steps.alias("vector")
    )


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width), dtype=np.int64)
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; sums beyond 64 bits stop at the limits."""
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    if largest * max(queries.shape[1], 1) < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of(query_ids: np.ndarray, asked: np.ndarray, scores: np.ndarray, vec_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` highest scores, ties to the smaller vec_id, without the query itself.

    ``asked`` tells queries of one id apart.
    """
    found = []
    for query, number, row in zip(query_ids, asked, scores):
        if len(row) > k + 1:
            at = np.flatnonzero(row >= np.partition(row, len(row) - k - 1)[len(row) - k - 1])
        else:
            at = np.arange(len(row))
        at = at[vec_ids[at] != query]
        at = at[np.lexsort((vec_ids[at], -row[at].astype(float), -row[at]))[:k]]
        found.append(pd.DataFrame({"query_id": query, "asked": number, "vec_id": vec_ids[at], "score": row[at]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "asked": [], "vec_id": [], "score": []}, dtype="int64")


def _solve(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best matches of each query within each cell it is sent to.

    A cell with many vectors or queries is divided into blocks, and every block
    of queries meets every block of vectors, so no task holds a whole cell.
    """
    spark = queries.sparkSession
    sizes = {r["cell"]: r["count"] for r in vectors.groupBy("cell").count().collect()}
    asked = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
    cells = [(c, -(-sizes[c] // BLOCK), -(-n // BLOCK)) for c, n in asked.items() if c in sizes]
    # One row per pivot: a fixed bound.
    blocks = F.broadcast(spark.createDataFrame(cells, "cell int, of_vectors int, of_queries int"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(rows.columns[0]), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        # Renaming tells the two sides apart where both come from one table.
        return rows.join(blocks, "cell").select(*[F.col(c).alias(c) for c in rows.columns], block, every)

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return best_of(np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), k)
        rows = [np.frombuffer(b"".join(x["packed"]), dtype="<i8").reshape(len(x), -1) for x in (asked, held)]
        return best_of(asked["query_id"].to_numpy(), asked["asked"].to_numpy(), products(*rows), held["vec_id"].to_numpy(), k)

    key = ["cell", "of_vectors", "of_queries"]
    left = dealt(queries.select("query_id", "asked", "cell", "packed"), "of_queries", "of_vectors").groupBy(*key)
    right = dealt(vectors.select("vec_id", "cell", "packed"), "of_vectors", "of_queries").groupBy(*key)
    return left.cogroup(right).applyInPandas(compare, "query_id long, asked long, vec_id long, score long")


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best matches of every query.

    ``vectors`` has vec_id and ``vector`` (array of long), shorter vectors
    counting as ending in zeros. ``is_query`` is a condition on vec_id. Rows of
    the query's own id are no match. With fewer than ``k`` others, all are
    returned; without vectors the result is empty. Repeated rows of a query ask
    once; different vectors under one id are queries of their own. Every row
    can be a match, repeated or not.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    # A fixed number of rows spread over all vectors by hash; they decide speed, never results.
    chosen = vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot"))).limit(PIVOTS).collect()
    pivots = np.zeros((len(chosen), width))
    for i, r in enumerate(chosen):
        pivots[i, : len(r["vector"])] = r["vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            cells, gaps = np.zeros(len(rows), np.int32), np.zeros(len(rows))
            for a in range(0, len(rows), 4096):
                part = rows[a : a + 4096].astype(float)
                cells[a : a + 4096] = ((pivots**2).sum(1) - 2 * part @ pivots.T).argmin(1)
                gaps[a : a + 4096] = np.linalg.norm(part - pivots[cells[a : a + 4096]], axis=1)
            packed = pa.array([r.tobytes() for r in rows.astype("<i8")], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cells), pa.array(gaps), packed], names=["vec_id", "cell", "gap", "packed"]
            )

    placed = stored(vectors.mapInArrow(place, "vec_id long, cell int, gap double, packed binary"), "vectors-by-pivot")
    radius = np.full(len(chosen), -np.inf)
    for r in placed.groupBy("cell").agg(F.max("gap").alias("gap")).collect():
        radius[r["cell"]] = r["gap"]
    # Equal vectors could differ in their cell by rounding: the first one is taken.
    distinct = placed.where(is_query).groupBy("vec_id", "packed").agg(F.min("cell").alias("cell"))
    queries = stored(
        distinct.select(F.col("vec_id").alias("query_id"), F.xxhash64("packed").alias("asked"), "cell", "packed"), "queries"
    )
    near = stored(_best(_solve(queries, placed, k), k), "matches-near")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("packed")
            rows = np.frombuffer(b"".join(packed.to_pylist()), dtype="<i8").reshape(len(packed), -1).astype(float)
            length = np.linalg.norm(rows, axis=1)[:, None]
            # For s within the radius of pivot p: q.s = q.p + q.(s - p) <= q.p + |q| radius. The slack covers rounding.
            with np.errstate(invalid="ignore"):
                bound = rows @ pivots.T + length * radius
            bound += 1 + 1e-9 * (length * (np.linalg.norm(pivots, axis=1) + np.maximum(radius, 0)))
            wanted = ~(bound < batch.column("least").to_numpy()[:, None]) & np.isfinite(radius)
            wanted[np.arange(len(rows)), batch.column("cell").to_numpy()] = False
            query, cell = np.nonzero(wanted)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c).take(pa.array(query)) for c in ("query_id", "asked")],
                    pa.array(cell.astype(np.int32)), packed.take(pa.array(query)),
                ],
                names=["query_id", "asked", "cell", "packed"],
            )

    least = near.groupBy("query_id", "asked").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
    goals = queries.join(least, ["query_id", "asked"], "left")
    goals = goals.withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    further = stored(goals.mapInArrow(reach, "query_id long, asked long, cell int, packed binary"), "queries-sent")
    found = near.select("query_id", "asked", "vec_id", "score").unionByName(_solve(further, placed, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding"), "vec_id % 50 = 0")
