"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwx.store import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. The edges
    end as stars around the smallest nodes. Both steps are aggregations and
    joins over the edges, never more than at the start, and few rounds are
    needed even for long chains. Each round is checkpointed. Nodes of any
    orderable type work; edges with a null end and loops are left out, so a
    node that has no other edge is not in the result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    smaller, larger = F.least("a", "b").alias("to"), F.greatest("a", "b").alias("node")
    links = edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select(larger, smaller).distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = (
            both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        ).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node").alias("node"), F.col("least").alias("to")),
                    F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
                )
            ).alias("link")
        )
        links = small.select("link.*").where("node != to").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return links.select("node", F.col("to").alias("component")).unionByName(roots)
        seen = state
