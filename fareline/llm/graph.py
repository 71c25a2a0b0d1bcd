"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.workspace import Workspace


# Edges that one task finishes by itself; they take 16 bytes each.
ONE_TASK = 1_000_000


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of a small graph: larger roots join smaller ones until no edge has two."""
    edges = [np.zeros((2, 0), np.int64)] + [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    ids, ends = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    roots = np.arange(len(ids))
    while len(a):
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], ["id", "component"])


def connected_components(edges: DataFrame, work: Workspace, name: str, one_task: int = ONE_TASK) -> DataFrame:
    """One row ``(id, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest id.  Alternating star contraction: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows, until every component is a star.  The number of rounds grows with
    the logarithm of the longest path.  Once no more than ``one_task`` edges are
    left, a single task finishes them.  Nothing but a checksum of the edges
    reaches the driver; the joins are merge joins, because the driver would have to build
    the table for a broadcast in every round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = work.table(edges, f"{name}-0"), None, 0
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("check")).first()
        if not state["n"] or state == before:
            break
        if state["n"] <= one_task:
            return edges.select("a", "b").repartition(1).mapInArrow(_finish, "id bigint, component bigint")
        before, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest.hint("merge"), "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = work.table(small.select("e.a", "e.b").where("a <> b").distinct(), f"{name}-{step}")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
