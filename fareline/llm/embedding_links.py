"""Near-duplicate embeddings by a subspace pigeonhole join.

For unit vectors, a cosine of at least ``t`` means a squared distance of at
most ``2 - 2t``.  The vectors are rotated at random and split into blocks.  If
the distances of a pair kept above their proportional share in every block,
the total would exceed the budget, so every similar pair is within its share in
at least one block.  Tasks compare the vectors tile by tile: each block is joined
under its share of the budget, and the union of the candidates is verified in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.graph import connected_components
from fareline.llm.workspace import Workspace

# Vectors of a tile.
TILE = 8192
# Vectors of a tile that are compared with another tile at the same time.
ROWS_AT_ONCE = 256
# Room for rounding in the block distances, which are single precision; verification is not.
SLACK = 1e-5


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def block_edges(dimensions: int, blocks: int) -> np.ndarray:
    return np.linspace(0, dimensions, min(blocks, dimensions) + 1).astype(int)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, packed as 64-bit numbers."""
    for batch in batches:
        ids, packed = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
            values = vector.values
            if values is not None and len(values) and not values.null_count:
                numbers = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(numbers).all() and numbers.any():
                    ids.append(vec_id)
                    packed.append((numbers + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _unit(packed: pa.Array) -> np.ndarray:
    vectors = np.array([np.frombuffer(v.as_buffer(), np.float64) for v in packed])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _augmented(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two tables whose matrix product holds the squared distances between the rows of ``part``."""
    squares, ones = (part**2).sum(axis=1, keepdims=True), np.ones((len(part), 1))
    return np.hstack([-2 * part, squares, ones]).astype(np.float32), np.hstack([part, ones, squares]).astype(np.float32)


def _join_tiles(cosine: float, blocks: int):
    """Links between two tiles of vectors, or within one."""

    def links(rows: pa.Table) -> pa.Table:
        unit = _unit(rows["vector"].combine_chunks())
        nodes, copies, sides = (rows[c].to_numpy() for c in ("node", "copies", "side"))
        turned, edges = unit @ rotation(unit.shape[1]), block_edges(unit.shape[1], blocks)
        budgets = (2 - 2 * cosine) * np.diff(edges) / unit.shape[1] + SLACK
        tables = [_augmented(turned[:, start:end]) for start, end in itertools.pairwise(edges)]
        ones, others = np.flatnonzero(sides != 2), np.flatnonzero(sides != 1)
        within = not sides.any()
        tables = [(own[ones], other[others]) for own, other in tables]
        linked, roots = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for at in range(0, len(ones), ROWS_AT_ONCE):
            # A tile is compared with itself above the diagonal only.
            after = at if within else 0
            near = np.zeros((min(ROWS_AT_ONCE, len(ones) - at), len(others) - after), bool)
            for (own, other), budget in zip(tables, budgets, strict=True):
                near |= own[at : at + ROWS_AT_ONCE] @ other[after:].T <= budget
            left, right = np.nonzero(near)
            left, right = ones[left + at], others[right + after]
            if within:
                left, right = left[left < right], right[left < right]
            for few in range(0, len(left), 100_000):
                a, b = left[few : few + 100_000], right[few : few + 100_000]
                similar = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
                a, b = a[similar], b[similar]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                while len(a):
                    low = np.minimum(roots[a], roots[b])
                    np.minimum.at(roots, roots[a], low)
                    np.minimum.at(roots, roots[b], low)
                    np.minimum.at(roots, a, low)
                    np.minimum.at(roots, b, low)
                    roots = roots[roots]
                    open_pairs = roots[a] != roots[b]
                    a, b = a[open_pairs], b[open_pairs]
        while (roots[roots] != roots).any():
            roots = roots[roots]
        found = np.flatnonzero(linked)
        return pa.table({"node": nodes[found], "root": nodes[roots[found]], "linked": linked[found]})

    return links


def similar_embeddings(vectors: DataFrame, cosine: float = 0.95, blocks: int = 4) -> DataFrame:
    """One row ``(vec_id, n_links, component_id)`` per vector.

    ``n_links`` counts the other vectors whose cosine with this one is at
    least ``cosine``; the component is the smallest id reachable over links.
    Vectors that are null, empty or zero, or that hold a null, infinite or NaN
    component, are linked with nothing, as are vectors of different lengths.

    Equal vectors are compared once.  The comparisons grow with the square of the
    number of different vectors: the shares leave no room to tell evenly spread ones apart sooner.
    """
    work = Workspace(vectors.sparkSession, "similar-embeddings")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    usable = work.table(rows.mapInArrow(_usable, "vec_id bigint, vector binary"), "usable")
    nodes = work.table(
        usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes"
    )
    sizes = nodes.withColumn("size", F.octet_length("vector"))
    tiles = F.broadcast(sizes.groupBy("size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    side = F.when(F.col("tile") == F.col("other"), 0).when(F.col("tile") < F.col("other"), 1).otherwise(2)
    links = (
        sizes.join(tiles, "size")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), side.alias("side"), "node", "copies", "vector")
        .groupBy("size", "low", "high")
        .applyInArrow(_join_tiles(cosine, blocks), "node bigint, root bigint, linked bigint")
    )
    links = work.table(links, "links")
    found = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), work, "components")
    counted = (
        nodes.join(links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left")
        .join(found.withColumnRenamed("id", "node"), "node", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    known = usable.join(counted, "vector").select(F.col("vec_id").alias("known_id"), "n_links", "component")
    return rows.select("vec_id").join(known, F.col("vec_id") == F.col("known_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
