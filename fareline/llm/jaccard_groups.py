"""Similarity join of documents on n-gram sets with a token-group matrix.

Documents are first partitioned into groups of similar ones: minimum hashes
bring candidates together, and each document is compared with the candidate
that most others resemble.  Each group's union of tokens is then stored as one
row of a matrix.  A document can reach the threshold with a member of a group
only if the group's union covers enough of its own tokens, so only groups that
pass this bound are opened and their members compared one by one.

Every comparison is of exact intersection and union sizes.  The minimum hashes
miss a pair at the threshold with a probability below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.graph import connected_components
from fareline.llm.text_arrays import distinct_sorted, hashed_words, mix, shingle_hashes
from fareline.llm.workspace import Workspace

MISS = 1e-10
ROWS_PER_BAND = 5
# Members of one region that a task compares with one another.
BLOCK = 1000

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"


def band_count(percent: int) -> int:
    """Bands of minimum hashes needed to miss a pair at the threshold less often than ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def minimum_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Minima of ``n`` random orders over the tokens."""
    draws = np.random.default_rng(5).integers(0, 1 << 32, (2, n), dtype=np.uint32)
    factors, shifts = draws[0] | np.uint32(1), draws[1]
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 256):
        least = np.minimum(least, ((short[at : at + 256, None] ^ shifts) * factors).min(axis=0))
    return least


def band_keys(tokens: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; similar token sets share some of them."""
    least = minimum_hashes(tokens, bands * ROWS_PER_BAND).astype(np.uint64).reshape(bands, ROWS_PER_BAND)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _token_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, words, offsets in hashed_words(column):
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield distinct_sorted(shingle_hashes(words[start:end], width))


def _sketches(width: int, bands: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys = [], [], []
            for tokens in _token_sets(batch.column("text"), width):
                sizes.append(len(tokens))
                contents.append(np.array([tokens.sum(), mix(tokens).sum()], dtype=np.uint64).tobytes() if len(tokens) else None)
                keys.append(band_keys(tokens, bands) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "bands"],
            )

    return scan


def _sets(width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [tokens.tobytes() for tokens in _token_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["id", "tokens"])

    return scan


def _similar(percent: int):
    """Whether two token sets reach the threshold."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(left, right, strict=True):
            a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return similar


def link_groups(ids: np.ndarray, groups: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of one block, found through its token-group matrix.

    ``sides`` tells members of two different blocks apart (1 and 2), between
    which alone links are wanted; in a single block all are 0.  One link per
    pair of groups is enough, so groups that are already joined are skipped.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(groups, kind="stable")
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    n_tokens = int(tokens.max()) + 1
    parts = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    joined = np.arange(len(parts))
    group_of = np.empty(len(ids), dtype=np.int64)
    for g, members in enumerate(parts):
        group_of[members] = g
    links = []

    def token_rows(member: int) -> np.ndarray:
        return tokens[starts[member] : starts[member] + sizes[member]]

    for g, members in enumerate(parts):
        union = np.zeros(n_tokens, dtype=np.int32)
        for member in members:
            union[token_rows(member)] = 1
        covered = np.add.reduceat(union[tokens], starts)
        able = 100 * covered >= percent * sizes
        for member in members:
            asking = np.flatnonzero(able & (joined[group_of] != joined[g]) & (group_of != g) & ((sides == 0) | (sides != sides[member])))
            asking = asking[(100 * sizes[asking] >= percent * sizes[member]) & (100 * sizes[member] >= percent * sizes[asking])]
            if not len(asking):
                continue
            own = np.zeros(n_tokens, dtype=bool)
            own[token_rows(member)] = True
            for other in asking:
                if joined[group_of[other]] == joined[g]:
                    continue
                shared = int(own[token_rows(other)].sum())
                if 100 * shared >= percent * (sizes[member] + sizes[other] - shared):
                    links.append((int(ids[member]), int(ids[other])))
                    joined[joined == joined[group_of[other]]] = joined[g]
    return links


def _open_groups(percent: int):
    def scan(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["tokens"].combine_chunks()]
        ids, groups, sides = (rows[c].to_numpy() for c in ("id", "component", "side"))
        links = link_groups(ids, groups, sides, sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return scan


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per document.

    Two documents are linked when the sets of their ``width``-word shingles
    share at least ``percent`` percent of their union; the component is the
    smallest id reachable over links.  A text of fewer words counts as one
    shingle.  Null, empty and blank texts have no shingle and are linked with
    nothing.  Repeated ids are not expected; each row is then kept.
    """
    work = Workspace(docs.sparkSession, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.table(texts.mapInArrow(_sketches(width, band_count(percent)), SKETCH_SCHEMA), "sketches")

    # Documents with the same set are one node, named by their smallest id.
    same = sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = work.table(same, "nodes")
    keys = nodes.select("node", F.explode("bands").alias("band"))
    met = keys.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    hits = work.table(keys.join(met, "band"), "hits")

    # Each band is led by the node that resembles most others.
    fame = hits.groupBy("node").agg(F.sum("met").alias("fame"))
    leaders = hits.join(fame, "node").groupBy("band").agg(F.max(F.struct("fame", "node")).alias("best"))
    led = work.table(hits.join(leaders, "band").select("band", "node", "best"), "led")

    wanted = led.select(F.col("node").alias("doc_id")).distinct()
    sets = work.table(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "id bigint, tokens binary"), "sets")
    followers = led.groupBy("node").agg(F.max("best").alias("best")).select("node", F.col("best.node").alias("leader")).where("node <> leader")
    stars = (
        followers.join(sets.select(F.col("id").alias("node"), F.col("tokens").alias("own")), "node")
        .join(sets.select(F.col("id").alias("leader"), "tokens"), "leader")
        .where(_similar(percent)("own", "tokens"))
        .select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    stars = work.table(stars, "stars")
    groups = work.table(connected_components(stars, work, "groups"), "groups")

    # Bands whose members are not yet all in one group are searched through the matrix.
    placed = led.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "band", "node", F.col("best.node").alias("region"), F.coalesce("component", "node").alias("component")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = placed.join(split.select("band"), "band", "left_semi").select("region", "node", "component").distinct()
    blocks = _paired_blocks(work.table(members, "members"))
    links = (
        blocks.join(sets.withColumnRenamed("id", "node"), "node")
        .select("region", "first", "second", F.col("node").alias("id"), "component", "side", "tokens")
        .groupBy("region", "first", "second")
        .applyInArrow(_open_groups(percent), "a bigint, b bigint")
    )
    found = connected_components(stars.unionByName(work.table(links, "links")), work, "components")

    component = F.coalesce("component", "node", "doc_id").alias("component_id")
    return (
        sketches.select("doc_id", "n_shingles", "content")
        .join(nodes.select("content", "node"), "content", "left")
        .join(found.withColumnRenamed("id", "node"), "node", "left")
        .select("doc_id", "n_shingles", component)
    )


def _paired_blocks(members: DataFrame) -> DataFrame:
    """Cut regions into blocks of about ``BLOCK`` members and repeat each member for every pair of blocks.

    A pair of different blocks marks its members with side 1 or 2; a block
    paired with itself has side 0.
    """
    counts = members.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return (
        members.join(counts, "region")
        .withColumn("block", block)
        .withColumn("other", other)
        .select("region", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node", "component", side.alias("side"))
    )
