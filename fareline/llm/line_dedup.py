"""Removal of lines that many documents share.

Line hashes are range-partitioned by ``(line, document)`` and sorted within
each partition by document and position, so that one streaming pass sees each
line's first occurrence (in the document with the largest id) before its
repeats.  Because the document is part of the range key, a line found in a
third of all documents is spread over many tasks.  The pass returns the
positions of repeats, never text; they are stored as one compressed bitmap of
kept lines per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.text_arrays import IS_SPACE, row_chunks, span_hashes, utf8
from fareline.llm.workspace import Workspace

NEWLINE = 0x0A

OCCURRENCE_SCHEMA = "line bigint, doc_id bigint, position int"
REPEAT_SCHEMA = "line bigint, doc_id bigint, position int, first_in_doc boolean, settled boolean"


def _line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, position, start and end of every line, without white space at its ends."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    order = np.argsort(starts, kind="stable")
    rows = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, side="right") - 1])[order]
    starts = starts[order]
    stops = np.minimum(np.concatenate([breaks, [len(data)]])[np.searchsorted(breaks, starts)], bounds[rows + 1])
    first_line = np.searchsorted(rows, np.arange(len(bounds) - 1))
    positions = np.arange(len(rows)) - first_line[rows]
    ink = np.flatnonzero(~IS_SPACE[data])
    if len(ink) == 0:
        return rows, positions, starts, starts
    left = ink[np.minimum(np.searchsorted(ink, starts), len(ink) - 1)]
    right = ink[np.maximum(np.searchsorted(ink, stops) - 1, 0)] + 1
    blank = (left >= stops) | (right <= starts)
    return rows, positions, np.where(blank, starts, left), np.where(blank, starts, right)


def _occurrences(min_chars: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, bounds = utf8(batch.column("text"))
            for row, end in row_chunks(bounds):
                piece = data[bounds[row] : bounds[end]]
                rows, positions, starts, stops = _line_spans(piece, bounds[row : end + 1] - bounds[row])
                chars = np.concatenate([[0], np.cumsum((piece & 0xC0) != 0x80)])
                long = chars[stops] - chars[starts] >= min_chars
                if long.any():
                    hashes = span_hashes(piece, starts[long], stops[long])
                    yield pa.RecordBatch.from_arrays(
                        [hashes.view(np.int64), ids[row + rows[long]], positions[long].astype(np.int32)],
                        ["line", "doc_id", "position"],
                    )

    return scan


def _find_repeats(min_docs: int, longest_run: int = 1_000_000):
    """Stream occurrences sorted by line, document (largest first) and position; return the repeats.

    A line whose rows lie whole inside the partition is settled here.  The
    partition's first and last line may go on in a neighbour, and a very common
    line would not fit in memory: all rows of such lines are returned unsettled.
    """

    def tell(rows: pd.DataFrame, settled: bool) -> pd.DataFrame:
        return rows[["line", "doc_id", "position", "first_in_doc"]].assign(settled=settled)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        by_line = rows.groupby("line", sort=False)
        shared = by_line["first_in_doc"].transform("sum") >= min_docs
        return tell(rows[shared & (rows["doc_id"] != by_line["doc_id"].transform("first"))], True)

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, unsettled_line, before = None, None, None
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[["line", "doc_id"]]
            batch["first_in_doc"] = (keys != keys.shift()).any(axis=1)
            if before is None:
                unsettled_line = keys["line"].iloc[0]
            else:
                batch.loc[0, "first_in_doc"] = before != tuple(keys.iloc[0])
            before = tuple(keys.iloc[-1])
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = None
            going_on = rows["line"] == unsettled_line
            if going_on.any():
                yield tell(rows[going_on], False)
                rows = rows[~going_on]
            if len(rows):
                ends = rows["line"] == rows["line"].iloc[-1]
                yield settle(rows[~ends])
                held = rows[ends]
                if len(held) > longest_run:
                    unsettled_line = held["line"].iloc[0]
                    yield tell(held, False)
                    held = None
        if held is not None:
            yield tell(held, False)

    return stream


@F.pandas_udf(T.BinaryType())
def _pack_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits, 1 for a kept line, in whole bytes up to the document's last dropped line."""

    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones(int(positions.max()) // 8 * 8 + 8, dtype=bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


def _unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))[:n_lines].astype(bool)
    return np.pad(keep, (0, n_lines - len(keep)), constant_values=True)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row ``(doc_id, keep, n_dropped)`` for every document that loses lines.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the document with the largest id, with
    all its occurrences there.  Null and empty texts have no such line.  A row
    repeated with the same id counts as one document, and one without an id is neither
    counted nor marked.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "line-dedup")
    named = docs.where("doc_id is not null")
    texts = named.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    occurrences = work.table(texts.mapInArrow(_occurrences(min_chars), OCCURRENCE_SCHEMA), "occurrences")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = work.table(
        occurrences.repartitionByRange(partitions, "line", F.desc("doc_id"))
        .sortWithinPartitions("line", F.desc("doc_id"), "position")
        .mapInPandas(_find_repeats(min_docs), REPEAT_SCHEMA),
        "repeats",
    )
    open_rows = found.where(~F.col("settled"))
    shared = (
        open_rows.groupBy("line")
        .agg(F.count_if("first_in_doc").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    repeats = found.where("settled").select("doc_id", "position").unionByName(
        open_rows.join(shared, "line").where("doc_id <> keeper").select("doc_id", "position")
    )
    return repeats.groupBy("doc_id").agg(F.collect_set("position").alias("dropped")).select(
        "doc_id", _pack_bitmap("dropped").alias("keep"), F.size("dropped").cast("bigint").alias("n_dropped")
    )


@F.pandas_udf(T.StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return None
        lines = text.split("\n")
        return "\n".join(line for line, kept in zip(lines, _unpack_bitmap(keep, len(lines)), strict=True) if kept)

    return pd.Series([cut(t, k) for t, k in zip(text, keep, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the kept lines as ``text``, and the number of lines dropped as ``n_dropped``.

    Documents without a bitmap keep their text as it is, also a null one.
    """
    marks = bitmaps.select(
        F.col("doc_id").alias("marked_id"), F.col("keep").alias("line_keep"), F.col("n_dropped").alias("lines_dropped")
    )
    names = [c for c in docs.columns if c != "n_dropped"]
    joined = docs.join(marks.hint("shuffle_hash"), docs["doc_id"] == marks["marked_id"], "left")
    changed = F.when(F.col("line_keep").isNotNull(), F.col("text"))
    text = F.when(F.col("line_keep").isNull(), F.col("text")).otherwise(_kept_lines(changed, "line_keep"))
    return joined.select(
        *[text.alias("text") if c == "text" else docs[c] for c in names],
        F.coalesce("lines_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
