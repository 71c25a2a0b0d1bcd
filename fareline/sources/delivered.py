"""Delivered CSV files whose whole text is held in a column.

A line break ends a record only outside quotes, so a text is first split at its
quotes: every other piece lies outside.  The line ends in those pieces become a
mark that no text contains, and the records are the parts between marks.  The
same is done with commas for the fields.  Splitting a text is light work of
one task; its records are then spread over all tasks, however large the file is.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schema import TRIP_COLUMNS
from fareline.sources.months import FILE_MONTH_REGEX
from fareline.sources.tables import stored_schema


def split_outside_quotes(text: Column, separator: str) -> Column:
    """Parts of ``text`` between matches of the pattern ``separator`` that lie outside double quotes."""
    mark = f"\x1e{uuid.uuid4().hex}\x1e"
    pieces = F.transform(
        F.split(text, '"'), lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, separator, mark)).otherwise(piece)
    )
    return F.when(text.contains('"'), F.split(F.array_join(pieces, '"'), mark)).otherwise(F.split(text, separator))


def field_text(field: Column) -> Column:
    """A field's value: quotes around it removed and doubled ones halved; NULL if it is empty."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    plain = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, plain).otherwise(field), F.lit(""))


def delivered_records(files: DataFrame) -> DataFrame:
    """Every record of the delivered files: ``file_id``, its ``place`` (0 for the header) and its ``fields``.

    ``files`` has ``file_id`` and ``content``.  Lines end in LF or CRLF; empty ones
    outside quotes are no records.
    """
    records = files.select("file_id", F.posexplode(split_outside_quotes(F.col("content"), "\r?\n")).alias("place", "record"))
    spread = records.where("record <> ''").hint("rebalance")
    return spread.select("file_id", "place", F.transform(split_outside_quotes(F.col("record"), ","), field_text).alias("fields"))


@dataclass(frozen=True)
class DeliveredFile:
    """What is known of a delivered file before any table changes."""

    file_id: int
    batch_month: str | None
    header: tuple[str, ...]
    records: int
    widest: int

    @property
    def readable(self) -> bool:
        """Whether the file can land: no record has more fields than the header, whose names differ."""
        names = {name.lower() for name in self.header if name}
        return bool(self.batch_month) and bool(self.header) and self.widest <= len(self.header) == len(names)

    @property
    def accepted(self) -> bool:
        """Whether the file may change the tables: its columns are exactly the trip columns, in any order."""
        return self.readable and sorted(self.header) == sorted(TRIP_COLUMNS)


def store_records(spark: SparkSession, files: DataFrame, folder: str) -> tuple[DataFrame, list[DeliveredFile]]:
    """Split the files once, store their records in ``folder`` and describe every file, by ``file_id``."""
    schema = "place int, fields array<string>, file_id bigint"
    delivered_records(files).select("place", "fields", F.col("file_id").cast("bigint").alias("file_id")).write.partitionBy("file_id").parquet(folder)
    if stored_schema(spark, folder) is None:
        records = spark.createDataFrame([], schema)
    else:
        records = spark.read.schema(schema).parquet(folder)
    about = records.groupBy("file_id").agg(
        F.min_by("fields", "place").alias("header"), F.count("*").alias("n"), F.max(F.size("fields")).alias("widest"), F.min("place").alias("first")
    )
    month = F.regexp_extract("file_name", FILE_MONTH_REGEX, 1)
    named = files.select(F.col("file_id").cast("bigint").alias("file_id"), F.when(month.rlike("-(0[1-9]|1[0-2])$"), month).alias("batch_month"))
    rows = named.join(about, "file_id", "left").orderBy("file_id").collect()
    return records, [
        DeliveredFile(r.file_id, r.batch_month, tuple(name or "" for name in r.header or ()), max((r.n or 0) - 1, 0), r.widest or 0) for r in rows
    ]


def columns_by_name(header: tuple[str, ...], names: tuple[str, ...]) -> list[Column]:
    """The fields of a file's records as text columns ``names``, found by the file's header."""
    return [F.get("fields", F.lit(header.index(name))).alias(name) for name in names]
