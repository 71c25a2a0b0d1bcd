"""Parquet tables stored by batch month: schema checks, writes and reads.

A table is a Parquet directory partitioned by ``batch_month`` (the month of
the file a batch came from).  Appends add files to a month's partition;
``replace_month`` swaps whole month partitions using Spark's dynamic
partition overwrite, so a rerun leaves the table unchanged.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.schema import BATCH_MONTH, with_field
from fareline.sources.months import join_path

WRITE_MODES = ("append", "replace_month")

_MISSING_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from the stored table's."""


@contextmanager
def _expected_analysis_errors():
    """Keep PySpark from logging an analysis error that the calling thread expects and handles."""
    logger, thread = logging.getLogger("SQLQueryContextLogger"), threading.get_ident()

    def from_others(record: logging.LogRecord) -> bool:
        return record.thread != thread

    logger.addFilter(from_others)
    try:
        yield
    finally:
        logger.removeFilter(from_others)


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the Parquet table at ``path``, or None when there is none yet."""
    try:
        with _expected_analysis_errors():
            return spark.read.parquet(path).schema
    except AnalysisException as exc:
        if (exc.getCondition() or "") in _MISSING_TABLE:
            return None
        raise


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` belongs to a stream, whose log lists its valid files."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    return log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log)


def _shape(schema: T.StructType, skip: Iterable[str]) -> list[tuple[str, str]]:
    skip = set(skip)
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in skip]


def ensure_compatible(
    spark: SparkSession, batch: DataFrame, table_path: str, partition_columns: Sequence[str] = (BATCH_MONTH,)
) -> bool:
    """Raise :class:`SchemaMismatch` unless ``batch`` matches the stored table.

    Names, order and types must agree (nullability is ignored); partition
    columns are left out of the comparison.  Returns False when the table
    does not exist yet, in which case the first write creates it.
    A table that a stream writes is refused: readers would not see the batch.
    """
    if written_by_stream(spark, table_path):
        raise ValueError(f"table {table_path} is written by a stream; batches need a table of their own")
    stored = stored_schema(spark, table_path)
    if stored is None:
        return False
    want = _shape(stored, partition_columns)
    have = _shape(batch.schema, partition_columns)
    if want != have:
        raise SchemaMismatch(f"batch schema {have} differs from table {table_path} schema {want}")
    return True


# Months whose files a task keeps open while it writes; it sorts only the rows of any further ones.
OPEN_MONTHS = 16
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_lock, _earlier = threading.Lock(), []


@contextmanager
def months_side_by_side(spark: SparkSession):
    """Write month partitions without first sorting all rows of a task by month.

    The sort would hold or spill every row of the task as wide text.  Writes of
    several threads may overlap; the last one restores the session's setting.
    """
    with _lock:
        _earlier.append(_earlier[0] if _earlier else spark.conf.get(_OPEN_FILES, None))
        spark.conf.set(_OPEN_FILES, str(OPEN_MONTHS))
    try:
        yield
    finally:
        with _lock:
            before = _earlier.pop()
            if not _earlier:
                spark.conf.unset(_OPEN_FILES) if before is None else spark.conf.set(_OPEN_FILES, before)


def write_months(
    batch: DataFrame,
    table_path: str,
    mode: str,
    empty_months: Iterable[str] = (),
) -> None:
    """Write a batch holding a ``batch_month`` column into the table.

    ``append`` adds the rows (a month written twice is stored twice).
    ``replace_month`` replaces exactly the months present in the batch and
    leaves all other months alone; months listed in ``empty_months`` are
    replaced by an empty partition, because a dynamic overwrite cannot see a
    month that has no rows.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    writer = batch.write.partitionBy(BATCH_MONTH)
    spark = batch.sparkSession
    with months_side_by_side(spark):
        if mode == "append":
            writer.mode("append").parquet(table_path)
            return
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path)
    data_schema = T.StructType([f for f in batch.schema.fields if f.name != BATCH_MONTH])
    for month in empty_months:
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(
            join_path(table_path, f"{BATCH_MONTH}={month}")
        )


def read_months_table(
    spark: SparkSession, table_path: str, schema: T.StructType, with_month: bool = False
) -> DataFrame:
    """Read a month-partitioned table with a declared schema.

    Passing the schema avoids schema inference over every footer and fixes
    the column order; ``batch_month`` is dropped unless ``with_month``.
    """
    df = spark.read.schema(with_field(schema, BATCH_MONTH, T.StringType())).parquet(table_path)
    columns = [f.name for f in schema.fields] + ([BATCH_MONTH] if with_month else [])
    return df.select(*columns)


def month_row_counts(spark: SparkSession, table_path: str, schema: T.StructType, months: Sequence[str]) -> dict:
    """Stored rows per month for ``months`` (zero for months with no rows).

    Only partition values are read: Parquet answers the counts from its
    footers, and partition pruning skips other months.
    """
    if stored_schema(spark, table_path) is None:
        return {m: 0 for m in months}
    df = read_months_table(spark, table_path, schema, with_month=True)
    rows = df.where(df[BATCH_MONTH].isin(list(months))).groupBy(BATCH_MONTH).count().collect()
    counts = {r[BATCH_MONTH]: r["count"] for r in rows}
    return {m: int(counts.get(m, 0)) for m in months}
