"""Landed raw Parquet files and the raw trip table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schema import BATCH_MONTH, RAW_STORAGE_COLUMNS
from fareline.sources.folders import own_folder, path_exists
from fareline.sources.months import FILE_MONTH_REGEX, batch_month, join_path, month_file, parse_month
from fareline.sources.tables import ensure_compatible, write_months


def raw_parquet_path(prefix: str, year: int, month: int) -> str:
    """``{prefix}/yellow_tripdata_YYYY-MM.parquet``: one fixed name per month."""
    return join_path(prefix, month_file(year, month, ".parquet"))


def write_raw_parquet(trips: DataFrame, prefix: str, year: int, month: int) -> str:
    """Land a month's rows unchanged under its fixed name and return the path.

    The name depends only on the month, so a rerun replaces the earlier
    landing instead of adding a second copy.  The new rows are first stored
    beside it: input that cannot be read leaves the earlier landing as it was.
    """
    path, spark = raw_parquet_path(prefix, year, month), trips.sparkSession
    if not path_exists(spark, path):
        trips.write.mode("overwrite").parquet(path)
        return path
    with own_folder(spark, prefix) as folder:
        staged = join_path(folder, "month")
        trips.write.parquet(staged)
        spark.read.schema(trips.schema).parquet(staged).write.mode("overwrite").parquet(path)
    return path


def read_landed(spark: SparkSession, prefix: str, year: int, month: int) -> DataFrame:
    """The rows landed for one month, as stored."""
    return spark.read.parquet(raw_parquet_path(prefix, year, month))


def landed_months(spark: SparkSession, prefix: str) -> list[str]:
    """The months whose landing below ``prefix`` is complete, in order, from the names of their files."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(prefix, "yellow_tripdata_*.parquet/_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(re.search(FILE_MONTH_REGEX, status.getPath().getParent().getName()).group(1) for status in found)


def read_landed_months(spark: SparkSession, prefix: str, months: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows landed for several months in one scan, each with its ``batch_month``.

    The month comes from the landed file's name, so the plan is the same for
    any number of months.
    """
    paths = [raw_parquet_path(prefix, *parse_month(m)) for m in months]
    month = F.regexp_extract(F.col("_metadata.file_path"), FILE_MONTH_REGEX, 1)
    return spark.read.schema(schema).parquet(*paths).withColumn(BATCH_MONTH, month)


def load_raw_table(
    spark: SparkSession,
    prefix: str,
    table_path: str,
    year: int,
    month: int,
    mode: str = "append",
) -> DataFrame:
    """Load one month's landed file into the raw table and return the table.

    ``append`` adds every row unchanged, without deduplication, so loading a
    month twice doubles it; ``replace_month`` swaps the month instead.  A
    file whose columns or types differ from the table's is an error and
    adds nothing.
    """
    month_key = batch_month(year, month)
    batch = read_landed(spark, prefix, year, month).withColumn(BATCH_MONTH, F.lit(month_key))
    ensure_compatible(spark, batch, table_path)
    write_months(batch, table_path, mode)
    return scan_source(spark, table_path)


def scan_source(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw table as the models' source: every stored row and column.

    No filter, cast or deduplication; only the storage bookkeeping columns
    (batch month, source file) are left out.
    """
    df = spark.read.parquet(table_path)
    return df.select(*[c for c in df.columns if c not in RAW_STORAGE_COLUMNS])
