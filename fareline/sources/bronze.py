"""The typed bronze trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.models import to_bronze
from fareline.schema import BATCH_MONTH, BRONZE_SCHEMA, BRONZE_SOURCE_COLUMNS, text_schema
from fareline.sources.months import FILE_MONTH_REGEX, join_path
from fareline.sources.tables import ensure_compatible, months_side_by_side, read_months_table, stored_schema, write_months


def read_bronze(spark: SparkSession, bronze_path: str, with_month: bool = False) -> DataFrame:
    """The bronze table in its column order, optionally with ``batch_month``."""
    return read_months_table(spark, bronze_path, BRONZE_SCHEMA, with_month)


def append_bronze(
    spark: SparkSession, batch: DataFrame, bronze_path: str, month: str, mode: str = "append"
) -> None:
    """Append one typed monthly batch to bronze.

    The first append creates the table from the batch's schema.  Every
    later batch must have the same column names and types, in any order,
    otherwise the append is refused before anything is written.  ``append`` never
    deduplicates (a month appended twice appears twice); ``replace_month``
    keeps exactly one copy of the month.
    """
    stored = stored_schema(spark, bronze_path)
    names = [c for c in stored.names if c != BATCH_MONTH] if stored else batch.columns
    ordered = batch.select(*names) if sorted(batch.columns) == sorted(names) else batch
    rows = ordered.withColumn(BATCH_MONTH, F.lit(month))
    ensure_compatible(spark, rows, bronze_path)
    write_months(rows, bronze_path, mode)


def replay_bronze_from_raw(spark: SparkSession, raw_prefix: str, bronze_path: str) -> DataFrame:
    """Rebuild bronze in full from every landed raw monthly file.

    One job reads all ``yellow_tripdata_*.parquet`` landings under
    ``raw_prefix`` (only the five source columns), types them, takes each
    row's month from its file name and overwrites the whole table, so
    running twice gives the same table.  Returns bronze read back with
    ``batch_month``.
    """
    landed = (
        spark.read.schema(text_schema(BRONZE_SOURCE_COLUMNS))
        .parquet(join_path(raw_prefix, "yellow_tripdata_*.parquet"))
        .withColumn(BATCH_MONTH, F.regexp_extract(F.col("_metadata.file_path"), FILE_MONTH_REGEX, 1))
    )
    typed = to_bronze(landed, keep=[BATCH_MONTH])
    with months_side_by_side(spark):
        typed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH_MONTH).parquet(
            bronze_path
        )
    return read_bronze(spark, bronze_path, with_month=True)
