"""Backfills that resume after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.ingest import IngestPaths, ingest_readable_months
from fareline.plans.reconcile import fingerprint, row_hash
from fareline.schema import BATCH_MONTH, BRONZE_SCHEMA, text_schema
from fareline.sources.ledger import finished_months, record_months
from fareline.sources.monthly_csv import month_csv_path
from fareline.sources.months import FILE_MONTH_REGEX, month_range, parse_month
from fareline.sources.tables import month_row_counts


def content_of_months(spark: SparkSession, csv_dir: str, months: list[str]) -> dict[str, str]:
    """A fingerprint of the lines of each month's file; all files are read in one job."""
    lines = spark.read.text([month_csv_path(csv_dir, *parse_month(month)) for month in months])
    month = F.regexp_extract(F.col("_metadata.file_path"), FILE_MONTH_REGEX, 1).alias(BATCH_MONTH)
    found = lines.select(month, row_hash(["value"]).alias("lines")).groupBy(BATCH_MONTH).agg(*fingerprint("lines")).collect()
    return {month: "" for month in months} | {row[0]: "-".join(map(str, row[1])) for row in found}


def resume_backfill(spark: SparkSession, paths: IngestPaths, ledger_path: str, first_month: str, last_month: str) -> DataFrame:
    """Load the months of a range that are unfinished or whose file has changed.

    A month is finished once it is recorded in the ledger with its file's content,
    which happens after both tables are written; a month that a stop left half
    written is therefore loaded again.  A damaged file is refused, and its month's
    landing and tables stay as they are.

    Returns ``(batch_month, action, bronze_rows, raw_rows)``: ``skipped``, ``loaded``
    or ``refused``, with the month's stored rows afterwards.
    """
    months = month_range(first_month, last_month)
    done, content = finished_months(spark, ledger_path), content_of_months(spark, paths.csv_dir, months)
    open_months = [month for month in months if done.get(month) != content[month]]
    loaded = ingest_readable_months(spark, paths, open_months) if open_months else []
    record_months(spark, ledger_path, {month: content[month] for month in loaded})

    def action(month: str) -> str:
        return "loaded" if month in loaded else "refused" if month in open_months else "skipped"

    bronze = month_row_counts(spark, paths.bronze_path, BRONZE_SCHEMA, months)
    raw = month_row_counts(spark, paths.raw_table_path, text_schema([]), months)
    rows = [(month, action(month), bronze[month], raw[month]) for month in months]
    return spark.createDataFrame(rows, f"{BATCH_MONTH} string, action string, bronze_rows bigint, raw_rows bigint")
