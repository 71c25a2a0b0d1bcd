"""Audits of delivered monthly files: rows outside their month, repeated lines.

Monthly files carry some trips of the neighbouring months (late and early
rows) and, after a retried load, exact copies of lines.  Neither is an
error the pipeline should fix, since the batch month is the file's and
nothing is deduplicated, but both are worth watching per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import coerce_timestamp
from fareline.schema import ACCOUNT_SCHEMA, TRIP_COLUMNS
from fareline.sources.months import FILE_MONTH_REGEX


def file_month(source_file: str = "source_file"):
    """yyyy-MM of a ``yellow_tripdata_yyyy-MM.csv`` file name."""
    return F.regexp_extract(F.col(source_file), FILE_MONTH_REGEX, 1)


def rows_outside_file_month(raw: DataFrame, source_file: str = "source_file") -> DataFrame:
    """Per file month and pickup month, the number of rows.

    ``pickup_month`` is NULL for rows whose pickup text does not parse.
    ``offset_months`` is the pickup month minus the file month (0 for rows
    in their own month, -1 for late rows of the month before).  One
    aggregate with partial aggregation: the groups are few.
    """
    pickup = coerce_timestamp("tpep_pickup_datetime")
    grouped = (
        raw.select(
            file_month(source_file).alias("batch_month"),
            F.date_format(pickup, "yyyy-MM").alias("pickup_month"),
        )
        .groupBy("batch_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    offset = F.months_between(
        F.to_date(F.concat(F.col("pickup_month"), F.lit("-01"))),
        F.to_date(F.concat(F.col("batch_month"), F.lit("-01"))),
    ).cast("bigint")
    return grouped.select("batch_month", "pickup_month", offset.alias("offset_months"), "n_rows")


def repeated_lines_by_file(
    raw: DataFrame, source_file: str = "source_file", columns=TRIP_COLUMNS
) -> DataFrame:
    """Per file: how many distinct lines repeat, and the extra rows they add.

    Each row is reduced to a SHA-256 digest of an unambiguous encoding of
    its fields (JSON of the row), so the shuffle carries 32 bytes per row
    instead of the whole line; equal digests mean equal lines.  Partial
    aggregation collapses a line repeated many times before the exchange.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))
    per_line = (
        raw.select(F.col(source_file), digest.alias("line"))
        .groupBy(source_file, "line")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_line.groupBy(source_file).agg(
        F.count_if(F.col("copies") > 1).alias("repeated_lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows"),
        F.sum("copies").cast("bigint").alias("n_rows"),
    )


# Columns of the account export whose NULLs are counted.
PROFILED_COLUMNS = [f.name for f in ACCOUNT_SCHEMA.fields if f.name not in ("customer_id", "country")]


def account_export_profile(accounts: DataFrame) -> DataFrame:
    """Per country text exactly as exported: rows, distinct accounts and NULLs of every other column."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in PROFILED_COLUMNS]
    per_account = accounts.groupBy("country", "customer_id").agg(F.count("*").alias("row_count"), *nulls)
    counted = ["row_count", *(f"{c}_nulls" for c in PROFILED_COLUMNS)]
    sums = [F.sum(c).alias(c) for c in counted]
    return per_account.groupBy("country").agg(sums[0], F.count("customer_id").alias("accounts"), *sums[1:])
