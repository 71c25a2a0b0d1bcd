"""The daily model build: source -> staging -> mart, each layer checked.

Staging is written partitioned by pickup day and clustered by vendor and
read back, so its checks and the mart read stored columns instead of
recomputing the key hash.  With ``gate`` on, a layer whose checks fail
stays on disk for inspection and every later layer is reported as
``skipped``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.models import passengers_by_vendor, stage_trips
from fareline.operators.quality import (
    MART_CHECKS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
    check_report,
    skipped_report,
    source_for_checks,
)
from fareline.schema import CHECK_REPORT_SCHEMA, MART_SCHEMA, STAGING_SCHEMA
from fareline.sources.layout import read_table, write_clustered
from fareline.sources.raw import scan_source


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    return read_table(spark, staging_path, STAGING_SCHEMA)


def build_staging(spark: SparkSession, raw_path: str, staging_path: str) -> DataFrame:
    """Rebuild the staging table in full from the raw table and read it back.

    One scan of the raw text, one projection (key, parsing, date) and one
    rebalancing exchange on ``pickup_date`` before the partitioned write.
    """
    write_clustered(stage_trips(scan_source(spark, raw_path)), staging_path)
    return read_staging(spark, staging_path)


def build_mart(spark: SparkSession, staging_path: str, mart_path: str) -> DataFrame:
    """Rebuild the vendor mart in full from the staging table and read it back."""
    passengers_by_vendor(read_staging(spark, staging_path)).write.mode("overwrite").parquet(mart_path)
    return read_table(spark, mart_path, MART_SCHEMA)


def run_checks(src: DataFrame, staging: DataFrame, mart: DataFrame) -> DataFrame:
    """The thirteen default checks on the three layers, as one report frame."""
    return check_report(
        [(source_for_checks(src), SOURCE_CHECKS), (staging, STAGING_CHECKS), (mart, MART_CHECKS)]
    )


def _failed(rows) -> bool:
    return any(r["status"] == "fail" for r in rows)


def build_models(
    spark: SparkSession, raw_path: str, staging_path: str, mart_path: str, gate: bool = True
) -> DataFrame:
    """Check the source, build and check staging, build and check the mart.

    Returns one report row per default check.  With ``gate`` a failing
    layer stops the later ones, whose checks are reported ``skipped`` with
    NULL failures; without it every layer is built and the report equals
    :func:`run_checks` on the built tables.
    """
    src = scan_source(spark, raw_path)
    rows = check_report([(source_for_checks(src), SOURCE_CHECKS)]).collect()
    stop = gate and _failed(rows)
    if stop:
        rows += skipped_report(spark, STAGING_CHECKS + MART_CHECKS).collect()
        return spark.createDataFrame(rows, CHECK_REPORT_SCHEMA)

    staging = build_staging(spark, raw_path, staging_path)
    staging_rows = check_report([(staging, STAGING_CHECKS)]).collect()
    rows += staging_rows
    if gate and _failed(staging_rows):
        rows += skipped_report(spark, MART_CHECKS).collect()
        return spark.createDataFrame(rows, CHECK_REPORT_SCHEMA)

    mart = build_mart(spark, staging_path, mart_path)
    rows += check_report([(mart, MART_CHECKS)]).collect()
    return spark.createDataFrame(rows, CHECK_REPORT_SCHEMA)
