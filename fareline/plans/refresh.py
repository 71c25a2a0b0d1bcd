"""Keeping staging and the mart up to date without rebuilding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.models import stage_trips
from fareline.plans.build import build_mart, read_staging
from fareline.schema import BATCH_MONTH
from fareline.sources.layout import write_clustered


def _on(days: list) -> Column:
    """Whether ``pickup_date`` is one of ``days``, where None stands for NULL."""
    known = F.col("pickup_date").isin([day for day in days if day is not None])
    return F.coalesce(known, F.lit(False)) | (F.col("pickup_date").isNull() if None in days else F.lit(False))


def refresh_models(spark: SparkSession, raw: DataFrame, month: str, staging_path: str, mart_path: str) -> DataFrame:
    """Bring staging and the mart up to date after ``month``'s file has joined the raw table.

    ``raw`` is the whole raw table with its ``batch_month``.  The pickup days on which
    the month's trips fall are staged again from all files, because late trips and
    stuck clocks of other months fall on them too.  Only these days' files are
    rewritten, so a repeated refresh leaves the same tables.  The mart is
    summed up again from two columns of staging.

    Returns ``(pickup_date, rows_before, rows_after)`` for every refreshed day.
    """
    days = [r[0] for r in stage_trips(raw.where(F.col(BATCH_MONTH) == month)).select("pickup_date").distinct().collect()]

    def stored_rows() -> dict:
        return dict(read_staging(spark, staging_path).where(_on(days)).groupBy("pickup_date").count().collect()) if days else {}

    before = stored_rows()
    if days:
        write_clustered(stage_trips(raw).where(_on(days)), staging_path, replace="days")
        build_mart(spark, staging_path, mart_path)
    after = stored_rows()
    report = [(day, before.get(day, 0), after[day]) for day in days]
    return spark.createDataFrame(report, "pickup_date date, rows_before bigint, rows_after bigint")
