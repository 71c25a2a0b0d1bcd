"""A stored record of the months that are finished and of what each was made from."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fareline.schema import BATCH_MONTH
from fareline.sources.tables import stored_schema, write_months


def finished_months(spark: SparkSession, ledger_path: str) -> dict[str, str]:
    """What each finished month came from; empty before the first one."""
    if stored_schema(spark, ledger_path) is None:
        return {}
    rows = spark.read.schema(f"origin string, {BATCH_MONTH} string").parquet(ledger_path).collect()
    return {row[BATCH_MONTH]: row["origin"] for row in rows}


def record_months(spark: SparkSession, ledger_path: str, origins: dict[str, str]) -> None:
    """Record months as finished, after their tables are written."""
    if origins:
        rows = spark.createDataFrame([(origin, month) for month, origin in origins.items()], f"origin string, {BATCH_MONTH} string")
        write_months(rows, ledger_path, "replace_month")
