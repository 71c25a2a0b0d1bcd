"""Comparing stored months with their landed files, and repairing those that differ.

Retried and failed loads leave months doubled or missing.  Each month's rows are
summed up by a fingerprint that ignores their order but counts repeats, so
lines that repeat within a file agree, and a month loaded twice does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.models import to_bronze
from fareline.schema import BATCH_MONTH, BRONZE_COLUMNS, BRONZE_SCHEMA, TRIP_COLUMNS, TRIP_TEXT_SCHEMA
from fareline.sources.raw import landed_months, read_landed_months
from fareline.sources.tables import read_months_table, stored_schema, write_months

# A row's 63-bit hash is summed in three parts, so sums fit for up to 2**42 rows.
PART_BITS = 21


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's values and of which of them are NULL."""
    nulls = reduce(lambda bits, c: bits * 2 + F.col(c).isNull().cast("bigint"), columns, F.lit(0).cast("bigint"))
    return F.xxhash64(*columns, nulls)


def fingerprint(hashed: str) -> list[Column]:
    """Aggregates that are equal for the same rows in any order, each as often."""
    parts = [F.sum(F.shiftrightunsigned(hashed, part * PART_BITS).bitwiseAND((1 << PART_BITS) - 1)) for part in range(3)]
    return [F.array(F.count("*"), *parts).alias(hashed)]


def _stored(spark: SparkSession, path: str, schema) -> dict[str, list[int]]:
    """Each stored month's fingerprint; none if there is no table."""
    if stored_schema(spark, path) is None:
        return {}
    rows = read_months_table(spark, path, schema, with_month=True).select(BATCH_MONTH, row_hash(schema.names).alias("rows"))
    return {r[0]: list(r[1]) for r in rows.groupBy(BATCH_MONTH).agg(*fingerprint("rows")).collect()}


def reconcile_layers(spark: SparkSession, raw_prefix: str, bronze_path: str, raw_table_path: str) -> DataFrame:
    """Restore every landed month that bronze or the raw table does not hold exactly.

    A month agrees if bronze has exactly its typed rows and the raw table exactly
    its landed rows, each as often as the landed file.  Only disagreeing months are
    replaced, and only in the table concerned.

    Returns ``(batch_month, landed_rows, bronze_rows, raw_rows, repaired)`` with the
    stored rows found before the repair.
    """
    months = landed_months(spark, raw_prefix)
    report = f"{BATCH_MONTH} string, landed_rows bigint, bronze_rows bigint, raw_rows bigint, repaired boolean"
    if not months:
        return spark.createDataFrame([], report)
    landed = read_landed_months(spark, raw_prefix, months, TRIP_TEXT_SCHEMA)
    typed = to_bronze(landed.withColumn("raw", row_hash(TRIP_COLUMNS)), keep=[BATCH_MONTH, "raw"])
    both = typed.select(BATCH_MONTH, "raw", row_hash(BRONZE_COLUMNS).alias("bronze"))
    none = [0, None, None, None]
    wanted = {r[0]: r for r in both.groupBy(BATCH_MONTH).agg(*fingerprint("raw"), *fingerprint("bronze")).collect()}
    rows, faulty = [], {"raw": [], "bronze": []}
    stored = {"raw": _stored(spark, raw_table_path, TRIP_TEXT_SCHEMA), "bronze": _stored(spark, bronze_path, BRONZE_SCHEMA)}
    for month in months:
        right = {layer: list(wanted[month][layer]) if month in wanted else none for layer in stored}
        found = {layer: stored[layer].get(month, none) for layer in stored}
        for layer in stored:
            if found[layer] != right[layer]:
                faulty[layer].append(month)
        rows.append((month, right["raw"][0], found["bronze"][0], found["raw"][0], found != right))
    for layer, path in (("raw", raw_table_path), ("bronze", bronze_path)):
        if faulty[layer]:
            again = read_landed_months(spark, raw_prefix, faulty[layer], TRIP_TEXT_SCHEMA)
            batch = again if layer == "raw" else to_bronze(again, keep=[BATCH_MONTH])
            write_months(batch, path, "replace_month", [m for m in faulty[layer] if m not in wanted])
    return spark.createDataFrame(rows, report)
