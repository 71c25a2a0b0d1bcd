"""The history of the account export: which values held from which export to which."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schema import ACCOUNT_SCHEMA
from fareline.sources.months import join_path
from fareline.sources.tables import stored_schema

# The stored table is a log of changes, one folder per export.  A change opens the version it
# holds, or closes the version that an earlier export opened.
_CHANGES = T.StructType(
    [*ACCOUNT_SCHEMA.fields, T.StructField("valid_from", T.LongType()), T.StructField("closes", T.BooleanType())]
)
_STORED = T.StructType([*_CHANGES.fields, T.StructField("export", T.LongType())])
_VERSION = ["customer_id", "valid_from"]


def _changes(spark: SparkSession, path: str) -> DataFrame:
    if stored_schema(spark, path) is None:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(path)


def _versions(changes: DataFrame) -> DataFrame:
    closed = changes.where("closes").select(*_VERSION, F.col("export").alias("valid_to"))
    return changes.where("not closes").join(closed, _VERSION, "left").select(*ACCOUNT_SCHEMA.names, "valid_from", "valid_to")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version of an account, with the numbers of the exports that opened and closed it.

    ``valid_to`` is NULL while the version is open.
    """
    return _versions(_changes(spark, path))


def snapshot_accounts(spark: SparkSession, export: DataFrame, number: int, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with export ``number``, and read it back.

    A row that differs from its account's open version in any column (NULL equals NULL)
    closes that version and opens another; an account missing from the export is closed.
    Only changes are written, in one folder per export, so taking the last export again
    (after a stop, or corrected) replaces what it wrote before.  An export older than the last one is
    refused, as is one that lists an account twice or without its number.
    """
    stored = _changes(spark, path)
    last = stored.agg(F.max("export")).first()[0]
    if last is not None and number < last:
        raise ValueError(f"export {number} comes after export {last}, which the history already holds")
    held = _versions(stored.where(F.col("export") < number)).where("valid_to is null")
    values = F.struct(*ACCOUNT_SCHEMA.names)
    listed_once = (F.count("*") == 1) & F.col("customer_id").isNotNull()
    new = export.groupBy("customer_id").agg(
        F.when(listed_once, F.first(values))
        .otherwise(F.raise_error(F.lit("the export lists an account twice or without its number")))
        .alias("new")
    )
    differing = (
        held.select("customer_id", values.alias("old"), "valid_from")
        .join(new, "customer_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    opened = F.struct(F.col("new").alias("row"), F.lit(number).cast("bigint").alias("valid_from"), F.lit(False).alias("closes"))
    closed = F.struct(F.col("old").alias("row"), F.col("valid_from"), F.lit(True).alias("closes"))
    changes = differing.select(F.inline(F.array(opened, closed))).where("row is not null").select("row.*", "valid_from", "closes")
    changes.write.mode("overwrite").parquet(join_path(path, f"export={number}"))
    return read_history(spark, path)
