"""Semicolon-separated exports: reading, writing and copying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.schema import ACCOUNT_SCHEMA, text_schema

# Quoted fields may hold ';', '"' and line breaks; quotes are doubled;
# surrounding spaces are data and are never trimmed.
DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``;``-separated files with a header, checking the header names.

    Quoted fields may span lines, so each file is one split; parallelism
    comes from the number of files.
    """
    return spark.read.options(**DELIMITED_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``;``-separated files with a header line and no index column.

    Each task writes one file, so a single input file gives a single copy.
    """
    df.write.mode("overwrite").options(**DELIMITED_OPTIONS).csv(path)


def copy_delimited(
    spark: SparkSession, source: str, target: str, schema: T.StructType = ACCOUNT_SCHEMA
) -> DataFrame:
    """Copy a ``;``-separated export and return the copy read back typed.

    Fields are copied as text, so numbers keep their exact written form,
    and ``;``, quotes, line breaks, surrounding spaces and Unicode survive.
    The returned frame reads the copy with ``schema``'s names and types.
    """
    as_text = text_schema([f.name for f in schema.fields])
    write_delimited(read_delimited(spark, source, as_text), target)
    return read_delimited(spark, target, schema)
