"""Fetched web responses: one row per top-level JSON key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_object_entries


def json_to_rows(responses: DataFrame, id_column: str = "response_id", body_column: str = "body") -> DataFrame:
    """Tabulate JSON bodies as ``(id, key, value)`` rows.

    A strict JSON object with keys gives one row per distinct top-level key
    (the last occurrence of a repeated key wins), with the value as text.
    Any other body (NULL, empty, HTML, truncated, single-quoted, an array,
    a scalar, ``null`` or ``{}``) gives one row with NULL key and value.
    Parsing and deduplication happen inside each row: a narrow stage.
    """
    entries = responses.select(
        F.col(id_column), F.explode_outer(json_object_entries(F.col(body_column))).alias("entry")
    )
    return entries.select(
        F.col(id_column),
        F.col("entry.key").alias("key"),
        F.col("entry.value").alias("value"),
    )
