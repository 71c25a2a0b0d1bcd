"""Renaming and selecting trip columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fareline.schema import RENAMES


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RENAMES) -> DataFrame:
    """Rename columns by ``mapping``; unnamed columns keep name and position.

    Names in ``mapping`` that the frame lacks are ignored, like
    ``withColumnsRenamed``.
    """
    return df.withColumnsRenamed(dict(mapping))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns`` in that order; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.select(*columns)


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")
