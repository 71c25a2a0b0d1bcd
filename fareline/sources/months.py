"""Batch months and the fixed monthly file names."""

from __future__ import annotations

import re

MONTH_PATTERN = re.compile(r"^(\d{4})-(\d{2})$")

# Name stem of a monthly trip file; the suffix is .csv for delivered files
# and .parquet for landed raw files.
FILE_STEM = "yellow_tripdata_{year:04d}-{month:02d}"

# Extracts yyyy-MM from any path holding a monthly file name.
FILE_MONTH_REGEX = r"yellow_tripdata_([0-9]{4}-[0-9]{2})\.[a-z]+"


def batch_month(year: int, month: int) -> str:
    """``yyyy-MM`` of a batch; a month outside 1-12 is an error."""
    if isinstance(year, bool) or isinstance(month, bool):
        raise ValueError("year and month must be integers")
    year, month = int(year), int(month)
    if not 1 <= month <= 12:
        raise ValueError(f"month must lie in 1-12, got {month}")
    if not 1 <= year <= 9999:
        raise ValueError(f"year must have four digits, got {year}")
    return f"{year:04d}-{month:02d}"


def parse_month(text: str) -> tuple[int, int]:
    """``(year, month)`` of a ``yyyy-MM`` text, validated."""
    m = MONTH_PATTERN.match(str(text))
    if not m:
        raise ValueError(f"expected yyyy-MM, got {text!r}")
    year, month = int(m.group(1)), int(m.group(2))
    batch_month(year, month)
    return year, month


def month_range(first: str, last: str) -> list[str]:
    """Every ``yyyy-MM`` from ``first`` to ``last``, inclusive."""
    y, m = parse_month(first)
    ly, lm = parse_month(last)
    if (y, m) > (ly, lm):
        raise ValueError(f"first month {first} is after last month {last}")
    months = []
    while (y, m) <= (ly, lm):
        months.append(batch_month(y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def month_file(year: int, month: int, suffix: str) -> str:
    """The fixed file name of a month, such as ``yellow_tripdata_2024-03.csv``."""
    batch_month(year, month)
    return FILE_STEM.format(year=int(year), month=int(month)) + suffix


def join_path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name
