"""Typing many text columns at once, with every field parsed exactly once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import decimal_from_text, strip_blanks, timestamp_from_text, whole_number


def parse_columns(
    df: DataFrame,
    ints: Mapping[str, str] = {},
    timestamps: Mapping[str, str] = {},
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` plus typed columns parsed from text columns.

    ``ints`` and ``timestamps`` map output names to source text columns,
    parsed by the integer and timestamp rules.  Three projections: trim each
    source once, parse each trimmed text once, then finish the integers.
    Catalyst keeps them apart because each intermediate result is used more
    than once and is not cheap, so no field is trimmed, matched or cast
    twice per row.
    """
    sources = sorted(set(ints.values()) | set(timestamps.values()))
    trimmed = {src: f"__trim_{i}" for i, src in enumerate(sources)}
    numbers = {out: f"__number_{i}" for i, out in enumerate(ints)}
    kept = [F.col(c) for c in keep]
    step1 = df.select(*kept, *[strip_blanks(src).alias(t) for src, t in trimmed.items()])
    step2 = step1.select(
        *keep,
        *[decimal_from_text(trimmed[src]).alias(numbers[out]) for out, src in ints.items()],
        *[timestamp_from_text(trimmed[src]).alias(out) for out, src in timestamps.items()],
    )
    return step2.select(
        *keep,
        *[whole_number(numbers[out], src).alias(out) for out, src in ints.items()],
        *timestamps,
    )
