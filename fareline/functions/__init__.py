"""Column expressions: lenient typing, keys and JSON tabulation.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation with no Python in
the hot path.
"""

from fareline.functions.coerce import (
    coerce_int,
    coerce_timestamp,
    decimal_from_text,
    decimal_number,
    derive_date,
    parse_cents,
    strip_blanks,
    timestamp_from_text,
    whole_number,
)
from fareline.functions.json_rows import json_object_entries
from fareline.functions.keys import SURROGATE_NULL, surrogate_key

__all__ = [
    "SURROGATE_NULL",
    "coerce_int",
    "coerce_timestamp",
    "decimal_from_text",
    "decimal_number",
    "derive_date",
    "json_object_entries",
    "parse_cents",
    "strip_blanks",
    "surrogate_key",
    "timestamp_from_text",
    "whole_number",
]
