"""Top-level entries of JSON object text, computed inside each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN or Infinity, no comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def json_object_entries(c) -> Column:
    """Array of ``struct<key, value>`` for the top-level keys of a JSON object.

    Values are text: NULL for JSON null, the unescaped string, the number,
    ``true``/``false``, or compact JSON text for nested objects and arrays.
    A key that occurs more than once keeps its last value, at its last
    position.  Anything that is not a strict JSON object gives NULL, and an
    empty object an empty array.  Deduplication runs inside the row with
    higher-order functions, so no shuffle is needed.
    """
    parsed = F.from_json(c, "map<string,string>", STRICT_JSON)
    entries = F.map_entries(parsed)
    # Keep the entry at 0-based position i unless a later entry has its key;
    # the later entries are the slice from 1-based position i + 2 on.
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)),
            lambda later: later["key"] == e["key"],
        ),
    )
