"""The fully typed trip table, and the rows that cannot be typed.

Bronze and staging turn unreadable text into NULL.  Here it is a fault: the row
keeps its texts and goes to the quarantine with the names of all its faulty columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import strip_blanks, timestamp_from_text
from fareline.operators.quality import keep_rows
from fareline.schema import BATCH_MONTH, RENAMES, TRIP_COLUMNS
from fareline.sources.months import FILE_MONTH_REGEX

TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
WHOLE_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type")
AMOUNT_COLUMNS = TRIP_COLUMNS[TRIP_COLUMNS.index("fare_amount") :]
FAULTS = "faulty_columns"

# Longest number text with an exponent that is judged; longer ones are faults.
EXPONENT_TEXT = 18


def exact_decimal(text: Column, digits: int) -> Column:
    """``decimal(38, digits)`` of number text with no more than ``digits`` decimals, not counting zeros; else NULL."""
    kind = T.DecimalType(38, digits)
    shape = rf"^[+-]?(?=\.?[0-9])[0-9]*(\.[0-9]{{0,{digits}}}0*)?$"
    # Judged on its digits: comparing decimals of different scales would round tiny fractions away.
    fine = text.try_cast(T.DecimalType(38, 18))
    power = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+$") & (F.length(text) <= EXPONENT_TEXT)
    held = power & (fine != 0) & fine.cast("string").rlike(shape)
    zero = text.rlike(r"^[+-]?(?=\.?0)0*\.?0*[eE][+-]?[0-9]+$")
    return F.when(zero, F.lit(0).cast(kind)).when(text.rlike(shape) | held, text.try_cast(kind))


def finite_number(text: Column) -> Column:
    """``double`` of plain or exponent number text; words such as ``nan`` and values beyond the range give NULL."""
    number = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def _typed(name: str, text: Column) -> Column:
    if name in TIME_COLUMNS:
        return timestamp_from_text(text)
    if name in WHOLE_COLUMNS:
        return exact_decimal(text, 0).try_cast("bigint")
    if name in AMOUNT_COLUMNS:
        return exact_decimal(text, 2).try_cast("decimal(18,2)")
    return finite_number(text) if name == "trip_distance" else text


def type_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trips into typed rows and the quarantine; every row is in exactly one.

    ``trips`` has the nineteen trip columns as text and ``source_file``.  White
    space around a value is ignored, and NULL stays NULL.  Any other text without
    a value of its column's type is a fault.  Typed rows are named as in bronze and carry
    their file's ``batch_month``; quarantined ones are unchanged, with their ``faulty_columns``.
    """
    trimmed = trips.select("*", *[strip_blanks(c).alias(f"__text_{c}") for c in TRIP_COLUMNS if c != "store_and_fwd_flag"])
    texts = {c: F.col(f"__text_{c}") if c != "store_and_fwd_flag" else F.col(c) for c in TRIP_COLUMNS}
    typed = trimmed.select(*trips.columns, *[_typed(c, texts[c]).alias(f"__typed_{c}") for c in TRIP_COLUMNS])
    faults = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & F.col(f"__typed_{c}").isNull(), F.lit(c)) for c in TRIP_COLUMNS]))
    judged = typed.withColumn(FAULTS, faults)
    month = F.regexp_extract("source_file", FILE_MONTH_REGEX, 1).alias(BATCH_MONTH)
    facts = keep_rows(judged, F.size(FAULTS) == 0, computed=True)
    return (
        facts.select(*[F.col(f"__typed_{c}").alias(RENAMES.get(c, c)) for c in TRIP_COLUMNS], month),
        keep_rows(judged, F.size(FAULTS) > 0, computed=True).select(*trips.columns, FAULTS),
    )
