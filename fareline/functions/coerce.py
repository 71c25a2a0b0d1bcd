"""Lenient parsing of trip text into typed values.

Monthly files carry every field as text.  These expressions turn that text
into timestamps, integers and cents without ever failing on junk: text that
does not have the expected shape becomes NULL.  The one deliberate failure
is an integer column holding a number with a non-zero fraction, which means
the column was misread and must stop the job.

Each parser first checks the exact text shape with a regular expression and
only then casts, because Spark's casts are more permissive than the rules
(they accept a date alone as a timestamp, five-digit years and non-ASCII
digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schema import T

# Characters removed around a field before it is parsed.
BLANKS = " \t\r\n"

# yyyy-MM-dd HH:mm:ss and nothing else.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal used to decide whether a number is whole: 20 integer digits
# cover the 64-bit range, 18 fraction digits keep small fractions visible.
WHOLE_CHECK_TYPE = T.DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.btrim(_col(c), F.lit(BLANKS))


def coerce_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp.

    Surrounding blanks are ignored.  Anything else (NULL, a ``T`` separator,
    fractional seconds, a date alone, impossible dates such as 2024-02-30,
    hour 25, junk) gives NULL.  The session time zone never matters because
    the result is ``timestamp_ntz``.
    """
    return timestamp_from_text(strip_blanks(c))


def derive_date(ts) -> Column:
    """The wall-clock calendar date of a zone-less timestamp; NULL stays NULL."""
    return _col(ts).cast(T.DateType())


# Texts up to this length without an exponent have at most 17 fraction
# digits, which the comparison with the whole part keeps exactly.
SHORT_TEXT = 18

# Exponents are clamped to this magnitude: beyond it every non-zero value is
# outside the 64-bit range or a fraction, so the exact size does not matter.
EXPONENT_CLAMP = 100_000_000


def _nonzero_digits(digits: Column) -> Column:
    return F.length(F.translate(digits, "0", "")) > 0


def _exotic_number(text: Column) -> Column:
    """Exact value of number text with an exponent or many digits.

    Judged on the digits with plain string functions (no regular
    expressions, to keep the generated code small): with the point moved
    by the exponent, any non-zero digit after it makes a fraction, which
    comes back as a fractional marker; an all-zero mantissa is 0 whatever
    its exponent; a whole value too large for the decimal is NULL.
    """
    lowered = F.lower(text)
    has_exp = F.instr(lowered, "e") > 0
    mantissa = F.ltrim(F.substring_index(lowered, "e", 1), F.lit("+-"))
    exp_text = F.substring_index(lowered, "e", -1)
    exponent = F.when(~has_exp, F.lit(0)).otherwise(
        F.coalesce(
            F.when(exp_text.try_cast("int").between(-EXPONENT_CLAMP, EXPONENT_CLAMP), exp_text.try_cast("int")),
            F.when(exp_text.startswith("-"), -EXPONENT_CLAMP).otherwise(EXPONENT_CLAMP),
        )
    )
    dot = F.instr(mantissa, ".")
    digits = F.translate(mantissa, ".", "")
    point = F.when(dot > 0, dot - 1).otherwise(F.length(mantissa)) + exponent
    after_point = F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits))
    return (
        F.when(_nonzero_digits(after_point), _fraction_mark())
        .when(~_nonzero_digits(digits), F.lit(0).cast(WHOLE_CHECK_TYPE))
        .otherwise(text.try_cast(WHOLE_CHECK_TYPE))
    )


def _fraction_mark() -> Column:
    """Stands in for a number with a non-zero fraction that the decimal cannot
    hold exactly (such as 1e-30), so that the whole-number step rejects it."""
    return F.lit(0.5).cast(WHOLE_CHECK_TYPE)


def decimal_number(c) -> Column:
    """Parse number text to an exact ``decimal(38,18)``, or NULL for non-numbers.

    Short texts without an exponent (nearly all) are exact in the decimal
    and take a single cast.  The rest are judged on their digits first, so
    ``0e46`` is 0, ``1e-30`` still counts as a fraction (it comes back as a
    fractional marker), and a whole value too large for the decimal is NULL.
    """
    return decimal_from_text(strip_blanks(c))


def decimal_from_text(text) -> Column:
    """:func:`decimal_number` of text whose surrounding blanks are already
    removed; pass a column reference so the text is not trimmed again for
    each of its uses."""
    text = _col(text)
    simple = (F.length(text) <= SHORT_TEXT) & ~text.contains("e") & ~text.contains("E")
    return F.when(
        text.rlike(DECIMAL_TEXT),
        F.when(simple, text.try_cast(WHOLE_CHECK_TYPE)).otherwise(_exotic_number(text)),
    )


def whole_number(number, label: str = "value") -> Column:
    """``bigint`` of a :func:`decimal_number` result: NULL stays NULL, a whole
    value outside the 64-bit range is NULL, a non-zero fraction raises an
    error that fails the job."""
    number = _col(number)
    return (
        F.when(number.isNull(), F.lit(None).cast(T.LongType()))
        .when(number != F.floor(number), F.raise_error(F.lit(f"{label} holds a number that is not whole")))
        .otherwise(number.try_cast(T.LongType()))
    )


def coerce_int(c, label: str = "value") -> Column:
    """Parse integer text leniently to a nullable ``bigint``.

    ``1``, ``1.0``, `` 2 ``, ``1e2`` and ``-1.0`` give 1, 1, 2, 100 and -1.
    NULL, empty text, ``nan``, ``NA`` and other non-numbers give NULL, as does
    a whole value outside the 64-bit range.  A number with a non-zero
    fraction such as ``1.5`` raises an error that fails the job.

    In a wide projection prefer :func:`decimal_number` in one ``select`` and
    :func:`whole_number` in the next: the parsed value is then computed once
    instead of once per branch.
    """
    return whole_number(decimal_number(c), label)


def timestamp_from_text(text) -> Column:
    """Zone-less timestamp of already trimmed text of the exact shape, else NULL."""
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))


def parse_cents(c) -> Column:
    """Read decimal text as an amount rounded to whole cents.

    Blanks around the number are ignored; NULL and text that is not a
    number give NULL.  The result is ``decimal(38,2)`` so sums are exact and
    independent of row order or partitioning.  A zero is 0 whatever its
    exponent; a number too large to hold fails the job.
    """
    text = strip_blanks(c)
    mantissa = F.translate(F.substring_index(F.lower(text), "e", 1), "+-.", "")
    unheld = F.when(~_nonzero_digits(mantissa), F.lit(0)).otherwise(F.raise_error(F.lit("an amount is too large to hold")))
    return F.when(text.rlike(DECIMAL_TEXT), F.coalesce(text.try_cast(T.DecimalType(38, 2)), unheld.cast(T.DecimalType(38, 2))))
