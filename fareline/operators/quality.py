"""Data-quality checks and the fused check report.

A check returns its violations as a DataFrame; an empty result passes.
Row checks (``not_null``, ``between``, ``expression``, ``non_negative``,
``positive``, ``no_nulls``) return offending rows, grouped checks
(``unique``, ``accepted_values``) one row per offending value with its
count.

:func:`check_report` evaluates many checks at once.  All row checks of one
table are counted in one aggregate.  A grouped check on a column with few
values groups that same aggregate, so it needs no scan of its own; only a
check on a column with many values (a key) adds a scan and an exchange.  The
report is a small DataFrame of ``(layer, check, column, failures, status)`` rows.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.parsing import parse_columns
from fareline.schema import CHECK_REPORT_SCHEMA


# --- individual checks: each returns the violations -------------------------


def not_null_violation(column: str) -> Column:
    return F.col(column).isNull()


def between_violation(column: str, min_value, max_value) -> Column:
    # A comparison with NULL is NULL, so a NULL value is not a violation.
    return (F.col(column) < F.lit(min_value)) | (F.col(column) > F.lit(max_value))


def expression_violation(expression: str) -> Column:
    # ``NOT NULL`` is NULL, so rows where the expression is NULL pass.
    return ~F.expr(expression)


def non_negative_violation(column: str, parse: Callable[[str], Column] | None = None) -> Column:
    value = parse(column) if parse else F.col(column)
    return value < 0


def positive_violation(column: str) -> Column:
    return F.col(column) <= 0


def any_null_violation(columns: Sequence[str]) -> Column:
    return functools.reduce(operator.or_, [F.col(c).isNull() for c in columns])


def keep_rows(df: DataFrame, predicate: Column, computed: bool = False) -> DataFrame:
    """Rows of ``df`` for which ``predicate`` holds.

    With ``computed`` the predicate is evaluated on ``df``'s columns as
    computed, for frames whose columns come from expensive expressions
    (parsing, hashing).  Catalyst would otherwise push the filter below
    those projections and inline every expression into it; the generated
    code then grows past what the JIT compiles and each row costs several
    times more.  ``spark_partition_id()`` is non-deterministic, so a filter
    that refers to it stays above the projection.  Leave ``computed`` off
    for stored tables, where the filter should reach the Parquet scan.
    """
    if not computed:
        return df.where(predicate)
    fenced = df.select("*", F.spark_partition_id().alias("__partition"))
    return fenced.where(predicate & (F.col("__partition") >= 0)).drop("__partition")


def check_not_null(df: DataFrame, column: str, computed: bool = False) -> DataFrame:
    """Rows, whole, whose ``column`` is NULL."""
    return keep_rows(df, not_null_violation(column), computed)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child``, whole, whose ``column`` matches no ``parent_column``.

    A NULL key passes.  NULLs and repeats among the parent's keys make no
    difference.  In an anti-join only the child's side can be skewed, and
    adaptive execution splits a key that many of its rows share.
    """
    keys = parent.select(F.col(parent_column).alias("__parent_key"))
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__parent_key"), "left_anti")


@dataclass(frozen=True)
class CompactKey:
    """An exact, invertible and smaller encoding of a key for grouping."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


# Lowercase hex digests (such as the staging key) group as the raw bytes:
# half the size in the shuffle, and hex of the bytes gives the text back.
HEX_DIGEST = CompactKey(encode=F.unhex, decode=lambda b: F.lower(F.hex(b)))


def check_unique(df: DataFrame, column: str, compact: CompactKey | None = None) -> DataFrame:
    """One row per non-NULL value occurring more than once, with ``n_records``.

    Partial aggregation collapses a hot value (a stuck clock) to one row
    per map task before the exchange, so skew does not reach the reducers.
    With ``compact`` the values are grouped in their smaller encoding, which
    shrinks the one exchange that carries about a row per input row.
    """
    # Counting the column (not rows) leaves the NULL key with zero, so NULLs
    # drop out without a NULL filter that Catalyst would copy down into the
    # expressions computing the column.
    if compact is None:
        grouped = df.groupBy(column).agg(F.count(column).alias("n_records"))
    else:
        grouped = (
            df.groupBy(compact.encode(F.col(column)).alias("__key"))
            .agg(F.count(column).alias("n_records"))
            .select(compact.decode(F.col("__key")).alias(column), "n_records")
        )
    return grouped.where(F.col("n_records") > 1)


def check_between(df: DataFrame, column: str, min_value, max_value, computed: bool = False) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive range; NULL passes."""
    return keep_rows(df, between_violation(column, min_value, max_value), computed)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence, where: Column | str | None = None
) -> DataFrame:
    """One row per value outside ``values`` (exact comparison), with ``n_records``.

    Only rows matching ``where`` are considered; by default rows whose
    value is not NULL.
    """
    scope = F.col(column).isNotNull() if where is None else (F.expr(where) if isinstance(where, str) else where)
    return (
        df.where(scope)
        .where(~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_expression(df: DataFrame, expression: str, computed: bool = False) -> DataFrame:
    """Rows for which the SQL ``expression`` is false; NULL passes."""
    return keep_rows(df, expression_violation(expression), computed)


def check_non_negative(
    df: DataFrame,
    column: str = "passenger_count",
    parse: Callable[[str], Column] | None = None,
    computed: bool = False,
) -> DataFrame:
    """Rows whose value (optionally parsed by ``parse``) is below zero."""
    return keep_rows(df, non_negative_violation(column, parse), computed)


def check_positive(df: DataFrame, column: str, computed: bool = False) -> DataFrame:
    """Rows whose ``column`` is zero or negative; NULL passes."""
    return keep_rows(df, positive_violation(column), computed)


def check_no_nulls(df: DataFrame, computed: bool = False) -> DataFrame:
    """Rows holding a NULL in any column of the frame's schema."""
    return keep_rows(df, any_null_violation(df.columns), computed)


# --- declared checks and the fused report -----------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check of a table; exactly one of the three functions is set.

    ``row_violation`` builds the predicate of a row check.  The other two
    belong to grouped checks, whose failure count is their number of offending
    values.  ``value_violation`` judges a value of a column with few values by
    the number of rows that hold it; ``grouped`` builds the frame of offending
    values of a column with many.
    """

    layer: str
    check: str
    column: str
    row_violation: Callable[[], Column] | None = None
    value_violation: Callable[[Column], Column] | None = None
    grouped: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)


def not_null(layer: str, column: str) -> Check:
    return Check(layer, "not_null", column, row_violation=lambda: not_null_violation(column))


def unique(layer: str, column: str, compact: CompactKey | None = None) -> Check:
    """For a key of a large table, whose values are about as many as its rows."""
    return Check(layer, "unique", column, grouped=lambda df: check_unique(df, column, compact))


def unique_in_small_table(layer: str, column: str) -> Check:
    return Check(layer, "unique", column, value_violation=lambda n_records: n_records > 1)


def between(layer: str, column: str, min_value, max_value) -> Check:
    return Check(
        layer, "between", column, row_violation=lambda: between_violation(column, min_value, max_value)
    )


def accepted_values(layer: str, column: str, values: Sequence) -> Check:
    return Check(
        layer, "accepted_values", column, value_violation=lambda n_records: ~F.col(column).isin(list(values))
    )


def expression(layer: str, column: str, condition: str) -> Check:
    return Check(layer, "expression", column, row_violation=lambda: expression_violation(condition))


def non_negative(layer: str, column: str, parse=None) -> Check:
    return Check(
        layer, "non_negative", column, row_violation=lambda: non_negative_violation(column, parse)
    )


def source_for_checks(src: DataFrame) -> DataFrame:
    """The source's passenger counts read by the integer rule, for its check.

    The check is declared on the text column; parsing it once here keeps
    the fused aggregate cheap.
    """
    return parse_columns(src, ints={"passenger_count": "passenger_count"})


# The default suite: one check on the source (run on source_for_checks),
# seven on staging, five on the mart.
SOURCE_CHECKS = (non_negative("src", "passenger_count"),)
STAGING_CHECKS = (
    not_null("staging", "id"),
    unique("staging", "id", HEX_DIGEST),
    not_null("staging", "vendor_id"),
    between("staging", "vendor_id", 1, 7),
    not_null("staging", "pickup_datetime"),
    not_null("staging", "pickup_date"),
    accepted_values("staging", "store_and_fwd_flag", ["N", "Y"]),
)
MART_CHECKS = (
    not_null("mart", "vendor_id"),
    unique_in_small_table("mart", "vendor_id"),
    not_null("mart", "total_passengers"),
    expression("mart", "total_passengers", "total_passengers > 0"),
    not_null("mart", "total_trips"),
)


def _status(failures: Column) -> Column:
    return F.when(failures > 0, "fail").otherwise("pass")


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.layer).alias("layer"),
        F.lit(check.check).alias("check"),
        F.lit(check.column).alias("column"),
        failures.cast("bigint").alias("failures"),
    )


def _count_in_one_scan(df: DataFrame, rows: Sequence[Check], values: Sequence[Check]) -> DataFrame:
    """Failures of row checks and of checks on the values of one column, as report rows."""
    counts = [F.count_if(c.row_violation()).alias(f"c{i}") for i, c in enumerate(rows)]
    if not values:
        failures = [F.col(f"c{i}") for i in range(len(rows))]
        return df.agg(*counts).select(F.inline(F.array(*map(_report_row, rows, failures))))
    column = values[0].column
    by_value = df.groupBy(column).agg(F.count(column).alias("n_records"), *counts)
    failures = [F.coalesce(F.sum(f"c{i}"), F.lit(0)) for i in range(len(rows))]
    failures += [F.count_if(c.value_violation(F.col("n_records"))) for c in values]
    totals = by_value.agg(*[f.alias(f"f{i}") for i, f in enumerate(failures)])
    found = [F.col(f"f{i}") for i in range(len(failures))]
    return totals.select(F.inline(F.array(*map(_report_row, [*rows, *values], found))))


def _counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of ``checks`` on one table, as report rows without status."""
    rows = [c for c in checks if c.row_violation is not None]
    by_column: dict[str, list[Check]] = {}
    for c in checks:
        if c.value_violation is not None:
            by_column.setdefault(c.column, []).append(c)
    first, *others = list(by_column.values()) or [[]]
    parts = [_count_in_one_scan(df, rows, first)] if rows or first else []
    parts += [_count_in_one_scan(df, [], values) for values in others]
    parts += [
        c.grouped(df).agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(_report_row(c, F.col("n")))))
        for c in checks
        if c.grouped is not None
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def check_report(tables: Sequence[tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Evaluate checks on tables and report ``(layer, check, column, failures, status)``.

    ``failures`` is the number of rows the check's violations query returns:
    offending rows for row checks, offending distinct values for grouped
    checks.  ``status`` is ``fail`` above zero and ``pass`` otherwise.
    """
    report = functools.reduce(DataFrame.unionByName, [_counts(df, checks) for df, checks in tables])
    return report.select(
        "layer", "check", "column", "failures", _status(F.col("failures")).alias("status")
    )


def skipped_report(spark, checks: Sequence[Check]) -> DataFrame:
    """Report rows for checks of a layer that was not built."""
    return spark.createDataFrame(
        [(c.layer, c.check, c.column, None, "skipped") for c in checks], CHECK_REPORT_SCHEMA
    )
