"""Cleaning the account export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same, after white space and case are settled.
COUNTRY_NAMES = {"España": "Spain"}
GENDER_NAMES = {"F": "Female", "M": "Male"}


def _tidy(text: Column) -> Column:
    """Text without surrounding white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def _renamed(text: Column, names: dict[str, str]) -> Column:
    pairs = F.create_map(*[F.lit(word) for pair in names.items() for word in pair])
    return F.coalesce(F.try_element_at(pairs, text), text)


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """One current row per account, with one spelling per country and gender.

    An account exported more than once keeps its row with the highest tenure,
    whole.  Among rows of equal tenure the greater one in column order stays
    (NULL is lowest), so the result does not depend on the order of the export.
    ``export_rows`` counts the account's rows.  The current row is a maximum, so
    an account repeated many times shrinks to one row per task before the shuffle.
    """
    row = F.struct(*accounts.columns)
    current = accounts.groupBy(F.col("customer_id").alias("_account")).agg(
        F.max(F.struct(F.col("tenure").alias("_tenure"), row.alias("row"))).alias("current"),
        F.count("*").alias("export_rows"),
    )
    country, gender = _tidy(F.col("country")), _tidy(F.col("gender"))
    capitalised = F.concat(F.upper(F.substring(country, 1, 1)), F.lower(F.substr(country, F.lit(2))))
    return current.select("current.row.*", "export_rows").withColumns(
        {"country": _renamed(capitalised, COUNTRY_NAMES), "gender": _renamed(gender, GENDER_NAMES)}
    )
