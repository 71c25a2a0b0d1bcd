"""Source freshness: how old is the latest trip pickup?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import coerce_timestamp

# Limits of the trip source: warn after 36 hours, error after 72 hours.
WARN_AFTER_SECONDS = 36 * 3600
ERROR_AFTER_SECONDS = 72 * 3600


def _as_of(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def check_freshness(
    raw: DataFrame,
    as_of,
    loaded_at: str = "tpep_pickup_datetime",
    warn_after_seconds: int = WARN_AFTER_SECONDS,
    error_after_seconds: int = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """One row: ``max_loaded_at``, ``age_seconds`` and ``status``.

    ``max_loaded_at`` is the latest parsable value of ``loaded_at``;
    ``age_seconds`` is ``as_of`` minus it in whole seconds (negative when the
    data is newer).  The status is ``error`` above the error limit, ``warn``
    above the warn limit and ``pass`` otherwise; both limits are strict, and
    no parsable value at all is ``error``.  A single global aggregate: each
    task keeps one running maximum.
    """
    latest = raw.agg(F.max(coerce_timestamp(loaded_at)).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), _as_of(as_of))
    return latest.select(
        "max_loaded_at",
        age.cast("bigint").alias("age_seconds"),
    ).select(
        "max_loaded_at",
        "age_seconds",
        F.when(F.col("age_seconds").isNull(), "error")
        .when(F.col("age_seconds") > error_after_seconds, "error")
        .when(F.col("age_seconds") > warn_after_seconds, "warn")
        .otherwise("pass")
        .alias("status"),
    )
