"""SQL text of the parsing rules, for stating query results in plain SQL.

The library itself runs on Spark; these fragments let each job carry an
independent, engine-neutral statement of what it returns (written for
DuckDB over the tables registered under their own names), which the tests
compare against.
"""

from __future__ import annotations

from fareline.functions.coerce import DECIMAL_TEXT, TIMESTAMP_TEXT
from fareline.functions.keys import SURROGATE_NULL

# DuckDB's regexp_full_match anchors the whole text itself.
_DECIMAL = DECIMAL_TEXT.strip("^$")
_TIMESTAMP = TIMESTAMP_TEXT.strip("^$")
_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def trimmed(column: str) -> str:
    return f"trim({column}, {_BLANKS})"


def int_sql(column: str) -> str:
    """The integer rule: NULL for non-numbers and for whole values outside 64
    bits, an error for a non-zero fraction; wholeness decided on the digits."""
    t = trimmed(column)
    int_digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    frac = f"regexp_extract({t}, '\\.([0-9]*)', 1)"
    exp_text = f"regexp_extract({t}, '[eE]([+-]?[0-9]+)$', 1)"
    exponent = (
        f"(CASE WHEN {exp_text} = '' THEN 0 "
        f"WHEN length(regexp_replace({exp_text}, '^[+-]', '')) > 4 "
        f"THEN (CASE WHEN {exp_text} LIKE '-%' THEN -9999 ELSE 9999 END) "
        f"ELSE CAST({exp_text} AS INTEGER) END)"
    )
    whole = (
        f"(CASE WHEN {exponent} >= 0 THEN NOT regexp_matches(substring({frac}, {exponent} + 1, 10039), '[1-9]') "
        f"ELSE NOT (regexp_matches({frac}, '[1-9]') OR regexp_matches(substring({int_digits}, "
        f"greatest(length({int_digits}) + {exponent} + 1, 1), 10039), '[1-9]')) END)"
    )
    zero = f"(NOT regexp_matches(regexp_replace({t}, '[eE].*$', ''), '[1-9]'))"
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, '{_DECIMAL}') THEN NULL "
        f"WHEN {zero} THEN CAST(0 AS BIGINT) "
        f"WHEN NOT {whole} THEN error('not a whole number') "
        f"ELSE try_cast(try_cast({t} AS DECIMAL(38,18)) AS BIGINT) END)"
    )


def timestamp_sql(column: str) -> str:
    t = trimmed(column)
    return f"(CASE WHEN regexp_full_match({t}, '{_TIMESTAMP}') THEN try_cast({t} AS TIMESTAMP) END)"


def cents_sql(column: str) -> str:
    t = trimmed(column)
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN try_cast({t} AS DECIMAL(38,2)) END)"


def key_sql(vendor: str, pickup: str) -> str:
    return (
        f"md5(coalesce(CAST({vendor} AS VARCHAR), '{SURROGATE_NULL}') || '-' || "
        f"coalesce({pickup}, '{SURROGATE_NULL}'))"
    )


TRIP_TEXT_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, Airport_fee"
)

def staging_rows_sql(extra_columns: str = "") -> str:
    """Staging rows of every trip row, with optional extra select items."""
    extra = f",\n       {extra_columns}" if extra_columns else ""
    return f"""
SELECT {key_sql("v", "tpep_pickup_datetime")} AS id,
       v AS vendor_id,
       pu AS pickup_datetime,
       dr AS dropoff_datetime,
       CAST(pu AS DATE) AS pickup_date,
       pc AS passenger_count,
       store_and_fwd_flag{extra}
FROM (
  SELECT *,
         {int_sql("VendorID")} AS v,
         {timestamp_sql("tpep_pickup_datetime")} AS pu,
         {timestamp_sql("tpep_dropoff_datetime")} AS dr,
         {int_sql("passenger_count")} AS pc
  FROM yellow_trips
) AS typed
"""


STAGING_ROWS_SQL = staging_rows_sql()

# The batch month of a trip row: yyyy-MM of its yellow_tripdata_yyyy-MM.csv file.
FILE_MONTH_SQL = "substr(source_file, 17, 7)"

VENDOR_TOTALS_ROWS_SQL = f"""
SELECT vendor_id,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       CAST(count(*) AS BIGINT) AS total_trips
FROM ({STAGING_ROWS_SQL}) AS staging
GROUP BY vendor_id
"""

MART_ROWS_SQL = f"SELECT * FROM ({VENDOR_TOTALS_ROWS_SQL}) AS totals WHERE total_passengers > 0"


def with_staging(query: str) -> str:
    """``query`` over a CTE named ``staging`` holding the staging rows."""
    return f"WITH staging AS ({STAGING_ROWS_SQL}) {query}"
