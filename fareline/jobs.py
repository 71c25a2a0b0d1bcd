"""Ready-to-run jobs over a folder of trip, account and response tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``yellow_trips.parquet`` (the raw trip table: the nineteen trip columns as
text plus ``source_file``), ``churn_accounts.parquet`` and
``api_responses.parquet``, and returns a DataFrame.  Jobs that store
tables write them below the session's ``spark.checkpoint.dir`` in a folder
fixed by job and input, so a rerun replaces its own output.

Next to most jobs sits a ``*_SQL`` constant: the same result stated in
plain SQL over the tables registered under their names, used by the tests
as an independent statement of what the job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareline import functions as fn
from fareline.operators import accounts, audit, churn
from fareline.operators import columns as cols
from fareline.operators import freshness as fresh
from fareline.operators import models
from fareline.operators import quality as q
from fareline.operators.parsing import parse_columns
from fareline.operators.responses import json_to_rows as _json_to_rows
from fareline.plans import build, deliveries
from fareline.plans import facts as trip_facts
from fareline.schema import ACCOUNT_SCHEMA, STAGING_SCHEMA
from fareline.session import work_path
from fareline.sources import layout
from fareline.sources.raw import scan_source as _scan_source
from fareline.sql_text import (
    FILE_MONTH_SQL,
    MART_ROWS_SQL,
    STAGING_ROWS_SQL,
    TRIP_TEXT_COLUMNS_SQL,
    VENDOR_TOTALS_ROWS_SQL,
    cents_sql,
    int_sql,
    key_sql,
    timestamp_sql,
    with_staging,
)

# Of the staging columns the suite checks for NULL (id, vendor_id,
# pickup_datetime, pickup_date), the check_not_null job reports this one.
NOT_NULL_COLUMN = "pickup_datetime"

# The time the freshness job grades the latest pickup against.
FRESHNESS_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_trips_path(data_dir: str) -> str:
    return table_path(data_dir, "yellow_trips")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table as stored, bookkeeping column included."""
    return spark.read.parquet(raw_trips_path(data_dir))


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models' source: the raw table's trip columns, unchanged."""
    return _scan_source(spark, raw_trips_path(data_dir))


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_trips(source(spark, data_dir))


# --- typing and projections --------------------------------------------------


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cols.rename_columns(raw_trips(spark, data_dir))


RENAME_COLUMNS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee, source_file
FROM yellow_trips
"""

# The columns select_columns keeps, in order.
SELECTED_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "store_and_fwd_flag")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cols.select_columns(rename_columns(spark, data_dir), SELECTED_COLUMNS)


SELECT_COLUMNS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, store_and_fwd_flag
FROM yellow_trips
"""


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_columns(
        raw_trips(spark, data_dir),
        ints={"vendor_id": "VendorID", "passengers": "passenger_count"},
        keep=["VendorID", "passenger_count"],
    )


COERCE_INT_SQL = f"""
SELECT VendorID, passenger_count, {int_sql("VendorID")} AS vendor_id,
       {int_sql("passenger_count")} AS passengers
FROM yellow_trips
"""


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_columns(
        raw_trips(spark, data_dir),
        timestamps={"pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"},
        keep=["tpep_pickup_datetime", "tpep_dropoff_datetime"],
    )


COERCE_TIMESTAMP_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       {timestamp_sql("tpep_pickup_datetime")} AS pickup_datetime,
       {timestamp_sql("tpep_dropoff_datetime")} AS dropoff_datetime
FROM yellow_trips
"""


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_columns(
        raw_trips(spark, data_dir),
        timestamps={"pickup_datetime": "tpep_pickup_datetime"},
        keep=["tpep_pickup_datetime"],
    )
    return parsed.select("tpep_pickup_datetime", "pickup_datetime", fn.derive_date("pickup_datetime").alias("pickup_date"))


DERIVE_DATE_SQL = f"""
SELECT tpep_pickup_datetime, {timestamp_sql("tpep_pickup_datetime")} AS pickup_datetime,
       CAST({timestamp_sql("tpep_pickup_datetime")} AS DATE) AS pickup_date
FROM yellow_trips
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_columns(
        raw_trips(spark, data_dir), ints={"vendor": "VendorID"}, keep=["VendorID", "tpep_pickup_datetime"]
    )
    return parsed.select(
        "VendorID", "tpep_pickup_datetime", fn.surrogate_key("vendor", "tpep_pickup_datetime").alias("id")
    )


SURROGATE_KEY_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, {key_sql(int_sql("VendorID"), "tpep_pickup_datetime")} AS id
FROM yellow_trips
"""


def to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.to_bronze(raw_trips(spark, data_dir))


TO_BRONZE_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, store_and_fwd_flag, pickup_date
FROM ({STAGING_ROWS_SQL}) AS staging
"""


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir)


STAGE_TRIPS_SQL = STAGING_ROWS_SQL


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir)


SCAN_SOURCE_SQL = f"SELECT {TRIP_TEXT_COLUMNS_SQL} FROM yellow_trips"


# --- aggregates --------------------------------------------------------------


def vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.vendor_totals(staging(spark, data_dir))


VENDOR_TOTALS_SQL = VENDOR_TOTALS_ROWS_SQL


def passengers_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart over the whole trip table."""
    return models.passengers_by_vendor(staging(spark, data_dir))


PASSENGERS_BY_VENDOR_SQL = MART_ROWS_SQL


def total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.total_fare(raw_trips(spark, data_dir))


TOTAL_FARE_SQL = f"SELECT CAST(sum({cents_sql('fare_amount')}) AS DOUBLE) AS total_fare FROM yellow_trips"


# --- checks ------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(staging(spark, data_dir), NOT_NULL_COLUMN)


CHECK_NOT_NULL_SQL = with_staging(f"SELECT * FROM staging WHERE {NOT_NULL_COLUMN} IS NULL")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique(staging(spark, data_dir), "id", q.HEX_DIGEST)


CHECK_UNIQUE_SQL = with_staging(
    "SELECT id, CAST(count(*) AS BIGINT) AS n_records FROM staging WHERE id IS NOT NULL "
    "GROUP BY id HAVING count(*) > 1"
)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_between(staging(spark, data_dir), "vendor_id", 1, 7, computed=True)


CHECK_BETWEEN_SQL = with_staging("SELECT * FROM staging WHERE vendor_id < 1 OR vendor_id > 7")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_accepted_values(staging(spark, data_dir), "store_and_fwd_flag", ["N", "Y"])


CHECK_ACCEPTED_VALUES_SQL = with_staging(
    "SELECT store_and_fwd_flag, CAST(count(*) AS BIGINT) AS n_records FROM staging "
    "WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('N', 'Y') "
    "GROUP BY store_and_fwd_flag"
)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_expression(vendor_totals(spark, data_dir), "total_passengers > 0")


CHECK_EXPRESSION_SQL = f"SELECT * FROM ({VENDOR_TOTALS_ROWS_SQL}) AS t WHERE NOT (total_passengers > 0)"


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    src = source(spark, data_dir)
    parsed = parse_columns(src, ints={"__passengers": "passenger_count"}, keep=src.columns)
    return q.check_non_negative(parsed, "__passengers", computed=True).drop("__passengers")


CHECK_NON_NEGATIVE_SQL = (
    f"SELECT {TRIP_TEXT_COLUMNS_SQL} FROM yellow_trips WHERE {int_sql('passenger_count')} < 0"
)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_positive(staging(spark, data_dir), "passenger_count", computed=True)


CHECK_POSITIVE_SQL = with_staging("SELECT * FROM staging WHERE passenger_count <= 0")


def check_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_no_nulls(staging(spark, data_dir), computed=True)


CHECK_NO_NULLS_SQL = with_staging(
    "SELECT * FROM staging WHERE "
    + " OR ".join(f"{f.name} IS NULL" for f in STAGING_SCHEMA.fields)
)


def _layers(spark: SparkSession, data_dir: str):
    src = source(spark, data_dir)
    staged = models.stage_trips(src)
    return src, staged, models.passengers_by_vendor(staged)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen default checks over source, staging and mart, ungated."""
    return build.run_checks(*_layers(spark, data_dir))


def check_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_report([(q.source_for_checks(source(spark, data_dir)), q.SOURCE_CHECKS)])


def check_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_report([(staging(spark, data_dir), q.STAGING_CHECKS)])


def check_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_report([(passengers_by_vendor(spark, data_dir), q.MART_CHECKS)])


_SOURCE_COUNTS_SQL = f"""
SELECT 'src' AS layer, 'non_negative' AS "check", 'passenger_count' AS "column",
       CAST(count(*) FILTER (WHERE {int_sql('passenger_count')} < 0) AS BIGINT) AS failures
FROM yellow_trips
"""

_STAGING_COUNTS_SQL = f"""
WITH staging AS ({STAGING_ROWS_SQL}),
rows_checked AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_null,
         count(*) FILTER (WHERE vendor_id < 1 OR vendor_id > 7) AS vendor_range,
         count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_null,
         count(*) FILTER (WHERE pickup_date IS NULL) AS date_null
  FROM staging
)
SELECT 'staging' AS layer, 'not_null' AS "check", 'id' AS "column", CAST(id_null AS BIGINT) AS failures FROM rows_checked
UNION ALL SELECT 'staging', 'unique', 'id',
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT id FROM staging WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) AS d)
UNION ALL SELECT 'staging', 'not_null', 'vendor_id', CAST(vendor_null AS BIGINT) FROM rows_checked
UNION ALL SELECT 'staging', 'between', 'vendor_id', CAST(vendor_range AS BIGINT) FROM rows_checked
UNION ALL SELECT 'staging', 'not_null', 'pickup_datetime', CAST(pickup_null AS BIGINT) FROM rows_checked
UNION ALL SELECT 'staging', 'not_null', 'pickup_date', CAST(date_null AS BIGINT) FROM rows_checked
UNION ALL SELECT 'staging', 'accepted_values', 'store_and_fwd_flag',
  (SELECT CAST(count(DISTINCT store_and_fwd_flag) AS BIGINT) FROM staging
   WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('N', 'Y'))
"""

_MART_COUNTS_SQL = f"""
WITH mart AS ({MART_ROWS_SQL})
SELECT 'mart' AS layer, 'not_null' AS "check", 'vendor_id' AS "column",
       CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM mart
UNION ALL SELECT 'mart', 'unique', 'vendor_id',
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT vendor_id FROM mart WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1) AS d)
UNION ALL SELECT 'mart', 'not_null', 'total_passengers', CAST(count(*) FILTER (WHERE total_passengers IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'mart', 'expression', 'total_passengers', CAST(count(*) FILTER (WHERE NOT (total_passengers > 0)) AS BIGINT) FROM mart
UNION ALL SELECT 'mart', 'not_null', 'total_trips', CAST(count(*) FILTER (WHERE total_trips IS NULL) AS BIGINT) FROM mart
"""


def _with_status(counts_sql: str) -> str:
    return (
        'SELECT layer, "check", "column", failures, '
        "CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status "
        f"FROM ({counts_sql}) AS c"
    )


CHECK_SOURCE_SQL = _with_status(_SOURCE_COUNTS_SQL)
CHECK_STAGING_SQL = _with_status(_STAGING_COUNTS_SQL)
CHECK_MART_SQL = _with_status(_MART_COUNTS_SQL)
RUN_CHECKS_SQL = _with_status(
    f"({_SOURCE_COUNTS_SQL}) UNION ALL ({_STAGING_COUNTS_SQL}) UNION ALL ({_MART_COUNTS_SQL})"
)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh.check_freshness(raw_trips(spark, data_dir), FRESHNESS_AS_OF)


CHECK_FRESHNESS_SQL = f"""
SELECT max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error'
            WHEN age_seconds > {fresh.ERROR_AFTER_SECONDS} THEN 'error'
            WHEN age_seconds > {fresh.WARN_AFTER_SECONDS} THEN 'warn'
            ELSE 'pass' END AS status
FROM (
  SELECT m AS max_loaded_at,
         CAST(date_diff('second', m, TIMESTAMP '{FRESHNESS_AS_OF:%Y-%m-%d %H:%M:%S}') AS BIGINT) AS age_seconds
  FROM (SELECT max({timestamp_sql('tpep_pickup_datetime')}) AS m FROM yellow_trips) AS latest
) AS aged
"""


# --- file audits and volumes ---------------------------------------------------


def trips_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trips_by_pickup_day(staging(spark, data_dir))


TRIPS_BY_PICKUP_DAY_SQL = with_staging(
    "SELECT pickup_date, vendor_id, CAST(count(*) AS BIGINT) AS total_trips, "
    "CAST(sum(passenger_count) AS BIGINT) AS total_passengers FROM staging GROUP BY pickup_date, vendor_id"
)



def rows_outside_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rows_outside_file_month(raw_trips(spark, data_dir))


ROWS_OUTSIDE_FILE_MONTH_SQL = f"""
SELECT batch_month, pickup_month,
       CAST(date_diff('month', CAST(batch_month || '-01' AS DATE), CAST(pickup_month || '-01' AS DATE)) AS BIGINT)
         AS offset_months,
       n_rows
FROM (
  SELECT {FILE_MONTH_SQL} AS batch_month,
         strftime({timestamp_sql('tpep_pickup_datetime')}, '%Y-%m') AS pickup_month,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM yellow_trips
  GROUP BY 1, 2
) AS g
"""


def repeated_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_lines_by_file(raw_trips(spark, data_dir))


REPEATED_LINES_BY_FILE_SQL = f"""
SELECT source_file,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_lines,
       CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
       CAST(sum(copies) AS BIGINT) AS n_rows
FROM (
  SELECT source_file, count(*) AS copies
  FROM yellow_trips
  GROUP BY source_file, {TRIP_TEXT_COLUMNS_SQL}
) AS lines
GROUP BY source_file
"""


# --- responses ---------------------------------------------------------------


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _json_to_rows(spark.read.parquet(table_path(data_dir, "api_responses")))


# --- stored models -----------------------------------------------------------


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "write_partitioned", data_dir, "staging")
    layout.write_partitioned(staging(spark, data_dir), path)
    return layout.read_table(spark, path, STAGING_SCHEMA)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "write_clustered", data_dir, "staging")
    layout.write_clustered(staging(spark, data_dir), path)
    return layout.read_table(spark, path, STAGING_SCHEMA)


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model exposed as its settings say (a rebuilt table)."""
    return layout.materialize(
        spark,
        staging(spark, data_dir),
        layout.resolve_materialization("staging", "staging_trips"),
        name="staging_trips",
        path=work_path(spark, "materialize", data_dir, "staging"),
        schema=STAGING_SCHEMA,
        write=layout.write_clustered,
    )


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.build_staging(spark, raw_trips_path(data_dir), work_path(spark, "build_staging", data_dir, "staging"))


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_path(spark, "build_mart", data_dir)
    build.build_staging(spark, raw_trips_path(data_dir), f"{base}/staging")
    return build.build_mart(spark, f"{base}/staging", f"{base}/mart")


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated daily build over the raw trip table."""
    base = work_path(spark, "build_models", data_dir)
    return build.build_models(spark, raw_trips_path(data_dir), f"{base}/staging", f"{base}/mart", gate=True)


BUILD_MODELS_SQL = f"""
WITH c AS (({_SOURCE_COUNTS_SQL}) UNION ALL ({_STAGING_COUNTS_SQL}) UNION ALL ({_MART_COUNTS_SQL})),
g AS (
  SELECT *,
         max(CASE WHEN layer = 'src' AND failures > 0 THEN 1 ELSE 0 END) OVER () AS src_failed,
         max(CASE WHEN layer = 'staging' AND failures > 0 THEN 1 ELSE 0 END) OVER () AS staging_failed
  FROM c
)
SELECT layer, "check", "column",
       CASE WHEN skipped THEN NULL ELSE failures END AS failures,
       CASE WHEN skipped THEN 'skipped' WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (
  SELECT *, (layer = 'staging' AND src_failed = 1)
            OR (layer = 'mart' AND (src_failed = 1 OR staging_failed = 1)) AS skipped
  FROM g
) AS gated
"""


def account_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accounts and NULLs per country spelling of the account export."""
    return audit.account_export_profile(spark.read.parquet(f"{data_dir.rstrip('/')}/churn_accounts.parquet"))


ACCOUNT_EXPORT_PROFILE_SQL = f"""
SELECT country, count(*) AS row_count, count(DISTINCT customer_id) AS accounts,
       {", ".join(f"count(*) - count({c}) AS {c}_nulls" for c in audit.PROFILED_COLUMNS)}
FROM churn_accounts GROUP BY country
"""


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every account, with tidy countries and genders."""
    return accounts.clean_accounts(spark.read.parquet(f"{data_dir.rstrip('/')}/churn_accounts.parquet"))


CLEAN_ACCOUNTS_SQL = f"""
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS export_rows,
         row_number() OVER (PARTITION BY customer_id ORDER BY tenure DESC NULLS LAST,
           {", ".join(f"{name} DESC NULLS LAST" for name in ACCOUNT_SCHEMA.names)}) AS place,
         nullif(trim(country, E' \\t\\n\\r'), '') AS place_name, nullif(trim(gender, E' \\t\\n\\r'), '') AS sex
  FROM churn_accounts
)
SELECT * EXCLUDE (place, place_name, sex) REPLACE (
  CASE lower(place_name) WHEN 'españa' THEN 'Spain'
       ELSE upper(place_name[1]) || lower(place_name[2:]) END AS country,
  CASE sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE sex END AS gender)
FROM ranked WHERE place = 1
"""


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median duration and fare between every two taxi zones."""
    return models.zone_travel_times(_scan_source(spark, raw_trips_path(data_dir)))


ZONE_TRAVEL_TIMES_SQL = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       median(epoch(dropped) - epoch(picked))::DOUBLE AS median_seconds, median(fare::DOUBLE) AS median_fare
FROM (
  SELECT {int_sql('"PULocationID"')} AS pickup_zone, {int_sql('"DOLocationID"')} AS dropoff_zone,
         {timestamp_sql("tpep_pickup_datetime")} AS picked, {timestamp_sql("tpep_dropoff_datetime")} AS dropped,
         {cents_sql("fare_amount")} AS fare
  FROM yellow_trips
) AS t
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND dropped > picked
GROUP BY pickup_zone, dropoff_zone
"""


def busiest_moment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at once, to size the fleet."""
    return models.busiest_moment_by_day(_scan_source(spark, raw_trips_path(data_dir)))


BUSIEST_MOMENT_BY_DAY_SQL = f"""
WITH trips AS (
  SELECT * FROM (
    SELECT {timestamp_sql("tpep_pickup_datetime")} AS picked, {timestamp_sql("tpep_dropoff_datetime")} AS dropped
    FROM yellow_trips
  ) AS t WHERE dropped > picked
), moments AS (
  SELECT DISTINCT picked AS moment FROM trips UNION SELECT date_trunc('day', picked) FROM trips
), levels AS (
  SELECT moment, (SELECT count(*) FROM trips WHERE picked <= moment) - (SELECT count(*) FROM trips WHERE dropped <= moment) AS level
  FROM moments
)
SELECT moment::DATE AS trip_date, max(level) AS peak_trips, arg_max(moment, (level, -epoch(moment))) AS peak_at
FROM levels GROUP BY trip_date
"""


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's probability of leaving, learned from the other accounts."""
    return churn.churn_scores(clean_accounts(spark, data_dir))


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and report each one's outcome."""
    base = work_path(spark, "ingest_deliveries", data_dir)
    files = spark.read.parquet(table_path(data_dir, "delivered_files"))
    return deliveries.ingest_deliveries(spark, files, f"{base}/raw_files", f"{base}/bronze", f"{base}/raw_table")


def landed_schema_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of each landed delivery, to spot drifting files."""
    base = work_path(spark, "landed_schema_by_month", data_dir)
    return deliveries.land_deliveries(spark, spark.read.parquet(table_path(data_dir, "delivered_files")), f"{base}/raw_files")


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully typed trip table; rows with unreadable text are quarantined beside it."""
    base = work_path(spark, "build_trip_facts", data_dir)
    return trip_facts.build_trip_facts(spark, raw_trips(spark, data_dir), f"{base}/facts", f"{base}/quarantine")


MATERIALIZE_SQL = STAGING_ROWS_SQL
WRITE_PARTITIONED_SQL = STAGING_ROWS_SQL
WRITE_CLUSTERED_SQL = STAGING_ROWS_SQL
BUILD_STAGING_SQL = STAGING_ROWS_SQL
BUILD_MART_SQL = MART_ROWS_SQL

