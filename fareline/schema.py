"""Column names, renames and table schemas shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen trip columns of a monthly file, in file order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Snake-case names of the five columns that bronze and staging carry over.
RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passenger_count",
    "store_and_fwd_flag": "store_and_fwd_flag",
}

# Source columns a monthly file must have so bronze can be built from it.
BRONZE_SOURCE_COLUMNS = tuple(RENAMES)

# Column that stores a table's batch month (yyyy-MM of the source file).
BATCH_MONTH = "batch_month"

# Columns that only record where a stored raw row came from.
RAW_STORAGE_COLUMNS = (BATCH_MONTH, "source_file")

TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
    ]
)
STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

MART_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("total_trips", T.LongType()),
    ]
)
MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)

CHECK_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

INGEST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_month", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("bronze_rows", T.LongType()),
        T.StructField("raw_rows", T.LongType()),
    ]
)

# The semicolon-separated account export.
ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("surname", T.StringType()),
        T.StructField("credit_score", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("tenure", T.LongType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("num_products", T.LongType()),
        T.StructField("has_card", T.LongType()),
        T.StructField("is_active", T.LongType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("churned", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return ``schema`` with one more nullable field appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


def text_schema(columns) -> T.StructType:
    """A schema of nullable string columns with the given names."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
