"""fareline: monthly taxi-trip ELT on Apache Spark.

Monthly CSV files are landed as raw Parquet, typed into a bronze table and
accumulated in a raw table; a daily build derives a keyed staging table
(partitioned by pickup day, clustered by vendor) and a vendor mart, and every
layer is gated by data-quality checks.  Everything is expressed with the
public DataFrame, SQL and Structured Streaming APIs so Catalyst plans it.
"""

__version__ = "0.1.0"
