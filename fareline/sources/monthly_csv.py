"""Reading the delivered monthly trip CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.columns import require_columns
from fareline.schema import BRONZE_SOURCE_COLUMNS, TRIP_COLUMNS
from fareline.sources.months import join_path, month_file

# RFC 4180 style: quotes doubled inside quoted fields, text kept exactly
# (no trimming), an empty field is NULL.  A line with more or fewer fields
# than the header fails the read instead of being cut or filled.
TRIP_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def month_csv_path(csv_dir: str, year: int, month: int) -> str:
    """Path of a month's delivered file: ``{csv_dir}/yellow_tripdata_YYYY-MM.csv``."""
    return join_path(csv_dir, month_file(year, month, ".csv"))


def order_trip_columns(df: DataFrame) -> DataFrame:
    """The known trip columns in file order first, then any extra columns."""
    known = [c for c in TRIP_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in TRIP_COLUMNS]
    return df.select(*known, *extra)


def read_trip_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read one delivered trip file (or a folder of its parts) as text.

    Columns are named by the file's header and then put in the canonical
    order by name, so a file with reordered columns gives the same rows;
    extra columns pass through at the end.  Every field stays a string.
    ``multi_line`` is only needed when quoted fields hold line breaks; it
    makes each file a single split, so it is off by default to keep large
    files splittable across tasks.
    """
    reader = spark.read.options(**TRIP_CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    return order_trip_columns(reader.csv(path))


def scan_monthly_csv(
    spark: SparkSession, csv_dir: str, year: int, month: int, multi_line: bool = False
) -> DataFrame:
    """Read the month's file ``yellow_tripdata_YYYY-MM.csv`` from ``csv_dir``.

    A month outside 1-12 or a missing file is an error (raised now, before
    anything is written).
    """
    return read_trip_csv(spark, month_csv_path(csv_dir, year, month), multi_line)


def require_bronze_source(df: DataFrame) -> None:
    """A monthly batch must have the five columns bronze is built from."""
    require_columns(df, BRONZE_SOURCE_COLUMNS, "monthly trip file")
