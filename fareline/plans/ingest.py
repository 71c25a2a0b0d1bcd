"""Monthly ingestion: CSV -> raw Parquet landing -> bronze and raw tables.

One month (:func:`ingest_month`) or an inclusive range of months
(:func:`backfill_months`) is read from the delivered CSV files, landed
unchanged as Parquet under fixed monthly names, typed into bronze and
appended to the raw table.  The default ``replace_month`` mode swaps whole
month partitions, so any rerun, also after a stop part-way, leaves the same
tables; ``append`` reproduces plain appends, where a retry duplicates the
month.

Every check that can fail (month range, missing file, missing columns,
schema drift against the stored tables) runs before the first write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.models import to_bronze
from fareline.schema import BATCH_MONTH, BRONZE_SCHEMA, INGEST_REPORT_SCHEMA
from fareline.sources.monthly_csv import require_bronze_source, scan_monthly_csv
from fareline.sources.months import batch_month, month_range, parse_month
from fareline.sources.raw import read_landed_months, write_raw_parquet
from fareline.sources.tables import SchemaMismatch, ensure_compatible, month_row_counts, write_months


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingestion reads and writes.

    ``csv_dir`` holds the delivered ``yellow_tripdata_YYYY-MM.csv`` files,
    ``raw_prefix`` receives the landed ``.parquet`` files, and the two
    tables are month-partitioned Parquet tables.
    """

    csv_dir: str
    raw_prefix: str
    bronze_path: str
    raw_table_path: str


@dataclass(frozen=True)
class MonthCounts:
    batch_month: str
    rows_read: int
    rows_appended: int
    bronze_rows: int
    raw_rows: int


def _same_shape(batches: dict[str, DataFrame], what: str) -> None:
    shapes = {m: [(f.name, f.dataType.simpleString()) for f in df.schema.fields] for m, df in batches.items()}
    first_month, first = next(iter(shapes.items()))
    for month, shape in shapes.items():
        if shape != first:
            raise SchemaMismatch(f"{what} of {month} has columns {shape}, {first_month} has {first}")


# Monthly header reads and landing jobs submitted at the same time.
PARALLEL_LANDINGS = 4

# Error condition of a line with more or fewer fields than its header.
DAMAGED_RECORD = "MALFORMED_RECORD_IN_PARSING"


def _ingest(
    spark: SparkSession,
    paths: IngestPaths,
    months: list[str],
    mode: str,
    multi_line: bool = False,
    parallel_landings: int = PARALLEL_LANDINGS,
    skip_damaged: bool = False,
) -> list[MonthCounts]:
    # Read every file's header first (binding columns by name needs one small
    # job per file, run a few at a time): a bad month, a missing file or a
    # missing column fails here, before anything is written.
    def scan(month: str) -> DataFrame:
        year, mon = parse_month(month)
        trips = scan_monthly_csv(spark, paths.csv_dir, year, mon, multi_line)
        require_bronze_source(trips)
        return trips

    workers = max(1, min(parallel_landings, len(months)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        files = dict(zip(months, pool.map(scan, months)))
    _same_shape(files, "file")

    # Schema checks against both stored tables, before any write.
    sample_month, sample = next(iter(files.items()))
    raw_shape = sample.withColumn(BATCH_MONTH, F.lit(sample_month))
    ensure_compatible(spark, raw_shape, paths.raw_table_path)
    ensure_compatible(spark, to_bronze(raw_shape, keep=[BATCH_MONTH]), paths.bronze_path)

    # Land each month under its fixed name, counting the rows read.  Each
    # month needs its own output path, hence its own job; the jobs are
    # independent, so a few are submitted at once to keep the cluster busy.
    def land(month: str) -> int | None:
        year, mon = parse_month(month)
        seen = Observation(f"read_{month}")
        try:
            write_raw_parquet(files[month].observe(seen, F.count(F.lit(1)).alias("rows")), paths.raw_prefix, year, mon)
        except (PySparkException, Py4JJavaError) as error:
            if skip_damaged and DAMAGED_RECORD in str(error):
                return None
            raise
        return int(seen.get.get("rows", 0))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows_read = dict(zip(months, pool.map(land, months)))
    months = [m for m in months if rows_read[m] is not None]
    if not months:
        return []

    # Bronze and the raw table for all months, one job each, from the landings.
    landed = read_landed_months(spark, paths.raw_prefix, months, sample.schema)
    empty = [m for m in months if rows_read[m] == 0]
    bronze = to_bronze(landed, keep=[BATCH_MONTH])
    # Only an append leaves a month's earlier rows in place.
    earlier = month_row_counts(spark, paths.bronze_path, BRONZE_SCHEMA, months) if mode == "append" else {}

    # The two tables are independent, so their writes (and then their counts)
    # are submitted together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(write_months, bronze, paths.bronze_path, mode, empty),
            pool.submit(write_months, landed, paths.raw_table_path, mode, empty),
        ]
        for done in writes:
            done.result()
        counted = [
            pool.submit(month_row_counts, spark, paths.bronze_path, BRONZE_SCHEMA, months),
            pool.submit(month_row_counts, spark, paths.raw_table_path, T.StructType([]), months),
        ]
        bronze_rows, raw_rows = (c.result() for c in counted)
    return [
        MonthCounts(m, rows_read[m], bronze_rows[m] - earlier.get(m, 0), bronze_rows[m], raw_rows[m])
        for m in months
    ]


def _report(spark: SparkSession, counts: list[MonthCounts]) -> DataFrame:
    return spark.createDataFrame(
        [(c.batch_month, c.rows_read, c.bronze_rows, c.raw_rows) for c in counts], INGEST_REPORT_SCHEMA
    )


def ingest_month(
    spark: SparkSession, paths: IngestPaths, year: int, month: int, mode: str = "replace_month", multi_line: bool = False
) -> DataFrame:
    """Ingest one month and report ``(batch_month, rows_read, bronze_rows, raw_rows)``.

    Lands ``yellow_tripdata_YYYY-MM.parquet`` (replacing an earlier
    landing), then writes the month to bronze (typed) and to the raw table
    (text as read).  ``bronze_rows`` and ``raw_rows`` are the month's stored
    rows after the run (``multi_line`` reads quoted fields that hold line
    breaks; a damaged line fails the run before bronze or the raw table
    changes): with ``replace_month`` both equal ``rows_read``
    whatever ran before; with ``append`` a repeated run adds the month again.
    """
    return _report(spark, _ingest(spark, paths, [batch_month(year, month)], mode, multi_line))


def ingest_readable_months(spark: SparkSession, paths: IngestPaths, months: list[str]) -> list[str]:
    """Replace the given months and return those ingested.

    A month whose file is damaged is left out; its landing and tables stay as they are.
    """
    return [counts.batch_month for counts in _ingest(spark, paths, months, "replace_month", skip_damaged=True)]


def backfill_months(
    spark: SparkSession,
    paths: IngestPaths,
    first_month: str = "2024-01",
    last_month: str = "2024-12",
    mode: str = "replace_month",
    multi_line: bool = False,
) -> DataFrame:
    """Ingest every month from ``first_month`` to ``last_month`` inclusive.

    Each month is landed under its fixed name; bronze and the raw table are
    then written for the whole range in one job each, replacing only the
    range's months.  A month whose file has only a header becomes empty and
    is reported with zeros.  Rerunning gives the same tables.
    """
    return _report(spark, _ingest(spark, paths, month_range(first_month, last_month), mode, multi_line))


def ingest_row_counts(
    spark: SparkSession,
    paths: IngestPaths,
    first_month: str = "2024-01",
    last_month: str = "2024-12",
    mode: str = "replace_month",
    multi_line: bool = False,
) -> DataFrame:
    """Ingest a month range and report rows read and rows appended to bronze per month.

    ``rows_read`` is observed while landing each file; ``rows_appended`` is
    the month's growth in bronze.  Typing drops no row, so they are equal.
    """
    counts = _ingest(spark, paths, month_range(first_month, last_month), mode, multi_line)
    return spark.createDataFrame(
        [(c.batch_month, c.rows_read, c.rows_appended) for c in counts],
        "batch_month string, rows_read bigint, rows_appended bigint",
    )
