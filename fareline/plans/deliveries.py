"""Ingestion of delivered files: each is accepted or refused as a whole.

Files arrive in the order of their ids, and a later file of a month replaces an
earlier one.  Everything about a file is known before a table changes, so a
damaged or drifting file changes none, and a rerun leaves the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.models import to_bronze
from fareline.schema import BATCH_MONTH, TRIP_COLUMNS
from fareline.sources.delivered import DeliveredFile, columns_by_name, store_records
from fareline.sources.folders import own_folder
from fareline.sources.months import parse_month
from fareline.sources.raw import raw_parquet_path, write_raw_parquet
from fareline.sources.tables import ensure_compatible, write_months

PARALLEL_LANDINGS = 4


def latest_by_month(files: list[DeliveredFile]) -> dict[str, DeliveredFile]:
    """The last delivered of the given files for each month."""
    return {file.batch_month: file for file in sorted(files, key=lambda file: file.file_id)}


def _land(records: DataFrame, files: list[DeliveredFile], raw_prefix: str) -> dict[str, DeliveredFile]:
    """Land the last readable file of each month under its own column names."""
    landed = latest_by_month([file for file in files if file.readable])

    def land(file: DeliveredFile) -> None:
        rows = records.where((F.col("file_id") == file.file_id) & (F.col("place") > 0))
        write_raw_parquet(rows.select(*columns_by_name(file.header, file.header)), raw_prefix, *parse_month(file.batch_month))

    with ThreadPoolExecutor(max_workers=PARALLEL_LANDINGS) as pool:
        list(pool.map(land, landed.values()))
    return landed


def accepted_rows(spark: SparkSession, records: DataFrame, files: list[DeliveredFile]) -> DataFrame:
    """The trips of accepted files as text, with their ``batch_month``."""
    places = [(file.file_id, file.batch_month, [file.header.index(c) for c in TRIP_COLUMNS]) for file in files]
    about = spark.createDataFrame(places, f"file_id bigint, {BATCH_MONTH} string, places array<int>")
    trips = records.where(F.col("place") > 0).join(F.broadcast(about), "file_id")
    return trips.select(*[F.get("fields", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(TRIP_COLUMNS)], BATCH_MONTH)


def ingest_deliveries(spark: SparkSession, files: DataFrame, raw_prefix: str, bronze_path: str, raw_table_path: str) -> DataFrame:
    """Ingest delivered trip files and report the outcome of each.

    ``files`` has ``file_id``, ``file_name`` and ``content``, the whole text of one
    CSV file in each row.  A file with a record longer than its header lands nothing.  Any other lands
    as its month's raw Parquet.  If its columns are exactly the nineteen trip
    columns, in any order, it also replaces its month in bronze and in the raw
    table; a file with a header only empties the month.

    Returns ``(file_id, batch_month, status, records)``: ``refused``, ``replaced``
    when a later accepted file has the same month, or ``loaded``.
    """
    with own_folder(spark, raw_prefix) as folder:
        records, found = store_records(spark, files, f"{folder}/records")
        loaded = latest_by_month([file for file in found if file.accepted])
        trips = accepted_rows(spark, records, list(loaded.values()))
        bronze = to_bronze(trips, keep=[BATCH_MONTH])
        ensure_compatible(spark, trips, raw_table_path)
        ensure_compatible(spark, bronze, bronze_path)
        _land(records, found, raw_prefix)
        if loaded:
            empty = [month for month, file in loaded.items() if not file.records]
            with ThreadPoolExecutor(max_workers=2) as pool:
                writes = [pool.submit(write_months, rows, path, "replace_month", empty) for rows, path in ((bronze, bronze_path), (trips, raw_table_path))]
                for done in writes:
                    done.result()

    def status(file: DeliveredFile) -> str:
        if not file.accepted:
            return "refused"
        return "loaded" if loaded[file.batch_month] == file else "replaced"

    report = [(file.file_id, file.batch_month, status(file), file.records if file.accepted else None) for file in found]
    return spark.createDataFrame(report, f"file_id bigint, {BATCH_MONTH} string, status string, records bigint")


def landed_schemas(spark: SparkSession, raw_prefix: str, months: list[str]) -> DataFrame:
    """Names and types of every landed month's columns, read from the landed files themselves.

    ``drifts`` tells whether the month's names are others than the trip columns, whatever their order.
    """

    def columns(month: str) -> list[tuple]:
        fields = spark.read.parquet(raw_parquet_path(raw_prefix, *parse_month(month))).schema.fields
        drifts = sorted(f.name for f in fields) != sorted(TRIP_COLUMNS)
        return [(month, place, f.name, f.dataType.simpleString(), drifts) for place, f in enumerate(fields, 1)]

    with ThreadPoolExecutor(max_workers=PARALLEL_LANDINGS) as pool:
        rows = [row for part in pool.map(columns, months) for row in part]
    return spark.createDataFrame(rows, f"{BATCH_MONTH} string, position bigint, column_name string, column_type string, drifts boolean")


def land_deliveries(spark: SparkSession, files: DataFrame, raw_prefix: str) -> DataFrame:
    """Land delivered files as raw Parquet, drifting ones too, and list the landed columns."""
    with own_folder(spark, raw_prefix) as folder:
        records, found = store_records(spark, files, f"{folder}/records")
        landed = _land(records, found, raw_prefix)
    return landed_schemas(spark, raw_prefix, sorted(landed))
