"""A stream of delivered files that corrects the bronze table of monthly ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.models import to_bronze
from fareline.plans.deliveries import accepted_rows, latest_by_month
from fareline.schema import BATCH_MONTH
from fareline.sources.bronze import read_bronze
from fareline.sources.delivered import store_records
from fareline.sources.folders import own_folder
from fareline.sources.ledger import finished_months, record_months
from fareline.sources.tables import ensure_compatible, write_months
from fareline.streaming.files import run_available

DELIVERY_SCHEMA = "file_id bigint, file_name string, content string"


def correct_months(spark: SparkSession, files: DataFrame, bronze_path: str, ledger_path: str) -> None:
    """Replace the month of every accepted file in bronze, unless a later file has already done so.

    The ledger is written last, so repeating the same files after a stop at any
    point leaves the same table.
    """
    with own_folder(spark, ledger_path) as folder:
        records, found = store_records(spark, files, f"{folder}/records")
        done = {month: int(origin) for month, origin in finished_months(spark, ledger_path).items()}
        latest = latest_by_month([file for file in found if file.accepted])
        latest = {month: file for month, file in latest.items() if file.file_id >= done.get(month, file.file_id)}
        if latest:
            rows = to_bronze(accepted_rows(spark, records, list(latest.values())), keep=[BATCH_MONTH])
            ensure_compatible(spark, rows, bronze_path)
            write_months(rows, bronze_path, "replace_month", [month for month, file in latest.items() if not file.records])
            record_months(spark, ledger_path, {month: str(file.file_id) for month, file in latest.items()})


def stream_corrections(
    spark: SparkSession, inbox: str, bronze_path: str, checkpoint: str, ledger_path: str, max_files_per_trigger: int | None = None, timeout_seconds: float | None = None
) -> DataFrame:
    """Apply newly delivered files to the bronze table that monthly ingestion fills.

    ``inbox`` holds Parquet files with ``file_id``, ``file_name`` and the ``content`` of
    one CSV file in each row.  Damaged and drifting files leave their month as it is,
    one with a header only empties it, and of several accepted files of a month the
    one with the highest id stays.  A batch that a stop interrupts is applied again
    and changes nothing twice.  Returns bronze with its ``batch_month``.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(inbox)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda files, _: correct_months(files.sparkSession, files, bronze_path, ledger_path))
    )
    run_available(writer, timeout_seconds)
    return read_bronze(spark, bronze_path, with_month=True)
