"""File-folder streams: each published file is processed exactly once.

Both jobs read a folder with a fixed schema, keep their progress in a
checkpoint folder and run with ``availableNow``: every file published since
the last run is processed, then the query stops.  A restart resumes from
the checkpoint, so finished files are skipped and a run with no new file
adds nothing.  Published files must never change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.models import to_bronze
from fareline.schema import ACCOUNT_SCHEMA, BATCH_MONTH, TRIP_TEXT_SCHEMA, text_schema
from fareline.sources.bronze import read_bronze
from fareline.sources.delimited import DELIMITED_OPTIONS, read_delimited
from fareline.sources.monthly_csv import TRIP_CSV_OPTIONS
from fareline.sources.months import FILE_MONTH_REGEX
from fareline.sources.tables import stored_schema, written_by_stream


def run_available(writer, timeout_seconds: float | None) -> None:
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()


def consume_new_files(
    spark: SparkSession,
    inbox: str,
    outbox: str,
    checkpoint: str,
    schema: T.StructType = ACCOUNT_SCHEMA,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_schema: T.StructType | None = None,
) -> DataFrame:
    """Copy every newly published ``;``-separated file from ``inbox`` to ``outbox``.

    Fields are copied as text with the header; the file sink's commit log
    makes each file's rows appear exactly once.  ``transform``, if given,
    is applied to the text rows on the way (it must be a row-wise
    DataFrame transform, such as a projection or a filter), and
    ``output_schema`` then describes what it writes.  Returns everything in
    the outbox read back with ``output_schema`` (default ``schema``).
    """
    as_text = text_schema([f.name for f in schema.fields])
    reader = (
        spark.readStream.options(**DELIMITED_OPTIONS)
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .schema(as_text)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(inbox)
    if transform is not None:
        rows = transform(rows)
    writer = (
        rows.writeStream.format("csv")
        .options(**DELIMITED_OPTIONS)
        .option("path", outbox)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, timeout_seconds)
    return read_delimited(spark, outbox, output_schema or schema)


def stream_trips_to_bronze(
    spark: SparkSession,
    inbox: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Type each newly published monthly trip file and add it to bronze.

    The folder is read with the fixed text schema of the nineteen trip
    columns (header names are checked), typed as bronze, and tagged with
    the batch month from the file name.  A month may arrive in several files
    and at different times.  The file sink's log makes each file's rows appear
    exactly once, also after a restart, so only this stream may write the
    table: one written by monthly ingestion is refused.  A damaged line stops
    the stream.  Returns the table read back with ``batch_month``.
    """
    if not written_by_stream(spark, bronze_path) and stored_schema(spark, bronze_path) is not None:
        raise ValueError(f"table {bronze_path} is not written by a stream; give the stream a table of its own")
    reader = (
        spark.readStream.options(**TRIP_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("columnPruning", "false")  # a line is only checked whole if all its fields are read
        .option("recursiveFileLookup", "true")
        .schema(TRIP_TEXT_SCHEMA)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    text = reader.csv(inbox).withColumn(
        BATCH_MONTH, F.regexp_extract(F.col("_metadata.file_path"), FILE_MONTH_REGEX, 1)
    )
    typed = to_bronze(text, keep=[BATCH_MONTH])

    writer = (
        typed.writeStream.format("parquet")
        .partitionBy(BATCH_MONTH)
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, timeout_seconds)
    return read_bronze(spark, bronze_path, with_month=True)
