"""Publishing the models as named tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.columns import select_columns
from fareline.operators.models import passengers_by_vendor, stage_trips
from fareline.schema import MART_COLUMNS, STAGING_COLUMNS, TRIP_COLUMNS
from fareline.sources.layout import day_layout
from fareline.sources.months import join_path

STAGING_TABLE = "stg_yellow_taxi"
MART_TABLE = "fct_passengers_by_vendor"


def table_name(schema: str, table: str) -> str:
    """A quoted two-part name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in (schema, table))


def _columns(layer: str, table: DataFrame) -> list[tuple]:
    """One row for each column, with the table's rows and the column's NULLs, in one scan."""
    counts = table.agg(F.count("*"), *[F.count(F.col(c)) for c in table.columns]).first()
    fields = zip(table.schema.fields, counts[1:], strict=True)
    return [(layer, f.name, place, f.dataType.simpleString(), counts[0], counts[0] - held) for place, (f, held) in enumerate(fields, 1)]


def publish_models(spark: SparkSession, source_schema: str, source_table: str, target_schema: str, location: str) -> DataFrame:
    """Build staging and the mart from a named source and publish them in ``target_schema``.

    The source is found in the catalogue by its schema and name; an unknown one fails
    before anything is written.  The tables ``stg_yellow_taxi`` and
    ``fct_passengers_by_vendor`` are replaced; their files lie below ``location``.

    Returns the columns of the three tables: ``layer``, ``column_name``, ``position``,
    ``column_type``, ``row_count`` and ``null_count``.
    """
    source = select_columns(spark.table(table_name(source_schema, source_table)), TRIP_COLUMNS)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{target_schema.replace('`', '``')}`")
    names = [table_name(target_schema, table) for table in (STAGING_TABLE, MART_TABLE)]
    staged = day_layout(stage_trips(source), "pickup_date", ["vendor_id"]).write.partitionBy("pickup_date")
    staged.mode("overwrite").option("path", join_path(location, STAGING_TABLE)).saveAsTable(names[0])
    staging = select_columns(spark.table(names[0]), STAGING_COLUMNS)
    passengers_by_vendor(staging).write.mode("overwrite").option("path", join_path(location, MART_TABLE)).saveAsTable(names[1])
    mart = select_columns(spark.table(names[1]), MART_COLUMNS)
    found = _columns("src", source) + _columns("staging", staging) + _columns("mart", mart)
    return spark.createDataFrame(found, "layer string, column_name string, position bigint, column_type string, row_count bigint, null_count bigint")
