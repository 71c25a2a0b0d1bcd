"""Building the typed trip table and its quarantine."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.facts import type_trips
from fareline.sources.layout import read_table


def build_trip_facts(spark: SparkSession, trips: DataFrame, facts_path: str, quarantine_path: str) -> DataFrame:
    """Write typed trips and quarantined rows, replacing both tables, and read the trips back."""
    facts, quarantine = type_trips(trips)
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [pool.submit(rows.write.mode("overwrite").parquet, path) for rows, path in ((facts, facts_path), (quarantine, quarantine_path))]
        for done in writes:
            done.result()
    return read_table(spark, facts_path, facts.schema)
