"""Repairing, refreshing and publishing the layers, on rows made up for the tests."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.operators.models import passengers_by_vendor, stage_trips, to_bronze
from fareline.operators.quality import check_relationships
from fareline.plans.build import build_mart, read_staging
from fareline.plans.publish import publish_models
from fareline.plans.reconcile import reconcile_layers
from fareline.plans.refresh import refresh_models
from fareline.schema import MART_SCHEMA, STAGING_COLUMNS, TRIP_COLUMNS, TRIP_TEXT_SCHEMA
from fareline.sources.bronze import append_bronze, read_bronze
from fareline.sources.layout import read_table, write_clustered
from fareline.sources.raw import load_raw_table, read_landed, scan_source, write_raw_parquet
from tests.helpers import rows_of


def trip(vendor="2", pickup="2024-01-10 08:00:00", passengers="1", flag="N"):
    known = {"VendorID": vendor, "tpep_pickup_datetime": pickup, "passenger_count": passengers, "store_and_fwd_flag": flag}
    return tuple(known.get(c) for c in TRIP_COLUMNS)


def stored_files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_only_faulty_months_are_restored(spark, scratch):
    raw, bronze, table = f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/table"
    months = {
        1: [trip(), trip(), trip("1", None)],
        2: [trip(flag="N"), trip(None, "x")],
        3: [trip(), trip("1")],
        4: [trip(passengers=None, flag="1"), trip()],
        5: [],
    }
    for month, rows in months.items():
        write_raw_parquet(spark.createDataFrame(rows, TRIP_TEXT_SCHEMA), raw, 2024, month)
        batch = read_landed(spark, raw, 2024, month)
        append_bronze(spark, to_bronze(batch), bronze, f"2024-{month:02d}")
        if month != 3:
            load_raw_table(spark, raw, table, 2024, month)
    load_raw_table(spark, raw, table, 2024, 1)
    # As many rows as before, but one value stands in another column.
    append_bronze(spark, to_bronze(spark.createDataFrame([trip(passengers="1", flag=None), trip()], TRIP_TEXT_SCHEMA)), bronze, "2024-04", "replace_month")
    append_bronze(spark, to_bronze(spark.createDataFrame([trip()], TRIP_TEXT_SCHEMA)), bronze, "2024-05")

    before = stored_files(bronze)
    report = [tuple(r) for r in reconcile_layers(spark, raw, bronze, table).orderBy("batch_month").collect()]
    assert report == [
        ("2024-01", 3, 3, 6, True), ("2024-02", 2, 2, 2, False), ("2024-03", 2, 2, 0, True), ("2024-04", 2, 2, 2, True), ("2024-05", 0, 1, 0, True),
    ]
    after = stored_files(bronze)
    assert {f for f in before if "-04" not in f and "-05" not in f} <= {f for f in after if after[f] == before.get(f)}
    everything = spark.createDataFrame([r for rows in months.values() for r in rows], TRIP_TEXT_SCHEMA)
    assert rows_of(scan_source(spark, table)) == rows_of(everything)
    assert rows_of(read_bronze(spark, bronze)) == rows_of(to_bronze(everything))
    again = reconcile_layers(spark, raw, bronze, table)
    assert again.where("repaired").count() == 0
    assert reconcile_layers(spark, f"{scratch}/none", bronze, table).count() == 0


def test_refresh_rewrites_only_the_days_of_the_month(spark, scratch):
    staging, mart = f"{scratch}/staging", f"{scratch}/mart"
    rows = [(*trip(), "2024-01"), (*trip(pickup="2024-01-11 09:00:00"), "2024-01"), (*trip("1", "junk"), "2024-01")]
    new = [(*trip("1"), "2024-02"), (*trip("1", "2024-02-01 00:00:00", "3"), "2024-02"), (*trip("6", None), "2024-02"), (*trip("1"), "2024-02")]
    raw = spark.createDataFrame(rows + new, ", ".join(f"{c} string" for c in (*TRIP_COLUMNS, "batch_month")))
    write_clustered(stage_trips(raw.where("batch_month = '2024-01'")), staging)
    build_mart(spark, staging, mart)
    kept = {f: t for f, t in stored_files(staging).items() if "2024-01-11" in f}
    report = {(str(r[0]), r[1], r[2]) for r in refresh_models(spark, raw, "2024-02", staging, mart).collect()}
    assert report == {("2024-01-10", 1, 3), ("2024-02-01", 0, 1), ("None", 1, 2)}
    for _ in range(2):
        assert kept and kept.items() <= stored_files(staging).items()
        assert rows_of(read_staging(spark, staging)) == rows_of(stage_trips(raw))
        assert rows_of(read_table(spark, mart, MART_SCHEMA)) == rows_of(passengers_by_vendor(stage_trips(raw)))
        again = refresh_models(spark, raw, "2024-02", staging, mart).collect()
        assert len(again) == 3 and all(r.rows_before == r.rows_after for r in again)
    assert refresh_models(spark, raw, "2024-03", staging, mart).count() == 0


def test_models_are_published_by_name(spark, scratch):
    rows = spark.createDataFrame([trip(), trip("1", None, " "), trip("1", "junk", "2.0")], TRIP_TEXT_SCHEMA)
    spark.sql("CREATE SCHEMA IF NOT EXISTS made_up_source")
    rows.write.mode("overwrite").option("path", f"{scratch}/source").saveAsTable("made_up_source.trips")
    for missing in (("made_up_source", "journeys"), ("elsewhere", "trips")):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            publish_models(spark, *missing, "made_up_models", f"{scratch}/models")
    assert not os.path.exists(f"{scratch}/models")
    for _ in range(2):
        found = publish_models(spark, "made_up_source", "trips", "made_up_models", f"{scratch}/models").collect()
        staging = spark.sql(f"SELECT {', '.join(STAGING_COLUMNS)} FROM made_up_models.stg_yellow_taxi")
        assert rows_of(staging) == rows_of(stage_trips(rows))
        assert {tuple(r) for r in spark.sql("SELECT * FROM made_up_models.fct_passengers_by_vendor").collect()} == {(1, 2, 2), (2, 1, 1)}
    assert len(found) == 29
    assert ("src", "passenger_count", 4, "string", 3, 0) in found
    assert ("staging", "pickup_date", 5, "date", 3, 2) in found
    assert ("mart", "total_trips", 3, "bigint", 2, 0) in found


def test_orphans_are_found_whatever_the_keys_hold(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "key long, name string")
    parent = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "key int, name string")
    assert rows_of(check_relationships(child, "key", parent, "key")) == {(2, "b"): 1, (3, None): 1}
    assert check_relationships(child, "key", parent.where(F.lit(False)), "key").count() == 4
    assert check_relationships(child.limit(0), "key", parent, "key").count() == 0
