"""Backfills and streams that are stopped and resumed, on files made up for the tests."""

import os

import pytest

import fareline.streaming.deliveries as deliveries
from fareline.plans.ingest import IngestPaths, ingest_month
from fareline.plans.resume import resume_backfill
from fareline.schema import TRIP_COLUMNS
from fareline.sources.bronze import read_bronze
from fareline.sources.raw import read_landed
from fareline.streaming.deliveries import stream_corrections


def record(pickup="2024-01-10 08:00:00"):
    return ",".join({"VendorID": "2", "tpep_pickup_datetime": pickup}.get(c, "") for c in TRIP_COLUMNS)


def write(folder, month, *records):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/yellow_tripdata_2024-{month:02d}.csv", "w") as file:
        file.write("\n".join([",".join(TRIP_COLUMNS), *records]) + "\n")


def months_on_disk(path):
    return {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("batch_month")}


def test_backfill_takes_up_only_open_and_changed_months(spark, scratch):
    paths = IngestPaths(f"{scratch}/csv", f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/table")

    def resume():
        return [tuple(r)[1:] for r in resume_backfill(spark, paths, f"{scratch}/ledger", "2024-01", "2024-03").orderBy("batch_month").collect()]

    for month in (1, 2, 3):
        write(paths.csv_dir, month, *[record()] * month)
    ingest_month(spark, paths, 2024, 3)
    assert resume() == [("loaded", 1, 1), ("loaded", 2, 2), ("loaded", 3, 3)]
    kept = months_on_disk(paths.bronze_path)
    write(paths.csv_dir, 1, record(), record("2024-01-11 08:00:00"))
    write(paths.csv_dir, 2, record(), record(), record() + ",more")
    assert resume() == [("loaded", 2, 2), ("refused", 2, 2), ("skipped", 3, 3)]
    assert {m for m, files in months_on_disk(paths.bronze_path).items() if files == kept[m]} == {"batch_month=2024-02", "batch_month=2024-03"}
    assert read_landed(spark, paths.raw_prefix, 2024, 2).count() == 2
    assert resume() == [("skipped", 2, 2), ("refused", 2, 2), ("skipped", 3, 3)]
    write(paths.csv_dir, 2)
    assert resume() == [("skipped", 2, 2), ("loaded", 0, 0), ("skipped", 3, 3)]


def test_stream_corrects_ingested_months_once(spark, scratch, monkeypatch):
    paths = IngestPaths(f"{scratch}/csv", f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/table")
    for month in (1, 2):
        write(paths.csv_dir, month, *[record()] * 5)
        ingest_month(spark, paths, 2024, month)

    def publish(*files):
        rows = [(i, f"yellow_tripdata_2024-{month:02d}.csv", "\n".join([",".join(TRIP_COLUMNS), *records])) for i, month, records in files]
        spark.createDataFrame(rows, deliveries.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")

    def stream():
        bronze = stream_corrections(spark, f"{scratch}/inbox", paths.bronze_path, f"{scratch}/progress", f"{scratch}/ledger", max_files_per_trigger=1)
        return {r["batch_month"]: r["count"] for r in bronze.groupBy("batch_month").count().collect()}

    publish((7, 1, [record()] * 2), (8, 2, [record() + ",more"]), (9, 3, [record()]))
    assert stream() == {"2024-01": 2, "2024-02": 5, "2024-03": 1}
    publish((6, 1, [record()] * 9), (10, 3, [record()] * 4))

    def stopped(*_):
        raise RuntimeError("stopped before the months were recorded")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped before"):
        patch.setattr(deliveries, "record_months", stopped)
        stream()
    for _ in range(2):
        assert stream() == {"2024-01": 2, "2024-02": 5, "2024-03": 4}
    assert read_bronze(spark, paths.bronze_path).count() == 11
