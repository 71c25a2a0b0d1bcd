"""Monthly ingestion on small CSV files the tests write themselves."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from fareline.plans.ingest import IngestPaths, backfill_months, ingest_month, ingest_row_counts
from fareline.schema import TRIP_COLUMNS
from fareline.sources.bronze import append_bronze, read_bronze, replay_bronze_from_raw
from fareline.sources.monthly_csv import scan_monthly_csv
from fareline.sources.raw import load_raw_table, scan_source, write_raw_parquet
from fareline.sources.tables import SchemaMismatch, write_months
from fareline.operators.models import to_bronze

HEADER = ",".join(TRIP_COLUMNS)


def trip_line(vendor="2", pickup="2024-03-05 10:00:00", dropoff="2024-03-05 10:20:00", passengers="1.0", flag="N", fare="12.5"):
    fields = {c: "" for c in TRIP_COLUMNS}
    fields.update(
        VendorID=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
        passenger_count=passengers, store_and_fwd_flag=flag, fare_amount=fare,
    )
    return ",".join(fields[c] for c in TRIP_COLUMNS)


def write_file(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")


# Trip lines made up for the test, with the dirt real monthly files carry.
MARCH = [
    trip_line(),
    trip_line(),  # an exact repeat, as a retried load leaves it
    trip_line(vendor=" 2", passengers="", flag=""),
    trip_line(vendor="NA", pickup="2024-02-30 00:00:00", dropoff='"1,2"'),
    trip_line(vendor="2.0", pickup="2024-02-28 23:59:00", passengers="-1.0", flag="y"),
    trip_line(vendor="1", pickup=" 2024-03-31 23:00:00 ", dropoff='"say ""hi"""'),
]


@pytest.fixture()
def files(scratch):
    csv_dir = os.path.join(scratch, "csv")
    write_file(csv_dir, "yellow_tripdata_2024-03.csv", MARCH)
    write_file(csv_dir, "yellow_tripdata_2024-04.csv", [trip_line(pickup="2024-04-02 08:00:00")] * 3)
    return IngestPaths(
        csv_dir=csv_dir,
        raw_prefix=os.path.join(scratch, "raw_files"),
        bronze_path=os.path.join(scratch, "bronze"),
        raw_table_path=os.path.join(scratch, "raw_table"),
    )


def test_scan_keeps_text_exactly(spark, files):
    rows = scan_monthly_csv(spark, files.csv_dir, 2024, 3).collect()
    assert len(rows) == len(MARCH)
    texts = {r.tpep_dropoff_datetime for r in rows}
    assert {"1,2", 'say "hi"'} <= texts
    assert {r.VendorID for r in rows} == {"2", " 2", "NA", "2.0", "1"}
    assert " 2024-03-31 23:00:00 " in {r.tpep_pickup_datetime for r in rows}
    assert any(r.passenger_count is None for r in rows)


def test_scan_binds_by_header_name(spark, scratch):
    reordered = list(reversed(TRIP_COLUMNS)) + ["extra_col"]
    line = dict(zip(TRIP_COLUMNS, trip_line().split(",")))
    line["extra_col"] = "z"
    write_file(scratch, "yellow_tripdata_2024-05.csv", [",".join(line[c] for c in reordered)], header=",".join(reordered))
    df = scan_monthly_csv(spark, scratch, 2024, 5)
    assert df.columns == list(TRIP_COLUMNS) + ["extra_col"]
    r = df.first()
    assert (r.VendorID, r.passenger_count, r.extra_col) == ("2", "1.0", "z")


@pytest.mark.parametrize("month", [0, 13])
def test_month_out_of_range(spark, files, month):
    with pytest.raises(ValueError):
        ingest_month(spark, files, 2024, month)


def test_missing_file_fails_before_writing(spark, files):
    with pytest.raises(AnalysisException):
        ingest_month(spark, files, 2024, 7)
    assert not os.path.exists(files.bronze_path) and not os.path.exists(files.raw_prefix)


def test_missing_bronze_column_fails(spark, files):
    header = ",".join(c for c in TRIP_COLUMNS if c != "store_and_fwd_flag")
    write_file(files.csv_dir, "yellow_tripdata_2024-06.csv", ["1"], header=header)
    with pytest.raises(ValueError):
        ingest_month(spark, files, 2024, 6)


def test_replace_month_is_rerunnable(spark, files):
    first = ingest_month(spark, files, 2024, 3).first()
    assert (first.batch_month, first.rows_read, first.bronze_rows, first.raw_rows) == ("2024-03", 6, 6, 6)
    again = ingest_month(spark, files, 2024, 3).first()
    assert (again.bronze_rows, again.raw_rows) == (6, 6)
    ingest_month(spark, files, 2024, 4)
    bronze = read_bronze(spark, files.bronze_path, with_month=True)
    assert bronze.count() == 9
    assert {r.batch_month for r in bronze.collect()} == {"2024-03", "2024-04"}
    # Late rows keep their file's month, never the pickup's.
    assert bronze.where("pickup_date = DATE'2024-02-28'").first().batch_month == "2024-03"
    assert os.path.isdir(os.path.join(files.raw_prefix, "yellow_tripdata_2024-03.parquet"))


def test_append_mode_duplicates_a_retried_month(spark, files):
    ingest_month(spark, files, 2024, 3, mode="append")
    report = ingest_month(spark, files, 2024, 3, mode="append").first()
    assert (report.rows_read, report.bronze_rows, report.raw_rows) == (6, 12, 12)
    assert spark.read.parquet(files.raw_prefix + "/yellow_tripdata_2024-03.parquet").count() == 6


def test_bronze_typing(spark, files):
    ingest_month(spark, files, 2024, 3)
    rows = read_bronze(spark, files.bronze_path).collect()
    assert sorted((r.vendor_id is None, r.vendor_id or 0) for r in rows) == sorted(
        [(False, 2), (False, 2), (False, 2), (True, 0), (False, 2), (False, 1)]
    )
    assert sum(r.pickup_datetime is None for r in rows) == 1
    assert sum(r.passenger_count == -1 for r in rows) == 1


def test_schema_drift_is_refused(spark, files, scratch):
    ingest_month(spark, files, 2024, 3)
    drifted = spark.createDataFrame([(1, "x")], "vendor_id long, other string")
    with pytest.raises(SchemaMismatch):
        append_bronze(spark, drifted.selectExpr("vendor_id", "CAST(NULL AS timestamp_ntz) AS pickup_datetime",
                                                "CAST(NULL AS timestamp_ntz) AS dropoff_datetime",
                                                "CAST(NULL AS int) AS passenger_count",
                                                "other AS store_and_fwd_flag", "CAST(NULL AS date) AS pickup_date"),
                      files.bronze_path, "2024-09")
    assert read_bronze(spark, files.bronze_path).count() == 6


def test_append_bronze_creates_then_appends(spark, files, scratch):
    path = os.path.join(scratch, "bronze_only")
    march = to_bronze(scan_monthly_csv(spark, files.csv_dir, 2024, 3))
    append_bronze(spark, march, path, "2024-03")
    append_bronze(spark, march, path, "2024-03")
    assert read_bronze(spark, path).count() == 12
    append_bronze(spark, march, path, "2024-03", mode="replace_month")
    assert read_bronze(spark, path).count() == 6


def test_load_raw_table_appends_and_checks(spark, files, scratch):
    rows = scan_monthly_csv(spark, files.csv_dir, 2024, 3)
    write_raw_parquet(rows, files.raw_prefix, 2024, 3)
    write_raw_parquet(rows, files.raw_prefix, 2024, 3)
    table = load_raw_table(spark, files.raw_prefix, files.raw_table_path, 2024, 3)
    assert table.count() == 6 and table.columns == list(TRIP_COLUMNS)
    assert load_raw_table(spark, files.raw_prefix, files.raw_table_path, 2024, 3).count() == 12
    odd = spark.createDataFrame([("1",)], "VendorID string")
    write_raw_parquet(odd, files.raw_prefix, 2024, 4)
    with pytest.raises(SchemaMismatch):
        load_raw_table(spark, files.raw_prefix, files.raw_table_path, 2024, 4)
    assert scan_source(spark, files.raw_table_path).count() == 12


def test_backfill_range_rerun_and_header_only(spark, files):
    report = {r.batch_month: r for r in backfill_months(spark, files, "2024-03", "2024-04").collect()}
    assert (report["2024-03"].rows_read, report["2024-04"].bronze_rows) == (6, 3)
    write_file(files.csv_dir, "yellow_tripdata_2024-04.csv", [])
    report = {r.batch_month: r for r in backfill_months(spark, files, "2024-03", "2024-04").collect()}
    assert (report["2024-04"].rows_read, report["2024-04"].bronze_rows, report["2024-04"].raw_rows) == (0, 0, 0)
    assert (report["2024-03"].bronze_rows, report["2024-03"].raw_rows) == (6, 6)
    assert read_bronze(spark, files.bronze_path).count() == 6


def test_backfill_missing_month_is_an_error(spark, files):
    with pytest.raises(AnalysisException):
        backfill_months(spark, files, "2024-03", "2024-05")


def test_row_counts(spark, files):
    rows = {r.batch_month: (r.rows_read, r.rows_appended) for r in ingest_row_counts(spark, files, "2024-03", "2024-04").collect()}
    assert rows == {"2024-03": (6, 6), "2024-04": (3, 3)}


def test_replay_rebuilds_bronze(spark, files):
    backfill_months(spark, files, "2024-03", "2024-04")
    before = sorted(map(tuple, read_bronze(spark, files.bronze_path, with_month=True).collect()), key=str)
    replayed = replay_bronze_from_raw(spark, files.raw_prefix, files.bronze_path)
    assert sorted(map(tuple, replayed.collect()), key=str) == before
    assert replay_bronze_from_raw(spark, files.raw_prefix, files.bronze_path).count() == 9


def test_backfill_reads_reordered_file_by_name(spark, files):
    reordered = list(reversed(TRIP_COLUMNS))
    lines = []
    for line in [trip_line(pickup="2024-04-02 08:00:00")] * 3:
        fields = dict(zip(TRIP_COLUMNS, line.split(",")))
        lines.append(",".join(fields[c] for c in reordered))
    write_file(files.csv_dir, "yellow_tripdata_2024-04.csv", lines, header=",".join(reordered))
    backfill_months(spark, files, "2024-03", "2024-04")
    april = read_bronze(spark, files.bronze_path, with_month=True).where("batch_month = '2024-04'").collect()
    assert len(april) == 3 and {(r.vendor_id, r.passenger_count, r.store_and_fwd_flag) for r in april} == {(2, 1, "N")}


def test_backfill_equals_months_ingested_one_by_one(spark, files, scratch):
    one_by_one = IngestPaths(files.csv_dir, *(os.path.join(scratch, d) for d in ("rf2", "b2", "rt2")))
    for month in (3, 4):
        ingest_month(spark, one_by_one, 2024, month)
    backfill_months(spark, files, "2024-03", "2024-04")
    for a, b in ((files.bronze_path, one_by_one.bronze_path),):
        left = sorted(map(tuple, read_bronze(spark, a, with_month=True).collect()), key=str)
        right = sorted(map(tuple, read_bronze(spark, b, with_month=True).collect()), key=str)
        assert left == right
    assert sorted(map(tuple, scan_source(spark, files.raw_table_path).collect()), key=str) == sorted(
        map(tuple, scan_source(spark, one_by_one.raw_table_path).collect()), key=str
    )


@pytest.mark.parametrize("mode", ["append", "replace_month"])
def test_months_are_written_without_sorting_the_rows_first(spark, scratch, monkeypatch, mode):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        seen.append(spark.conf.get(setting, None))
        return write(writer, *args, **options)

    before = spark.conf.get(setting, None)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # Twenty months in turn are more than a task keeps open.
    batch = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('m', id % 20) as batch_month")
    write_months(batch, f"{scratch}/table", mode)
    assert [int(value) > 1 for value in seen] == [True]
    assert spark.conf.get(setting, None) == before
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/table").collect()} == {tuple(r) for r in batch.collect()}
