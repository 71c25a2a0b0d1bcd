"""Files in parts, damaged lines, drifting batches and extreme numbers: nothing is lost or cut."""

import os

import pytest

from fareline.functions import coerce_int
from fareline.operators.audit import account_export_profile
from fareline.operators.columns import select_columns
from fareline.operators.models import total_fare, vendor_totals, zone_travel_times
from fareline.plans.ingest import IngestPaths, ingest_month
from fareline.schema import ACCOUNT_SCHEMA, TRIP_COLUMNS
from fareline.sources.bronze import append_bronze, read_bronze
from fareline.sources.tables import SchemaMismatch
from fareline.streaming.files import stream_trips_to_bronze


def line(**fields):
    """A trip line made up for the tests."""
    values = {"VendorID": "2", "tpep_pickup_datetime": "2024-01-10 08:00:00", "passenger_count": "1"} | fields
    return ",".join(values.get(c, "") for c in TRIP_COLUMNS)


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join([",".join(TRIP_COLUMNS), *lines]) + "\n")


def test_stream_keeps_every_part_of_a_month(spark, scratch):
    inbox, bronze, progress = (f"{scratch}/{d}" for d in ("inbox", "bronze", "progress"))
    folder = f"{inbox}/yellow_tripdata_2024-01.csv"
    write(f"{folder}/part-0.csv", [line()] * 5)
    write(f"{folder}/part-1.csv", [line()] * 3)
    assert stream_trips_to_bronze(spark, inbox, bronze, progress, max_files_per_trigger=1).count() == 8
    write(f"{folder}/part-2.csv", [line()] * 4)
    for _ in range(2):
        assert stream_trips_to_bronze(spark, inbox, bronze, progress, max_files_per_trigger=1).count() == 12
    with pytest.raises(ValueError, match="written by a stream"):
        append_bronze(spark, read_bronze(spark, bronze), bronze, "2024-01")


def test_stream_refuses_an_ingested_table(spark, scratch):
    paths = IngestPaths(csv_dir=f"{scratch}/csv", raw_prefix=f"{scratch}/raw", bronze_path=f"{scratch}/bronze", raw_table_path=f"{scratch}/table")
    write(f"{scratch}/csv/yellow_tripdata_2024-01.csv", [line()] * 5)
    ingest_month(spark, paths, 2024, 1)
    with pytest.raises(ValueError, match="not written by a stream"):
        stream_trips_to_bronze(spark, f"{scratch}/csv", paths.bronze_path, f"{scratch}/progress")


@pytest.mark.parametrize("damaged", [line() + ",extra", "2,2024-01-10 08:00:00", line(store_and_fwd_flag='"N\nY"')])
def test_damaged_month_fails_and_changes_no_table(spark, scratch, damaged):
    paths = IngestPaths(csv_dir=f"{scratch}/csv", raw_prefix=f"{scratch}/raw", bronze_path=f"{scratch}/bronze", raw_table_path=f"{scratch}/table")
    file = f"{scratch}/csv/yellow_tripdata_2024-01.csv"
    write(file, [line()] * 2)
    ingest_month(spark, paths, 2024, 1)
    write(file, [line(), damaged])
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest_month(spark, paths, 2024, 1)
    assert read_bronze(spark, paths.bronze_path).count() == 2
    if "\n" in damaged:
        assert ingest_month(spark, paths, 2024, 1, multi_line=True).first()["bronze_rows"] == 2
        assert {r[0] for r in read_bronze(spark, paths.bronze_path).select("store_and_fwd_flag").collect()} == {None, "N\nY"}


def test_append_refuses_any_schema_difference(spark, scratch):
    batch = spark.createDataFrame([(1, "N")], "vendor_id long, store_and_fwd_flag string").selectExpr(
        "vendor_id", "timestamp_ntz'2024-01-01 00:00:00' pickup_datetime", "timestamp_ntz'2024-01-01 00:10:00' dropoff_datetime",
        "1L passenger_count", "store_and_fwd_flag", "date'2024-01-01' pickup_date",
    )
    path = f"{scratch}/bronze"
    append_bronze(spark, batch, path, "2024-01")
    for other in (batch.selectExpr("*", "1 extra"), batch.drop("pickup_date"), batch.selectExpr("* except (vendor_id)", "'1' vendor_id")):
        with pytest.raises(SchemaMismatch):
            append_bronze(spark, other, path, "2024-01")
    append_bronze(spark, batch.select(*reversed(batch.columns)), path, "2024-02")
    assert read_bronze(spark, path).count() == 2


def test_extreme_integers(spark):
    texts = [("0e46", 0), ("1e2147483646", None), ("1e99999999999", None), ("9223372036854775808", None), ("1e2", 100)]
    got = {r.t: r.n for r in spark.createDataFrame(texts, "t string, n long").select("t", coerce_int("t").alias("n")).collect()}
    assert got == dict(texts)
    for fraction in ("0.000000000000000001", ".0000000000000000001", "1e-2147483640"):
        with pytest.raises(Exception, match="not whole"):
            spark.createDataFrame([(fraction,)], "t string").select(coerce_int("t")).collect()


def test_extreme_fares(spark):
    def fares(*texts):
        return total_fare(spark.createDataFrame([(t,) for t in texts], "fare_amount string")).first()[0]

    assert fares("0e46") == 0 and fares("0e46", "1.25", "-0.5", "x", None) == 0.75 and fares("x", None) is None
    with pytest.raises(Exception, match="too large"):
        fares("1e37")


def test_vendor_totals_and_selected_columns(spark):
    trips = spark.createDataFrame([(1, 2), (1, None), (1, 0), (2, -1), (None, 3), (None, 3)], "vendor_id long, passenger_count long")
    assert {tuple(r) for r in vendor_totals(trips).collect()} == {(1, 2, 3), (2, -1, 1), (None, 6, 2)}
    assert select_columns(trips, ["passenger_count"]).columns == ["passenger_count"]
    with pytest.raises(Exception, match="no_such"):
        select_columns(trips, ["no_such"])


def test_zone_travel_times(spark):
    def trip(start, end, minutes, fare):
        return (start, end, "2024-03-31 01:50:00", f"2024-03-31 0{(110 + minutes) // 60}:{(110 + minutes) % 60:02d}:00", fare)

    rows = [trip("1.0", "2", 10, "5"), trip("1", "2", 20, "x"), trip("1", "2", 40, "8"), trip("2", "1", 30, None), trip("1", "2", 0, "9"), trip("x", "2", 9, "9")]
    raw = spark.createDataFrame(rows, "PULocationID string, DOLocationID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, fare_amount string")
    assert sorted(tuple(r) for r in zone_travel_times(raw).collect()) == [(1, 2, 3, 1200.0, 6.5), (2, 1, 1, 1800.0, None)]


def test_account_profile_tells_spellings_apart(spark):
    rows = [{"customer_id": i, "country": c, "surname": s} for i, c, s in [(1, "France", "A"), (1, "France", None), (1, " France", ""), (2, None, "B"), (3, "", None)]]
    got = {r.country: (r.row_count, r.accounts, r.surname_nulls, r.notes_nulls) for r in account_export_profile(spark.createDataFrame(rows, ACCOUNT_SCHEMA)).collect()}
    assert got == {"France": (2, 1, 1, 2), " France": (1, 1, 0, 1), None: (1, 1, 0, 1), "": (1, 1, 1, 1)}
