"""Semicolon exports and file-folder streams, with files the tests write."""

import os

from fareline.schema import ACCOUNT_SCHEMA, TRIP_COLUMNS
from fareline.sources.delimited import copy_delimited, write_delimited
from fareline.streaming.files import consume_new_files, stream_trips_to_bronze

# Account rows made up for the test, with the awkward text an export holds.
ACCOUNTS = [
    (10000001, "Müller-Łukasz", 600, " France", "F", 40, 3, 0.0, 1, 1, 0, 50000.5, 0, 'said "hi"; left'),
    (10000002, "O'Brien", None, "España", "", 35, 2, 1234.56, 2, 0, 1, None, 1, "line one\nline two"),
    (10000002, "O'Brien", None, "España", "", 35, 2, 1234.56, 2, 0, 1, None, 1, "line one\nline two"),
    (10000003, None, 850, "germany ", "M", 92, 10, -5.25, 4, 1, 1, 1.0e7, 0, "  padded  "),
    (10000004, "Øster", 350, None, None, 18, 0, None, 1, 0, 0, 99.99, 1, "中文 ☕ " + "x" * 12000),
]


def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, ACCOUNT_SCHEMA)


def same_rows(a, b):
    def norm(r):
        return tuple(None if v == "" else v for v in r)

    return sorted(map(norm, a), key=str) == sorted(map(norm, b), key=str)


def test_copy_round_trip(spark, scratch):
    src = os.path.join(scratch, "export.csv")
    write_delimited(accounts(spark).coalesce(1), src)
    copy = copy_delimited(spark, src, os.path.join(scratch, "copy.csv"))
    assert copy.schema == ACCOUNT_SCHEMA
    assert same_rows(copy.collect(), ACCOUNTS)
    parts = [f for f in os.listdir(os.path.join(scratch, "copy.csv")) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(scratch, "copy.csv", parts[0]), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == ";".join(ACCOUNT_SCHEMA.names)


def test_new_files_are_consumed_once(spark, scratch):
    inbox, outbox, progress = (os.path.join(scratch, d) for d in ("inbox", "outbox", "progress"))
    df = accounts(spark)
    write_delimited(df.where("customer_id <= 10000002").coalesce(1), os.path.join(inbox, "a.csv"))
    first = consume_new_files(spark, inbox, outbox, progress)
    assert first.count() == 3
    assert consume_new_files(spark, inbox, outbox, progress).count() == 3
    write_delimited(df.where("customer_id > 10000002").coalesce(1), os.path.join(inbox, "b.csv"))
    final = consume_new_files(spark, inbox, outbox, progress)
    assert same_rows(final.collect(), ACCOUNTS)


def test_trip_files_stream_into_bronze(spark, scratch):
    inbox, bronze, progress = (os.path.join(scratch, d) for d in ("inbox", "bronze", "progress"))
    header = ",".join(TRIP_COLUMNS)

    def publish(month, lines):
        folder = os.path.join(inbox, f"yellow_tripdata_2024-{month:02d}.csv")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.csv"), "w") as f:
            f.write(header + "\n" + "\n".join(lines) + "\n")

    def line(vendor, pickup, passengers):
        fields = {c: "" for c in TRIP_COLUMNS}
        fields.update(VendorID=vendor, tpep_pickup_datetime=pickup, passenger_count=passengers, store_and_fwd_flag="N")
        return ",".join(fields[c] for c in TRIP_COLUMNS)

    publish(1, [line("2", "2024-01-01 00:00:00", "1.0")] * 2 + [line("x", "junk", "")])
    out = stream_trips_to_bronze(spark, inbox, bronze, progress)
    assert out.count() == 3 and {r.batch_month for r in out.collect()} == {"2024-01"}
    publish(2, [line("1", "2024-01-31 23:59:00", "2")])
    out = stream_trips_to_bronze(spark, inbox, bronze, progress)
    assert stream_trips_to_bronze(spark, inbox, bronze, progress).count() == 4
    feb = out.where("batch_month = '2024-02'").first()
    assert (feb.vendor_id, feb.passenger_count, str(feb.pickup_date)) == (1, 2, "2024-01-31")
    junk = out.where("vendor_id IS NULL").first()
    assert junk.pickup_datetime is None and junk.batch_month == "2024-01"


def test_one_file_per_batch_and_restart_add_each_month_once(spark, scratch):
    inbox, bronze, progress = (os.path.join(scratch, d) for d in ("inbox", "bronze", "progress"))
    header = ",".join(TRIP_COLUMNS)
    # Trip lines made up for the test.
    for month in (1, 2, 3):
        folder = os.path.join(inbox, f"yellow_tripdata_2024-{month:02d}.csv")
        os.makedirs(folder)
        fields = {c: "" for c in TRIP_COLUMNS}
        fields.update(VendorID="2", tpep_pickup_datetime=f"2024-{month:02d}-10 08:00:00", passenger_count="1")
        with open(os.path.join(folder, "part-0.csv"), "w") as f:
            f.write(header + "\n" + "\n".join([",".join(fields[c] for c in TRIP_COLUMNS)] * month) + "\n")
    first = stream_trips_to_bronze(spark, inbox, bronze, progress, max_files_per_trigger=1)
    again = stream_trips_to_bronze(spark, inbox, bronze, progress, max_files_per_trigger=1)
    for out in (first, again):
        counts = {r.batch_month: r["count"] for r in out.groupBy("batch_month").count().collect()}
        assert counts == {"2024-01": 1, "2024-02": 2, "2024-03": 3}


def test_new_files_with_a_transform(spark, scratch):
    from pyspark.sql import functions as F

    inbox, outbox, progress = (os.path.join(scratch, d) for d in ("inbox", "outbox", "progress"))
    write_delimited(accounts(spark).coalesce(1), os.path.join(inbox, "a.csv"))
    out = consume_new_files(
        spark,
        inbox,
        outbox,
        progress,
        transform=lambda df: df.where(F.col("churned") == "1").withColumn("country", F.upper(F.trim("country"))),
    )
    got = sorted((r.customer_id, r.country) for r in out.collect())
    assert got == [(10000002, "ESPAÑA"), (10000002, "ESPAÑA"), (10000004, None)]
