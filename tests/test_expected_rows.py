"""Small inputs with their expected rows written out by hand."""

import datetime as dt
import re

import pytest

from fareline.operators.accounts import clean_accounts
from fareline.operators.audit import repeated_lines_by_file, rows_outside_file_month
from fareline.operators.columns import rename_columns, select_columns
from fareline.operators.models import passengers_by_vendor, trips_by_pickup_day, vendor_totals
from fareline.operators import quality as q
from fareline.plans.build import run_checks
from fareline.schema import STAGING_SCHEMA, TRIP_TEXT_SCHEMA, with_field
from fareline.sources.raw import read_landed_months, write_raw_parquet
from pyspark.sql import types as T

NOON, DAY = dt.datetime(2024, 3, 5, 12), dt.date(2024, 3, 5)

# id, vendor_id, pickup_datetime, dropoff_datetime, pickup_date, passenger_count, store_and_fwd_flag
STAGED = [
    ("a", 1, NOON, NOON, DAY, 2, "N"),
    ("a", 1, NOON, NOON, DAY, 2, "N"),
    ("b", 2, NOON, None, DAY, 0, "Y"),
    ("c", 2, NOON, NOON, DAY, -3, "y"),
    ("d", 8, None, None, None, None, None),
    ("e", None, NOON, NOON, DAY, 4, "y"),
    ("e", 0, NOON, NOON, DAY, 1, "X"),
    ("e", 7, NOON, NOON, DAY, 1, "N"),
]


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame(STAGED, STAGING_SCHEMA)


def raw_trips(spark, rows):
    """Raw trips from dictionaries of their texts; all other fields are NULL."""
    schema = with_field(TRIP_TEXT_SCHEMA, "source_file", T.StringType())
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_rename_keeps_other_columns_and_select_keeps_order(spark):
    trips = spark.createDataFrame([("1", "x", "9.5")], "VendorID string, tpep_pickup_datetime string, extra string")
    renamed = rename_columns(trips)
    assert renamed.columns == ["vendor_id", "pickup_datetime", "extra"]
    chosen = select_columns(renamed, ["extra", "vendor_id"])
    assert chosen.columns == ["extra", "vendor_id"] and found(chosen) == [("9.5", "1")]
    with pytest.raises(ValueError, match="VendorID"):
        select_columns(renamed, ["extra", "VendorID"])


def test_vendor_totals_and_mart(staged):
    assert found(vendor_totals(staged)) == sorted(
        [(1, 4, 2), (2, -3, 2), (8, None, 1), (None, 4, 1), (0, 1, 1), (7, 1, 1)], key=repr
    )
    assert found(passengers_by_vendor(staged)) == sorted([(1, 4, 2), (None, 4, 1), (0, 1, 1), (7, 1, 1)], key=repr)


def test_each_check_returns_its_offending_rows(staged):
    assert ids(q.check_not_null(staged, "pickup_datetime")) == ["d"]
    assert ids(q.check_between(staged, "vendor_id", 1, 7)) == ["d", "e"]
    assert found(q.check_accepted_values(staged, "store_and_fwd_flag", ["N", "Y"])) == [("X", 1), ("y", 2)]
    assert found(vendor_totals(staged).transform(q.check_expression, "total_passengers > 0")) == [(2, -3, 2)]
    assert ids(q.check_non_negative(staged)) == ["c"]
    assert ids(q.check_positive(staged, "passenger_count")) == ["b", "c"]
    assert ids(q.check_no_nulls(staged)) == ["b", "d", "e"]


def test_report_counts_rows_and_values(spark, staged):
    source = raw_trips(spark, [{"passenger_count": p} for p in ("1.0", "-1.0", "-2", None, "nan")])
    report = {tuple(r)[:3]: tuple(r)[3:] for r in run_checks(source, staged, vendor_totals(staged)).collect()}
    assert report == {
        ("src", "non_negative", "passenger_count"): (2, "fail"),
        ("staging", "not_null", "id"): (0, "pass"),
        ("staging", "unique", "id"): (2, "fail"),
        ("staging", "not_null", "vendor_id"): (1, "fail"),
        ("staging", "between", "vendor_id"): (2, "fail"),
        ("staging", "not_null", "pickup_datetime"): (1, "fail"),
        ("staging", "not_null", "pickup_date"): (1, "fail"),
        ("staging", "accepted_values", "store_and_fwd_flag"): (2, "fail"),
        ("mart", "not_null", "vendor_id"): (1, "fail"),
        ("mart", "unique", "vendor_id"): (0, "pass"),
        ("mart", "not_null", "total_passengers"): (1, "fail"),
        ("mart", "expression", "total_passengers"): (1, "fail"),
        ("mart", "not_null", "total_trips"): (0, "pass"),
    }


def test_report_counts_repeated_keys(spark):
    digests = ["0a" * 16, "0a" * 16, "0b" * 16, None, None]
    ids_only = spark.createDataFrame([(d,) for d in digests], "id string")
    report = q.check_report([(ids_only, [q.unique("staging", "id", q.HEX_DIGEST), q.not_null("staging", "id")])])
    assert found(report) == [("staging", "not_null", "id", 2, "fail"), ("staging", "unique", "id", 1, "fail")]
    vendors = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "vendor_id bigint")
    report = q.check_report([(vendors, [q.unique_in_small_table("mart", "vendor_id")])])
    assert found(report) == [("mart", "unique", "vendor_id", 1, "fail")]


def test_report_on_empty_tables_passes_everywhere(spark, staged):
    none = staged.limit(0)
    report = run_checks(raw_trips(spark, [{}]).limit(0), none, vendor_totals(none)).collect()
    assert len(report) == 13 and {(r.failures, r.status) for r in report} == {(0, "pass")}


def test_report_of_all_layers_scans_the_trips_four_times(spark, data_root, capsys):
    from fareline import jobs

    jobs.run_checks(spark, f"{data_root}/sf0.001").explain("formatted")
    assert len(re.findall(r"^\(\d+\) Scan parquet", capsys.readouterr().out, re.M)) == 4


def test_daily_volume(staged):
    assert found(trips_by_pickup_day(staged)) == sorted(
        [(DAY, 1, 2, 4), (DAY, 2, 2, -3), (None, 8, 1, None), (DAY, None, 1, 4), (DAY, 0, 1, 1), (DAY, 7, 1, 1)], key=repr
    )


def test_audits_of_delivered_files(spark):
    march, april = "yellow_tripdata_2024-03.csv", "yellow_tripdata_2024-04.csv"
    late = {"source_file": march, "tpep_pickup_datetime": "2024-02-29 23:00:00"}
    trips = raw_trips(spark, [late, late, late, {**late, "VendorID": "1"}, {"source_file": march}, {**late, "source_file": april}])
    assert found(rows_outside_file_month(trips)) == [
        ("2024-03", "2024-02", -1, 4),
        ("2024-03", None, None, 1),
        ("2024-04", "2024-02", -2, 1),
    ]
    assert found(repeated_lines_by_file(trips)) == [(march, 1, 2, 5), (april, 0, 0, 1)]


def test_accounts_keep_their_current_row(spark):
    # Accounts made up for the test.
    rows = [
        (1, " España ", "F", 3, "old"),
        (1, "FRANCE", " M", 5, None),
        (1, "FRANCE", " M", 5, None),
        (2, "brazil", "Female", None, "b"),
        (2, "brazil", "Female", None, "a"),
        (3, "españa\n", "", 0, ""),
        (4, None, None, None, None),
        (5, "  ", "x", 1, " kept "),
    ]
    accounts = spark.createDataFrame(rows, "customer_id bigint, country string, gender string, tenure bigint, notes string")
    assert found(clean_accounts(accounts)) == [
        (1, "France", "Male", 5, None, 3),
        (2, "Brazil", "Female", None, "b", 2),
        (3, "Spain", None, 0, "", 1),
        (4, None, None, None, None, 1),
        (5, None, "x", 1, " kept ", 1),
    ]


def test_landed_months_are_one_scan_whatever_their_number(spark, scratch, capsys):
    trips = spark.createDataFrame([("1",), ("2",)], "VendorID string")
    months = [f"20{y}-{m:02d}" for y in (23, 24) for m in (1, 2)]
    for month in months:
        write_raw_parquet(trips, scratch, int(month[:4]), int(month[5:]))
    landed = read_landed_months(spark, scratch, months, trips.schema)
    assert found(landed) == sorted((v, m) for v in "12" for m in months)
    landed.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1 and "Union" not in plan
