"""Delivered files against Python's own CSV reader, and files made up for the tests."""

import csv
import io

import pytest

from fareline import jobs
from fareline.operators.models import to_bronze
from fareline.plans.deliveries import ingest_deliveries, land_deliveries
from fareline.schema import BATCH_MONTH, TRIP_COLUMNS, TRIP_TEXT_SCHEMA
from fareline.session import work_path
from fareline.sources.bronze import read_bronze
from fareline.sources.raw import read_landed, scan_source
from tests.helpers import rows_of

FILES = "file_id bigint, file_name string, content string"


def parsed(content):
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return records[0], records[1:]


def expected_outcomes(files):
    outcomes, winners, landed = [], {}, {}
    for file_id, name, content in sorted(files):
        month = name[16:23]
        header, records = parsed(content)
        whole = all(len(r) <= len(header) for r in records)
        accepted = whole and sorted(header) == sorted(TRIP_COLUMNS)
        if whole:
            landed[month] = header
        if accepted:
            winners[month] = (file_id, header, records)
        outcomes.append((file_id, month, accepted, len(records)))
    report = [
        (i, m, "refused" if not ok else "loaded" if winners[m][0] == i else "replaced", n if ok else None) for i, m, ok, n in outcomes
    ]
    trips = [(*(dict(zip(h, r))[c] or None for c in TRIP_COLUMNS), m) for m, (_, h, records) in winners.items() for r in records]
    return report, trips, landed


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_given_deliveries(spark, data_root, scale):
    files = [tuple(r) for r in spark.read.parquet(f"{data_root}/{scale}/delivered_files.parquet").collect()]
    report, trips, landed = expected_outcomes(files)
    base = work_path(spark, "ingest_deliveries", f"{data_root}/{scale}")
    want = spark.createDataFrame(trips, TRIP_TEXT_SCHEMA.simpleString()[7:-1].replace(":", " ") + f", {BATCH_MONTH} string")
    for _ in range(2):
        assert sorted(map(tuple, jobs.ingest_deliveries(spark, f"{data_root}/{scale}").collect())) == report
        assert rows_of(spark.read.parquet(f"{base}/raw_table").select(want.columns)) == rows_of(want)
        assert rows_of(read_bronze(spark, f"{base}/bronze", with_month=True)) == rows_of(to_bronze(want, keep=[BATCH_MONTH]))
    schemas = jobs.landed_schema_by_month(spark, f"{data_root}/{scale}")
    assert sorted(map(tuple, schemas.collect())) == sorted(
        (m, place, name, "string", sorted(h) != sorted(TRIP_COLUMNS)) for m, h in landed.items() for place, name in enumerate(h, 1)
    )


def trip_file(*records, header=TRIP_COLUMNS, end="\n"):
    """A delivered file made up for the tests."""
    return end.join([",".join(header), *records])


def record(**fields):
    return ",".join(({"VendorID": "2", "tpep_pickup_datetime": "2024-03-01 08:00:00"} | fields).get(c, "") for c in TRIP_COLUMNS)


def test_damaged_and_drifting_files_change_no_table(spark, scratch):
    raw, bronze, table = f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/table"
    name = "yellow_tripdata_2024-03.csv"

    def deliver(*files):
        return [(r.status, r.records) for r in ingest_deliveries(spark, spark.createDataFrame(list(files), FILES), raw, bronze, table).collect()]

    noted = record(store_and_fwd_flag='"a ""b"", c\r\n\nd"')
    assert deliver((1, name, trip_file(record(), noted, record(), end="\r\n"))) == [("loaded", 3)]
    assert 'a "b", c\r\n\nd' in [r.store_and_fwd_flag for r in read_bronze(spark, bronze).collect()]
    drifting = tuple(reversed(TRIP_COLUMNS[:-1])) + ("airport_fee",)
    assert deliver((2, name, trip_file(record() + ",more")), (3, "yellow_tripdata_2024-13.csv", trip_file(record())), (4, name, "")) == [("refused", None)] * 3
    assert read_landed(spark, raw, 2024, 3).count() == 3
    assert deliver((5, name, trip_file(record(), header=drifting))) == [("refused", None)]
    assert read_landed(spark, raw, 2024, 3).columns == list(drifting)
    assert scan_source(spark, table).count() == read_bronze(spark, bronze).count() == 3
    assert deliver((6, name, trip_file(record())), (7, "yellow_tripdata_2023-01.csv", trip_file(record()))) == [("loaded", 1)] * 2
    assert deliver((8, name, trip_file())) == [("loaded", 0)]
    assert scan_source(spark, table).count() == read_bronze(spark, bronze).count() == 1
    assert deliver((9, name, trip_file(record(), header=[*TRIP_COLUMNS[:-1], "vendorid"]))) == [("refused", None)]


def test_no_deliveries(spark, scratch):
    none = spark.createDataFrame([], FILES)
    assert ingest_deliveries(spark, none, f"{scratch}/raw", f"{scratch}/bronze", f"{scratch}/table").count() == 0
    assert land_deliveries(spark, none, f"{scratch}/raw").count() == 0
