"""Freshness grading at the exact limits, on rows the tests build."""

import datetime as dt

import pytest

from fareline.operators.freshness import check_freshness

# Pickup times made up for the test.
LATEST = "2024-03-30 23:46:58"


def raw(spark, pickups):
    return spark.createDataFrame([(p,) for p in pickups], "tpep_pickup_datetime string")


@pytest.mark.parametrize(
    "as_of, age, status",
    [
        ("2024-04-01 11:46:58", 36 * 3600, "pass"),
        ("2024-04-01 11:46:59", 36 * 3600 + 1, "warn"),
        ("2024-04-02 23:46:58", 72 * 3600, "warn"),
        ("2024-04-02 23:46:59", 72 * 3600 + 1, "error"),
        ("2024-03-30 23:46:00", -58, "pass"),
    ],
)
def test_limits_are_strict(spark, as_of, age, status):
    rows = raw(spark, ["2024-03-01 10:00:00", LATEST, "junk", None, "2024-03-31T00:00:00"])
    r = check_freshness(rows, as_of).first()
    assert (r.max_loaded_at, r.age_seconds, r.status) == (dt.datetime(2024, 3, 30, 23, 46, 58), age, status)


def test_fraction_of_a_second_is_dropped(spark):
    r = check_freshness(raw(spark, [LATEST]), dt.datetime(2024, 3, 30, 23, 46, 59, 900000)).first()
    assert r.age_seconds == 1


def test_no_parsable_pickup_is_an_error(spark):
    for rows in (raw(spark, []), raw(spark, ["bad", None])):
        r = check_freshness(rows, "2024-04-01 00:00:00").collect()
        assert len(r) == 1 and (r[0].max_loaded_at, r[0].age_seconds, r[0].status) == (None, None, "error")
