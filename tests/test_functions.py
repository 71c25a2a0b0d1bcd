"""Edge cases of the column functions, with rows the tests build."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fareline.functions import coerce_int, coerce_timestamp, derive_date, parse_cents, surrogate_key
from fareline.operators.responses import json_to_rows


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_shapes(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        cases = {
            "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
            " 2024-04-24 11:05:09 ": dt.datetime(2024, 4, 24, 11, 5, 9),
            "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
            "2009-01-01 00:00:00": dt.datetime(2009, 1, 1),
            "2024-02-30 00:00:00": None,
            "2024-01-01 25:00:00": None,
            "2024-01-01T20:05:36": None,
            "2024-01-09 16:23:10.000": None,
            "01/20/2024 05:08:13 PM": None,
            "2024-01-08": None,
            "12024-01-01 00:00:00": None,
            "bad": None,
            "": None,
            "   ": None,
            None: None,
        }
        df = one_column(spark, list(cases)).select("s", coerce_timestamp("s").alias("t"))
        got = {r.s: r.t for r in df.collect()}
        assert got == cases
        assert dict(df.dtypes)["t"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_derive_date_keeps_wall_clock(spark):
    df = one_column(spark, ["2024-01-31 23:59:59", None]).select(derive_date(coerce_timestamp("s")).alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2024, 1, 31), None]


def test_int_shapes(spark):
    cases = {
        "1": 1, "1.0": 1, " 2 ": 2, "1e2": 100, "-1": -1, "-1.0": -1, "+3": 3, "2.0 ": 2,
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "1e30": None,
        "x": None, "": None, "nan": None, "NA": None, "１": None, None: None,
    }
    df = one_column(spark, list(cases)).select("s", coerce_int("s").alias("n"))
    assert {r.s: r.n for r in df.collect()} == cases
    assert dict(df.dtypes)["n"] == "bigint"


@pytest.mark.parametrize("text", ["1.5", "-0.25", ".5"])
def test_int_fraction_fails_the_job(spark, text):
    with pytest.raises(PySparkException):
        one_column(spark, [text]).select(coerce_int("s", "passenger_count")).collect()


def test_cents(spark):
    df = one_column(spark, ["17.7", " -100.46 ", "1.005", "x", None, "nan"]).select(parse_cents("s").alias("c"))
    got = [None if r.c is None else str(r.c) for r in df.collect()]
    assert got == ["17.70", "-100.46", "1.01", None, None, None]


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([(1, "2024-01-15 08:30:00"), (None, "2024-01-15 08:30:00")], "v long, p string")
    got = [r.k for r in df.select(surrogate_key("v", "p").alias("k")).collect()]
    assert got == ["280a8768074f166e479427652238c9d5", "cd44c6edfa56c35dcdbf3902e8b2fcae"]


def test_surrogate_key_never_null(spark):
    df = spark.createDataFrame([(None, None)], "v long, p string")
    assert df.select(surrogate_key("v", "p").alias("k")).first().k is not None


def test_json_rows_shapes(spark):
    # Bodies made up for the test.
    bodies = [
        (1, '{"a":{"b":1},"u":"x"}'),
        (2, "oops"),
        (3, '{"k":1,"k":2," K ":3}'),
        (4, "{'a': 1}"),
        (5, "[1, 2]"),
        (6, "{}"),
        (7, None),
        (8, '{"a":1'),
        (9, '{"e":"caf\\u00e9","t":true,"n":null,"l":["x", 2]}'),
        (10, "null"),
        (11, '{"a":NaN}'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    got = sorted(
        [(r.response_id, r.key, r.value) for r in json_to_rows(df).collect()],
        key=lambda t: (t[0], str(t[1])),
    )
    expected = sorted(
        [
            (1, "a", '{"b":1}'), (1, "u", "x"),
            (2, None, None),
            (3, "k", "2"), (3, " K ", "3"),
            (4, None, None), (5, None, None), (6, None, None), (7, None, None), (8, None, None),
            (9, "e", "café"), (9, "t", "true"), (9, "n", None), (9, "l", '["x",2]'),
            (10, None, None), (11, None, None),
        ],
        key=lambda t: (t[0], str(t[1])),
    )
    assert got == expected


def test_no_python_in_typing_plan(spark, capsys):
    df = one_column(spark, ["1"]).select(coerce_int("s"), coerce_timestamp("s"), surrogate_key(F.col("s")))
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan


def test_total_fare_rules(spark):
    from fareline.operators.models import total_fare

    empty = spark.createDataFrame([], "fare_amount string")
    assert [tuple(r) for r in total_fare(empty).collect()] == [(None,)]
    junk = one_column(spark, ["x", None, "nan"]).withColumnRenamed("s", "fare_amount")
    assert total_fare(junk).first().total_fare is None
    # Refunds count; each value is rounded to cents before the exact sum.
    fares = one_column(spark, ["17.7", " -100.46 ", "0.005", "0.005", "1e2"]).withColumnRenamed("s", "fare_amount")
    assert total_fare(fares).first().total_fare == pytest.approx(17.7 - 100.46 + 0.01 + 0.01 + 100.0)
