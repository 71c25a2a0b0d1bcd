"""The typed trip table against Python's exact decimals."""

import datetime as dt
import random
import re
from decimal import Decimal

from fareline.operators.facts import AMOUNT_COLUMNS, TIME_COLUMNS, WHOLE_COLUMNS, type_trips
from fareline.plans.facts import build_trip_facts
from fareline.schema import TRIP_COLUMNS
from tests.helpers import rows_of

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TRIPS = ", ".join(f"{c} string" for c in (*TRIP_COLUMNS, "source_file"))


def value(column, text):
    """The typed value of a field, or ``...`` for a fault."""
    if text is None or column == "store_and_fwd_flag":
        return text
    text = text.strip(" \t\r\n")
    if column in TIME_COLUMNS:
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII) else ...
        except ValueError:
            return ...
    if not NUMBER.fullmatch(text):
        return ...
    number = Decimal(text)
    if column == "trip_distance":
        return float(number) if abs(float(number)) < float("inf") else ...
    digits, limit = (2, Decimal(10) ** 16) if column in AMOUNT_COLUMNS else (0, Decimal(2) ** 63)
    whole = number.scaleb(digits) == number.scaleb(digits).to_integral_value() if abs(number) < Decimal(10) ** 20 else True
    return abs(number) if not number else number if whole and (-limit < number < limit or not digits and number == -limit) else ...


def expected(rows):
    facts, quarantine = [], []
    for row in rows:
        values = [value(c, row[c]) for c in TRIP_COLUMNS]
        faults = [c for c, v in zip(TRIP_COLUMNS, values, strict=True) if v is ...]
        if faults:
            quarantine.append((*row, ",".join(faults)))
        else:
            facts.append((*[int(v) if c in WHOLE_COLUMNS and v is not None else float(v) if isinstance(v, Decimal) else v for c, v in zip(TRIP_COLUMNS, values, strict=True)], row["source_file"][16:23]))
    return sorted(facts, key=repr), sorted(quarantine, key=repr)


def found(facts, quarantine):
    as_rows = ([tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in facts.collect()], [(*r[:-1], ",".join(r[-1])) for r in quarantine.collect()])
    return tuple(sorted(rows, key=repr) for rows in as_rows)


def test_every_row_is_typed_or_quarantined(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet")
    for _ in range(2):
        facts = build_trip_facts(spark, trips, f"{scratch}/facts", f"{scratch}/quarantine")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert found(facts, quarantine) == expected(trips.collect())
    assert quarantine.count() > 0


def number_texts():
    """Number texts of all shapes, and texts that only resemble numbers."""
    rng = random.Random(6)

    def digits(most):
        return "".join(rng.choice("0059") for _ in range(rng.randint(0, most)))

    made = [rng.choice(["", " ", "-", "+"]) + digits(4) + rng.choice(["", "."]) + digits(4) + "0" * rng.choice([0, 3, 20]) for _ in range(1500)]
    with_power = [f"{digits(3)}.{digits(3)}{rng.choice('eE')}{rng.choice(['', '-', '+'])}{rng.randint(0, 9)}" for _ in range(1500)]
    ends = ["", "-", "+"]
    far = [f"{rng.choice(ends)}{digits(4)}{rng.choice(['', '.'])}{digits(4)}{rng.choice('eE')}{rng.choice(ends)}{rng.randint(0, 99)}" for _ in range(1500)]
    return made + with_power + far + ["216.00000E-20", "00e78", "-.000000E46", "nan", "", " ", "1,5", "٣", "1e400", "9" * 19, "9" * 40, "-0.00", "1e-30", "0e-30", str(2**63), str(-(2**63))]


def test_numbers_are_exact_or_faults(spark):
    rows = [("2",) + (None,) * 4 + (text,) + (None,) * 4 + (text,) + (None,) * 8 + ("yellow_tripdata_2024-02.csv",) for text in number_texts()]
    trips = spark.createDataFrame(rows, TRIPS)
    facts, quarantine = found(*type_trips(trips))
    wanted_facts, wanted_quarantine = expected(trips.collect())
    assert not set(quarantine) ^ set(wanted_quarantine)
    assert facts == wanted_facts


def test_no_trips(spark, scratch):
    none = spark.createDataFrame([], TRIPS)
    assert not rows_of(build_trip_facts(spark, none, f"{scratch}/facts", f"{scratch}/quarantine"))
