"""The command line, driven in-process against files the test writes."""

import os
import re

import pytest

from fareline.__main__ import parser, run
from fareline.schema import TRIP_COLUMNS


def write_month(folder, month, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"yellow_tripdata_2024-{month:02d}.csv"), "w") as f:
        f.write(",".join(TRIP_COLUMNS) + "\n" + "\n".join(lines) + "\n")


def line(vendor, pickup, passengers):
    fields = {c: "" for c in TRIP_COLUMNS}
    fields.update(VendorID=vendor, tpep_pickup_datetime=pickup, passenger_count=passengers, store_and_fwd_flag="N")
    return ",".join(fields[c] for c in TRIP_COLUMNS)


def test_backfill_then_build(spark, scratch, capsys):
    csv_dir, lake = os.path.join(scratch, "csv"), os.path.join(scratch, "lake")
    # Trip lines made up for the test.
    write_month(csv_dir, 1, [line("1", "2024-01-05 10:00:00", "1.0"), line("2", "2024-01-06 11:00:00", "2.0")])
    write_month(csv_dir, 2, [line("2", "2024-02-01 09:30:00", "3")])
    assert run(spark, ["backfill", "--csv-dir", csv_dir, "--lake", lake, "--first", "2024-01", "--last", "2024-02"]) == 0
    assert "2024-02" in capsys.readouterr().out
    assert run(spark, ["build", "--lake", lake]) == 0
    assert not re.search(r"\|fail\s*\|", capsys.readouterr().out)
    assert run(spark, ["freshness", "--lake", lake, "--as-of", "2024-02-02 09:30:00"]) == 0
    assert "pass" in capsys.readouterr().out


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        parser().parse_args(["compact"])
