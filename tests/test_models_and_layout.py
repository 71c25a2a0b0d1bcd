"""Staging layout, materialisation and the gated build, on small built tables."""

import glob
import re
import os

import pyarrow.parquet as pq
import pytest

from fareline.operators.models import stage_trips
from fareline.operators.quality import check_report, STAGING_CHECKS
from fareline.plans.build import build_models, run_checks
from fareline.schema import STAGING_COLUMNS, STAGING_SCHEMA, TRIP_COLUMNS
from fareline.sources.layout import materialize, read_table, write_clustered


def trips(spark, rows):
    full = [tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ",".join(f"{c} string" for c in TRIP_COLUMNS))


def trip(vendor, pickup, passengers="1"):
    return {"VendorID": vendor, "tpep_pickup_datetime": pickup, "passenger_count": passengers, "store_and_fwd_flag": "N"}


# Trips made up for the test.
CLEAN = [
    trip("2", "2024-01-01 00:00:00"), trip("1", "2024-01-01 00:05:00"), trip("2", "2024-01-02 09:00:00", "3"),
    trip("1", "2024-01-01 00:10:00", "2"), trip("2", "2024-01-01 00:20:00"), trip("7", "2024-01-03 12:00:00"),
]


def test_clustered_layout(spark, scratch):
    rows = CLEAN + [trip("2", "not a time"), trip("1", "bad")]
    path = os.path.join(scratch, "staging")
    write_clustered(stage_trips(trips(spark, rows)), path)
    dirs = sorted(os.path.basename(d) for d in glob.glob(os.path.join(path, "pickup_date=*")))
    assert dirs == [
        "pickup_date=2024-01-01", "pickup_date=2024-01-02", "pickup_date=2024-01-03",
        "pickup_date=__HIVE_DEFAULT_PARTITION__",
    ]
    for f in glob.glob(os.path.join(path, "pickup_date=*", "*.parquet")):
        vendors = pq.ParquetFile(f).read(columns=["vendor_id"]).column("vendor_id").to_pylist()
        assert vendors == sorted(vendors), f
    back = read_table(spark, path, STAGING_SCHEMA)
    assert back.columns == list(STAGING_COLUMNS)
    assert back.count() == len(rows)
    assert back.where("pickup_date IS NULL").count() == 2


@pytest.mark.parametrize("mode", ["ephemeral", "view", "table"])
def test_materialize_modes_agree(spark, scratch, mode):
    model = stage_trips(trips(spark, CLEAN))
    out = materialize(spark, model, mode, name="stg_test", path=os.path.join(scratch, "m"), schema=STAGING_SCHEMA)
    assert out.columns == list(STAGING_COLUMNS)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, model.collect()), key=str)


def test_bad_materialization(spark):
    with pytest.raises(ValueError):
        materialize(spark, stage_trips(trips(spark, CLEAN)), "incremental")


def write_raw(spark, scratch, rows):
    path = os.path.join(scratch, "raw")
    trips(spark, rows).write.mode("overwrite").parquet(path)
    return path


def test_clean_build_reaches_the_mart(spark, scratch):
    raw = write_raw(spark, scratch, CLEAN)
    report = build_models(spark, raw, os.path.join(scratch, "stg"), os.path.join(scratch, "mart"))
    rows = {(r.layer, r.check, r.column): (r.failures, r.status) for r in report.collect()}
    assert len(rows) == 13
    assert rows[("staging", "unique", "id")] == (0, "pass")
    assert all(status == "pass" for _, status in rows.values())
    mart = {r.vendor_id: (r.total_passengers, r.total_trips) for r in spark.read.parquet(os.path.join(scratch, "mart")).collect()}
    assert mart == {1: (3, 2), 2: (5, 3), 7: (1, 1)}


def test_failing_staging_stops_the_mart(spark, scratch):
    raw = write_raw(spark, scratch, CLEAN + [trip("9", "2024-01-05 00:00:00"), trip("2", "2024-01-01 00:00:00")])
    report = build_models(spark, raw, os.path.join(scratch, "stg"), os.path.join(scratch, "mart"))
    rows = {(r.layer, r.check, r.column): (r.failures, r.status) for r in report.collect()}
    assert rows[("staging", "between", "vendor_id")] == (1, "fail")
    assert rows[("staging", "unique", "id")] == (1, "fail")
    assert {rows[k] for k in rows if k[0] == "mart"} == {(None, "skipped")}
    assert os.path.isdir(os.path.join(scratch, "stg")) and not os.path.exists(os.path.join(scratch, "mart"))


def test_failing_source_skips_everything(spark, scratch):
    raw = write_raw(spark, scratch, CLEAN + [trip("2", "2024-01-09 00:00:00", "-1.0")])
    report = build_models(spark, raw, os.path.join(scratch, "stg"), os.path.join(scratch, "mart"))
    statuses = [r.status for r in report.collect()]
    assert statuses.count("fail") == 1 and statuses.count("skipped") == 12
    ungated = build_models(spark, raw, os.path.join(scratch, "stg"), os.path.join(scratch, "mart"), gate=False)
    assert "skipped" not in {r.status for r in ungated.collect()}


def test_checks_find_faults_on_odd_table(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet")
    staged = stage_trips(raw)
    report = {(r.check, r.column): r.failures for r in check_report([(staged, STAGING_CHECKS)]).collect()}
    assert report[("unique", "id")] > 0
    assert report[("not_null", "vendor_id")] > 0
    assert report[("between", "vendor_id")] > 0
    assert report[("accepted_values", "store_and_fwd_flag")] > 0
    assert report[("not_null", "id")] == 0


def test_report_scans_staging_twice(spark, data_root, capsys):
    raw = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet")
    check_report([(stage_trips(raw), STAGING_CHECKS)]).explain("formatted")
    plan = capsys.readouterr().out
    # one scan for the unique key, one for all other checks
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2
    assert "EvalPython" not in plan


def test_flagship_plan_has_one_exchange_and_pruned_scan(spark, data_root, capsys):
    from fareline import jobs

    jobs.passengers_by_vendor(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "ReadSchema: struct<VendorID:string,passenger_count:string>" in plan


def test_run_checks_report_shape(spark):
    df = trips(spark, CLEAN)
    staged = stage_trips(df)
    from fareline.operators.models import passengers_by_vendor

    report = run_checks(df, staged, passengers_by_vendor(staged))
    assert report.columns == ["layer", "check", "column", "failures", "status"]
    assert report.count() == 13



def test_model_setting_overrides_layer():
    from fareline.sources.layout import resolve_materialization

    assert resolve_materialization("staging", "staging_trips") == "table"
    assert resolve_materialization("staging", "other_model") == "view"
    assert resolve_materialization("src") == "ephemeral"
    assert resolve_materialization("mart", "m", models={"m": "view"}) == "view"
    with pytest.raises(ValueError):
        resolve_materialization("unknown")


def test_hot_day_is_split_and_each_file_stays_sorted(spark, scratch):
    # A stuck clock: most rows share one day; small advisory size forces splitting.
    rows = [trip(str(1 + i % 7), "2024-01-01 00:00:00", "1") for i in range(3000)]
    rows += [trip(str(1 + i % 7), f"2024-01-{2 + i % 20:02d} 10:00:00", "2") for i in range(300)]
    staged = stage_trips(trips(spark, rows)).repartition(6)
    path = os.path.join(scratch, "skewed")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_clustered(staged, path)
        write_clustered(stage_trips(trips(spark, rows[:3000])), path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    hot_files = glob.glob(os.path.join(path, "pickup_date=2024-01-01", "*.parquet"))
    assert len(hot_files) > 1
    for f in hot_files:
        vendors = pq.ParquetFile(f).read(columns=["vendor_id"]).column("vendor_id").to_pylist()
        assert vendors == sorted(vendors)
    # The rewrite replaced the whole table, not only the days it wrote.
    assert [d for d in os.listdir(path) if d.startswith("pickup_date=")] == ["pickup_date=2024-01-01"]
    assert read_table(spark, path, STAGING_SCHEMA).count() == 3000


def test_compact_unique_equals_plain(spark, data_root):
    from fareline.operators.quality import HEX_DIGEST, check_unique

    staged = stage_trips(spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet"))
    plain = sorted(map(tuple, check_unique(staged, "id").collect()))
    compact = sorted(map(tuple, check_unique(staged, "id", HEX_DIGEST).collect()))
    assert plain == compact and len(plain) > 0


def test_computed_rows_filter_stays_above_parsing(spark, data_root, capsys):
    from fareline.operators.quality import check_no_nulls

    staged = stage_trips(spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet"))
    fenced, plain = check_no_nulls(staged, computed=True), check_no_nulls(staged)
    assert sorted(map(tuple, fenced.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    fenced.explain()
    plan = capsys.readouterr().out
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("RLIKE" not in line and "md5" not in line for line in filters)
