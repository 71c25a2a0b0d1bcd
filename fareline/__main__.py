"""Command line for the monthly ingestion and the daily build.

Run with ``python -m fareline`` or hand ``fareline/__main__.py`` to
``spark-submit``; the session comes from the usual Spark configuration
(master, ``spark.checkpoint.dir``).

    python -m fareline ingest   --csv-dir D --lake L --month 2024-03 [--mode append]
    python -m fareline backfill --csv-dir D --lake L --first 2024-01 --last 2024-12
    python -m fareline build    --lake L [--no-gate]
    python -m fareline freshness --lake L --as-of "2025-01-01 00:00:00"
    python -m fareline stream-bronze --inbox I --lake L

``--lake`` is the folder holding ``raw_files``, ``bronze``, ``raw_table``,
``staging`` and ``mart``.  Each command prints its report.  ``build`` exits
with status 1 when a check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fareline.operators.freshness import check_freshness
from fareline.plans.build import build_models
from fareline.plans.ingest import IngestPaths, backfill_months, ingest_month
from fareline.session import RECOMMENDED_CONF
from fareline.sources.months import join_path, parse_month
from fareline.sources.raw import scan_source
from fareline.streaming.files import stream_trips_to_bronze


def lake_paths(csv_dir: str, lake: str) -> IngestPaths:
    return IngestPaths(
        csv_dir=csv_dir,
        raw_prefix=join_path(lake, "raw_files"),
        bronze_path=join_path(lake, "bronze"),
        raw_table_path=join_path(lake, "raw_table"),
    )


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fareline", description="Monthly taxi-trip ELT on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="ingest one monthly file")
    ingest.add_argument("--csv-dir", required=True)
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--month", required=True, help="yyyy-MM")
    ingest.add_argument("--mode", default="replace_month", choices=["replace_month", "append"])
    ingest.add_argument("--multi-line", action="store_true", help="quoted fields hold line breaks")

    backfill = sub.add_parser("backfill", help="ingest an inclusive month range")
    backfill.add_argument("--csv-dir", required=True)
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--first", default="2024-01")
    backfill.add_argument("--last", default="2024-12")
    backfill.add_argument("--mode", default="replace_month", choices=["replace_month", "append"])
    backfill.add_argument("--multi-line", action="store_true", help="quoted fields hold line breaks")

    build = sub.add_parser("build", help="check the source, build and check staging and the mart")
    build.add_argument("--lake", required=True)
    build.add_argument("--no-gate", action="store_true", help="build every layer even after a failed check")

    fresh = sub.add_parser("freshness", help="grade the age of the latest pickup")
    fresh.add_argument("--lake", required=True)
    fresh.add_argument("--as-of", required=True, help="yyyy-MM-dd HH:mm:ss, no zone")

    stream = sub.add_parser("stream-bronze", help="type newly published monthly files into bronze")
    stream.add_argument("--inbox", required=True)
    stream.add_argument("--lake", required=True)
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    args = parser().parse_args(argv)
    if args.command == "ingest":
        year, month = parse_month(args.month)
        ingest_month(spark, lake_paths(args.csv_dir, args.lake), year, month, args.mode, args.multi_line).show(truncate=False)
    elif args.command == "backfill":
        paths = lake_paths(args.csv_dir, args.lake)
        report = backfill_months(spark, paths, args.first, args.last, args.mode, args.multi_line)
        report.show(report.count(), truncate=False)
    elif args.command == "build":
        report = build_models(
            spark,
            join_path(args.lake, "raw_table"),
            join_path(args.lake, "staging"),
            join_path(args.lake, "mart"),
            gate=not args.no_gate,
        )
        rows = report.collect()
        report.show(truncate=False)
        return 1 if any(r.status == "fail" for r in rows) else 0
    elif args.command == "freshness":
        raw = scan_source(spark, join_path(args.lake, "raw_table"))
        check_freshness(raw, args.as_of).show(truncate=False)
    elif args.command == "stream-bronze":
        progress = join_path(args.lake, "_progress/stream_bronze")
        trips = stream_trips_to_bronze(spark, args.inbox, join_path(args.lake, "bronze_stream"), progress)
        months = trips.groupBy("batch_month").count().orderBy("batch_month")
        months.show(months.count())
    return 0


def main(argv: list[str] | None = None) -> int:
    builder = SparkSession.builder.appName("fareline")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return run(builder.getOrCreate(), sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    sys.exit(main())
