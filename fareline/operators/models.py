"""Bronze typing, the staging model, the vendor mart and the fare total.

All of these are narrow projections or one aggregate, so Catalyst fuses
them into a single scan stage (plus one exchange for the aggregates, with
partial aggregation on the map side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import coerce_int, coerce_timestamp, derive_date, parse_cents, surrogate_key
from fareline.operators.columns import require_columns
from fareline.operators.parsing import parse_columns
from fareline.schema import BRONZE_SOURCE_COLUMNS

VENDOR_LABEL = "VendorID"
PASSENGER_LABEL = "passenger_count"


def _typed_trips(trips: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Typed trip fields, each trimmed and parsed exactly once per row."""
    return parse_columns(
        trips,
        ints={"vendor_id": "VendorID", "passenger_count": "passenger_count"},
        timestamps={"pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"},
        keep=["tpep_pickup_datetime", "store_and_fwd_flag", *keep],
    )


def to_bronze(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type raw trip rows for bronze, never dropping a row.

    Renames to snake case, parses the two timestamps and the two integer
    columns leniently, derives ``pickup_date`` and keeps six columns (plus
    the columns named in ``keep``, such as the batch month, at the end).
    """
    require_columns(trips, BRONZE_SOURCE_COLUMNS, "trip batch")
    typed = _typed_trips(trips, keep)
    return typed.select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "store_and_fwd_flag",
        derive_date("pickup_datetime").alias("pickup_date"),
        *keep,
    )


def stage_trips(src: DataFrame) -> DataFrame:
    """Staging rows: surrogate key, renamed and typed columns, pickup date.

    The key hashes the vendor number and the pickup text exactly as stored,
    so it is computed before any parsing.  No filter and no deduplication:
    repeated rows and key collisions stay and are reported by the checks.
    """
    require_columns(src, BRONZE_SOURCE_COLUMNS, "source")
    typed = _typed_trips(src, ())
    return typed.select(
        surrogate_key("vendor_id", "tpep_pickup_datetime").alias("id"),
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        derive_date("pickup_datetime").alias("pickup_date"),
        "passenger_count",
        "store_and_fwd_flag",
    )


def vendor_totals(staging: DataFrame) -> DataFrame:
    """Per vendor (NULL is its own group): passengers summed, trips counted.

    ``SUM`` skips NULL counts and keeps negatives; ``COUNT(*)`` counts every
    row.  A few vendor keys and partial aggregation keep the single exchange
    tiny even when one vendor holds most trips.
    """
    return staging.groupBy("vendor_id").agg(
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def passengers_by_vendor(staging: DataFrame) -> DataFrame:
    """The vendor mart: vendor totals whose passenger total is positive."""
    return vendor_totals(staging).where(F.col("total_passengers") > 0)


def trips_by_pickup_day(staging: DataFrame) -> DataFrame:
    """Daily volume per vendor: trips and passengers by pickup day.

    Rows whose pickup did not parse form the NULL day.  A few hundred days
    times a few vendors: partial aggregation keeps the exchange small even
    for a stuck-clock day.
    """
    return staging.groupBy("pickup_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
    )


def total_fare(raw: DataFrame) -> DataFrame:
    """One row: the exact sum of ``fare_amount`` in cents, as a double.

    Each text is read as a decimal rounded to cents; NULL and non-numbers
    are skipped.  The sum is NULL when no row has a number.
    """
    return raw.agg(F.sum(parse_cents("fare_amount")).cast("double").alias("total_fare"))



def zone_travel_times(raw: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone: trips, and the exact medians of their seconds and fares.

    A trip counts if both zones and both times parse and it ends after it
    began.  Trips without a readable fare are left out of ``median_fare`` only.
    """
    picked, dropped = coerce_timestamp("tpep_pickup_datetime"), coerce_timestamp("tpep_dropoff_datetime")
    trips = raw.select(
        coerce_int("PULocationID", "PULocationID").alias("pickup_zone"),
        coerce_int("DOLocationID", "DOLocationID").alias("dropoff_zone"),
        (dropped - picked).cast("interval second").cast("bigint").alias("seconds"),
        parse_cents("fare_amount").cast("double").alias("fare"),
    )
    return (
        trips.where("pickup_zone is not null and dropoff_zone is not null and seconds > 0")
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.count("*").alias("trips"), F.median("seconds").alias("median_seconds"), F.median("fare").alias("median_fare"))
    )


def busiest_moment_by_day(raw: DataFrame) -> DataFrame:
    """Per pickup day, the most trips under way at one moment, and the day's first such moment.

    A trip counts if both times parse and it ends after it began.  It is no longer under
    way in the second in which it ends.  Trips begun on earlier days count until they end.

    Changes in the number of trips are summed per second, which collapses stuck clocks
    before the exchange, then run up within each day.  Only one row per day
    enters the last window, which carries the trips still under way over to later days.
    """
    trips = raw.select(
        coerce_timestamp("tpep_pickup_datetime").alias("picked"), coerce_timestamp("tpep_dropoff_datetime").alias("dropped")
    ).where("dropped > picked")
    midnight = F.col("picked").cast("date").cast("timestamp_ntz")

    def change(moment, by: int, begun: int):
        return F.struct(moment.alias("moment"), F.lit(by).alias("change"), F.lit(begun).alias("begun"))

    changes = trips.select(F.inline(F.array(change(F.col("picked"), 1, 1), change(F.col("dropped"), -1, 0), change(midnight, 0, 0))))
    moments = changes.groupBy("moment").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    day = F.col("moment").cast("date")
    in_day = Window.partitionBy("trip_date").orderBy("moment")
    carried = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moments.withColumn("trip_date", day)
        .withColumn("level", F.sum("change").over(in_day))
        .groupBy("trip_date")
        .agg(
            F.min(F.struct((-F.col("level")).alias("lowest"), F.col("moment"))).alias("peak"),
            F.sum("change").alias("change"),
            F.sum("begun").alias("begun"),
        )
        .withColumn("before", F.coalesce(F.sum("change").over(carried), F.lit(0)))
    )
    return days.where("begun > 0").select(
        "trip_date", (F.col("before") - F.col("peak.lowest")).alias("peak_trips"), F.col("peak.moment").alias("peak_at")
    )
