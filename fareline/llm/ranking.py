"""Gapless ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_rank(rows: DataFrame, group: str, order: list[str], slices: int = 64) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each value of ``group``.

    Each group is cut into ``slices`` by a hash of the ``order`` columns, so a
    group holding most of the rows is still ranked by many tasks.  ``rows``
    must give the same rows each time it is read.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (
        sliced.withColumn("_place", F.row_number().over(inside))
        .join(starts, [group, "_slice"])
        .withColumn("rank", F.col("_start") + F.col("_place") - 1)
        .drop("_slice", "_start", "_place")
    )
