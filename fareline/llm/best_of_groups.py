"""The first rows of every group, inside a task and across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leading(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores of each group, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def first_of_groups(rows: DataFrame, groups: list[str], order: list[Column], k: int, parts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank`` from 1.

    Every group is cut into ``parts`` by a hash of its rows, so that a group of
    any size is sorted by many tasks and only ``parts * k`` of its rows meet in one.
    """
    best = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    within = Window.partitionBy(*groups, "_part").orderBy(*order)
    best = best.withColumn("_place", F.row_number().over(within)).where(F.col("_place") <= k).drop("_part", "_place")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
