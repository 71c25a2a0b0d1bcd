"""Folders that a job makes for itself and removes when it is done."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fareline.sources.months import join_path


def _hadoop_path(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    folder, file_system = _hadoop_path(spark, path)
    return file_system.exists(folder)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder below ``parent`` for the time of a ``with`` block.

    Its name starts with ``_``, so readers of ``parent`` skip it.
    """
    path = join_path(parent, f"_own-{uuid.uuid4().hex}")
    folder, file_system = _hadoop_path(spark, path)
    file_system.mkdirs(folder)
    try:
        yield path
    finally:
        file_system.delete(folder, True)
