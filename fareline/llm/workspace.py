"""Intermediate tables in the shared folder, removed when the session ends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareline.session import checkpoint_root


class Workspace:
    """A new folder below the shared checkpoint folder for one operator's tables.

    A table written there survives the loss of executors and cuts the lineage
    of what follows.  The folder belongs to this object alone; it is deleted
    when the session ends, so results that still read from it stay valid.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        file_system.mkdirs(folder)
        file_system.deleteOnExit(folder)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        path = f"{self.path}/{name}"
        schema = df.schema
        df.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)
