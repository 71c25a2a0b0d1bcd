"""Session helpers: a configured builder and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (coalescing,
# skew splitting, rebalanced writes) and zone-less timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Target size of shuffle partitions after coalescing and skew splitting;
    # with many shuffle partitions configured, AQE merges them to this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def builder(app_name: str = "fareline", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write tables or stream progress keep them below it, so
    they survive the loss of any executor.  Raises when the setting is
    missing, because a machine-local folder would not survive.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable folder for ``job`` run over ``source`` below the checkpoint root.

    The same job over the same source always gets the same folder, so a
    rerun rebuilds (replaces) its tables instead of piling up copies.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "fareline", job, digest, *parts])
