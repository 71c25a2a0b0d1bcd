"""Physical layout of model tables: day partitions, vendor clustering, modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATERIALIZATIONS = ("ephemeral", "view", "table")

# How each model layer is exposed by default, and the models that override
# their layer's setting: the source is inlined, staging would be a view but
# the staging model is a rebuilt table, and marts are tables.
LAYER_MATERIALIZATION = {"src": "ephemeral", "staging": "view", "mart": "table"}
MODEL_MATERIALIZATION = {"staging_trips": "table"}


def resolve_materialization(
    layer: str,
    model: str | None = None,
    layers: dict[str, str] = LAYER_MATERIALIZATION,
    models: dict[str, str] = MODEL_MATERIALIZATION,
) -> str:
    """The materialisation of ``model`` in ``layer``: the model's own setting
    wins over its layer's."""
    mode = models.get(model) if model else None
    mode = mode or layers.get(layer)
    if mode not in MATERIALIZATIONS:
        raise ValueError(f"no valid materialisation for layer {layer!r}, model {model!r}: {mode!r}")
    return mode


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str = "pickup_date",
    cluster_columns: Sequence[str] = (),
    replace: str = "table",
) -> None:
    """Write one directory per ``partition_column`` value at ``path``; NULL gets one of its own.

    The whole table is replaced, or with ``replace="days"`` only the values that ``df``
    holds: the files of all others stay as they are.
    """
    if replace not in ("table", "days"):
        raise ValueError(f"replace must be 'table' or 'days', got {replace!r}")
    # Set either way, so that the session's default does not matter.
    overwritten = "static" if replace == "table" else "dynamic"
    day_layout(df, partition_column, cluster_columns).write.mode("overwrite").option(
        "partitionOverwriteMode", overwritten
    ).partitionBy(partition_column).parquet(path)


def day_layout(df: DataFrame, partition_column: str, cluster_columns: Sequence[str]) -> DataFrame:
    """Arrange rows for a write partitioned by ``partition_column``.

    The rows are first rebalanced on the partition column: with adaptive execution Spark
    splits an oversized day (such as a stuck-clock day) over several tasks
    and merges small days, so no task holds a skewed day and the number of
    files stays proportional to the data.  Within each task the rows are
    sorted by the partition column and then ``cluster_columns``, so every
    written file keeps each cluster's rows together.
    """
    return df.hint("rebalance", partition_column).sortWithinPartitions(partition_column, *cluster_columns)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_column: str = "pickup_date",
    cluster_columns: Sequence[str] = ("vendor_id",),
    replace: str = "table",
) -> None:
    """Day partitions whose files keep each vendor's rows contiguous."""
    write_partitioned(df, path, partition_column, cluster_columns, replace)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back in its declared column order.

    Partition columns come back last from Parquet, so the declared order is
    restored with a projection.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def materialize(
    spark: SparkSession,
    df: DataFrame,
    mode: str,
    name: str | None = None,
    path: str | None = None,
    schema: T.StructType | None = None,
    write=None,
) -> DataFrame:
    """Expose a model's rows as a query, a temporary view or a rebuilt table.

    ``ephemeral`` returns the query itself, so it is inlined wherever it is
    used.  ``view`` registers a temporary view under ``name`` and reads it.
    ``table`` rebuilds the table at ``path`` in full (with ``write`` when a
    layout is needed) and reads it back, which also cuts the lineage.  All
    three give the same rows in the same column order.
    """
    if mode not in MATERIALIZATIONS:
        raise ValueError(f"mode must be one of {MATERIALIZATIONS}, got {mode!r}")
    if mode == "ephemeral":
        return df
    if mode == "view":
        if not name:
            raise ValueError("view mode needs a name")
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if not path:
        raise ValueError("table mode needs a path")
    if write is None:
        df.write.mode("overwrite").parquet(path)
    else:
        write(df, path)
    return read_table(spark, path, schema or df.schema)
