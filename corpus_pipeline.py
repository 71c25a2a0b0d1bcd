"""Clean a text corpus for training, stage by stage, and pack what remains.

Every stage reads what its predecessor kept, over the whole table.  All stages
but the last return the columns of ``documents``; the last returns the place of
each document's tokens in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.jaccard_groups import similar_documents
from fareline.llm.line_dedup import drop_repeated_lines, line_keep_bitmaps
from fareline.llm.queries import packing_layout
from fareline.llm.toxicity import score_toxicity, train_toxicity
from fareline.llm.workspace import Workspace


def _carried(docs: DataFrame) -> DataFrame:
    """The documents' ids and texts, with the whole rows beside them so that no other column can clash."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(_carried(docs), train_toxicity(docs, labels)).where("score < 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that five or more documents share from all but one of them; those without an id keep theirs."""
    kept = drop_repeated_lines(_carried(docs), line_keep_bitmaps(docs))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all without an id."""
    groups = similar_documents(docs.select("doc_id", "text"))
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; a hash of the text stands in for a missing id."""
    known = _carried(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    leaks = find_benchmark_items(known.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return known.join(leaks.select("doc_id"), "doc_id", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing the result of each."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.table(stage(spark, docs, data_dir), name)
    return docs
