"""Each corpus operator applied to the whole tables of a folder.

Every function takes ``(spark, data_dir)``; the folder holds the Parquet tables
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.embedding_links import similar_embeddings
from fareline.llm.html_text import extract_main_text
from fareline.llm.jaccard_groups import similar_documents
from fareline.llm.language import predict_language, train_language
from fareline.llm.lexical_search import search_documents
from fareline.llm.line_dedup import drop_repeated_lines, line_keep_bitmaps
from fareline.llm.packing import pack_pieces, token_pieces
from fareline.llm.passages import shared_passages
from fareline.llm.sharding import assign_shards
from fareline.llm.toxicity import score_toxicity, train_toxicity
from fareline.llm.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the checksum of its id's digits modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what remains of every document without lines shared by five or more."""
    text = F.coalesce("text", F.lit(""))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", text.alias("text"), (breaks + 1).cast("bigint").alias("n_lines")
    )
    return drop_repeated_lines(docs, line_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language(docs.where(_fold(3) != 1))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), width=3, percent=90)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = F.coalesce("text", F.lit(""))
    return extract_main_text(pages).select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing_layout(_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pieces of the tokenised documents with checksums of their ids, packed into sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(Workspace(docs.sparkSession, "packing").table(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95; the first of each group is kept."""
    found = similar_embeddings(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier document."""
    return shared_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return search_documents(docs, _table(spark, data_dir, "benchmark"), k=50)
