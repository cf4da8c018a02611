"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``; all but the last return the columns
of ``docs``. :func:`run` writes every stage's result as Parquet to the session's
shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.benchmark_passages import find_passages
from patent_spark.llm.line_chunks import remove_repeated_chunks
from patent_spark.llm.sequence_packing import pack, tokenised_pieces
from patent_spark.llm.similar_documents import similar_groups
from patent_spark.llm.text_quality import judge_quality
from patent_spark.sources.tables import new_output_dir, read_table

SEQUENCE_TOKENS = 2048


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, judge_quality(docs, os.environ["TOKENIZER_DIR"]).filter("kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without line passages that stand earlier in the corpus."""
    return remove_repeated_chunks(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return _only(docs, similar_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _only(docs, find_passages(docs, read_table(spark, data_dir, "benchmark")).filter("n_hit = 0"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenised_pieces(docs, vocabulary, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
