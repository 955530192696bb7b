"""From raw documents to token ids: five stages, each on what the one before it kept.

Every stage takes (spark, docs, data_dir) and returns documents with the columns they came with; the last
returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import byte_pairs, contamination, near_duplicates, quality_rules, repeated_passages
from tickstream.session import run_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_running_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _only(docs, quality_rules.judge_documents(docs).where("kept"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of nearly equal documents, keep the one with the smallest doc_id."""
    return _only(docs, near_duplicates.find_classes(docs).where("doc_id = class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and keep the line breaks of the rest; documents of which nothing is left go."""
    cut = repeated_passages.remove_repeated_passages(docs, layout=True).where("n_removed < n_words")
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("docs.text"))
    joined = docs.alias("docs").join(cut.alias("cut"), F.col("docs.doc_id") == F.col("cut.doc_id"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return joined.select(*(new[x].alias(x) if x in new else F.col(f"docs.`{x}`") for x in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return _only(docs, contamination.find_items(docs, items).where(~contamination.is_contaminated()))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of each document."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality rules", keep_running_text),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_copies),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES:
        folder = run_dir(spark, "corpus_pipeline")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
