"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

data_dir holds documents (doc_id, text, lang), labels (doc_id, quality, toxic), benchmark (item_id,
text) and embeddings (vec_id, embedding) as Parquet. Jobs with a learned model keep a fifth of the documents out of training, by a hash of doc_id,
and mark them held_out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import (
    byte_pairs,
    contamination,
    language_model,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_passages,
    shingle_join,
    token_files,
    toxicity,
    whitening,
)
from tickstream.session import run_dir

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _in_fold(fold: int) -> Column:
    """Whether a document belongs to one of five folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"),
        *(x for x in scores.columns if x not in ("doc_id", "score")),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of nearly equal documents that each document belongs to."""
    return near_duplicates.find_classes(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read back where each begins, its length and its checksum."""
    folder = run_dir(spark, "tokens")
    token_files.write(_table(spark, data_dir, "documents"), folder)
    return token_files.checksums(spark, folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, and its sentences at fault."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(documents, labels.where(~_in_fold(0)), "toxic")
    return _verdicts(toxicity.score(documents, model), TOXIC_FROM)


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    encoded = byte_pairs.encode(_table(spark, data_dir, "documents"))
    ids = F.sha2(F.array_join("ids", " "), 256)
    decoded = byte_pairs.decode(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), "ids"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and from which items."""
    found = contamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document under a hidden Markov model, beside that of single words."""
    scores = language_model.score_documents(_table(spark, data_dir, "documents"), ~_in_fold(1))
    return scores.select("doc_id", _in_fold(1).alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by its statistics."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_model.fit(documents, labels.where(~_in_fold(0)), "quality")
    return _verdicts(quality_model.score(documents, model), GOOD_FROM)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def passage_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the words that stay."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding; a deviation past 64 bits is null."""
    rows = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"))
