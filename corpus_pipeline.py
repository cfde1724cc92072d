"""From raw documents to token records for training: five stages, each written before the next one reads it.

Each stage takes (spark, docs, data_dir) and returns a DataFrame with the columns of documents, the last one
a description of the token records it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.config import shared_state_dir
from cellarflow.llm.compression_bands import compression_quality
from cellarflow.llm.curriculum import mix_sources, training_order, word_count
from cellarflow.llm.near_duplicates import near_duplicate_groups
from cellarflow.llm.queries import token_records
from cellarflow.llm.template_matching import benchmark_matches


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose words, repeats and compression are those of prose.

    Null and empty texts have under 20 words and go. Each row is judged by its own text alone, so repeated rows stay or go together.
    """
    return compression_quality(docs).where("measures.kept").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose runs of five words are at least 80 % the same: the one with the least id.

    Documents without an id are not compared and stay, and so do null and empty texts. Of rows with the same id, all stay if one does.
    """
    known = docs.where("doc_id is not null")
    groups = near_duplicate_groups(known, shared_state_dir(spark, "near-duplicates"))
    dropped = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, neither as it is nor with other numbers, names or units.

    Null and empty texts hold none and stay. Rows with the same id are judged each by its own text.
    """
    matches = benchmark_matches(docs.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = matches.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    rows = docs.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("document.text") == F.col("found_hash"))
    return rows.join(found, same, "left_anti").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order.

    Documents without words, null texts included, are never taken. A null source is one of its own, and repeated rows count each.
    """
    return training_order(mix_sources(docs, word_count(F.col("text"))))


def binary_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token records of the documents, as read back from their files: one for each row, null texts as empty ones, in order of id, nulls first."""
    return token_records(spark, docs)


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("token records", binary_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; every stage's result stays in a fresh shared folder."""
    folder = shared_state_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
