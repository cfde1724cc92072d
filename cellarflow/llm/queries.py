"""The text operations as jobs over a folder of tables."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.config import shared_state_dir
from cellarflow.llm.compression_bands import compression_quality
from cellarflow.llm.curriculum import mix_sources, word_count
from cellarflow.llm.dataset_manifest import folded, membership_proofs, record_digest
from cellarflow.llm.main_text import extract_main_text
from cellarflow.llm.near_duplicates import near_duplicate_groups
from cellarflow.llm.quality_classifier import learn_quality, score_quality
from cellarflow.llm.repeated_passages import remove_repeats
from cellarflow.llm.sequence_records import read_records, write_records
from cellarflow.llm.suffix_tree_lm import score_texts
from cellarflow.llm.template_matching import benchmark_matches
from cellarflow.llm.token_attribution import passage_sections, section_tokens
from cellarflow.llm.word_tokens import tokenizer_definition


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether its compression is that of prose."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return compression_quality(documents.select("doc_id", "text")).select("document.doc_id", "measures.*")


def token_records(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids as binary records in a fresh shared folder, and describe what the files hold."""
    folder = shared_state_dir(spark, "token-records")
    write_records(documents, folder, tokenizer_definition(tokenizer), end_id=1)
    return read_records(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token records."""
    return token_records(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes, and when, in training order."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(documents, F.col("size"))
    first = F.get("passes", F.lit(0))["position"]
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(
        F.asc_nulls_last("position"), "doc_id")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is by word counts and by a suffix tree, both learned from six sevenths of all documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    scored = score_texts(documents, "text", ~F.col("held_out"), shared_state_dir(spark, "language-scores"))
    return scored.select("document.doc_id", "document.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_passage_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each passage of each document has when the document is encoded whole: lines, and the parts of 1,000 characters of longer ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return section_tokens(documents, tokenizer_definition(tokenizer), sections=passage_sections).withColumnRenamed("key", "doc_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by pairs of words in a row."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, shared_state_dir(spark, "near-duplicates"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, as it is or with other numbers, names or units."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("item").alias("item_id"), "share", "same_values")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur again anywhere."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), shared_state_dir(spark, "repeats"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a hash tree of the whole table, and whether its proof still holds after some texts were put into lower case."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    records = documents.select("doc_id", "source", record_digest(*others, F.col("text")).alias("leaf"),
                               F.when(tampered, record_digest(*others, lowered)).alias("changed"))
    found = membership_proofs(records, "source", "doc_id", "leaf", shared_state_dir(spark, "manifest"))
    siblings = F.flatten(F.transform("proof", lambda step: step.siblings))
    result = found.select("record.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                          folded(F.coalesce("record.changed", "leaf"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of four fifths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    machine = learn_quality(documents, labels.where(~held_out), "quality", metadata=("n_chars",))
    scored = score_quality(documents, machine, metadata=("n_chars",)).select("document.doc_id", "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
