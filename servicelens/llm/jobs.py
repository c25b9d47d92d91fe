"""Jobs over whole tables: ``(spark, root)``, where ``root`` holds the Parquet tables.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from servicelens.llm import decontamination, exact_copies, id_store, language_model, near_duplicates, packing, prefix_tokens, quality_rules, repeats, url_filter, warc

# Explicit verdicts: host and start of the path; subdomains are included.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list each record."""
    return warc.read_archives(warc.write_archives(_table(spark, root, "pages")), keep_payload=False)


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token id shards and read each document's place back."""
    manifest = id_store.write_ids(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return id_store.read_ids(spark, manifest, keep_ids=False)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds 1,024 tokens."""
    return prefix_tokens.document_token_counts(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json")).drop("steps")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and verdict of every document, by rules learned from the labels."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    judged = quality_rules.judge(documents, quality_rules.learn_rules(documents, _table(spark, root, "labels")))
    return judged.select("doc_id", *[f"quality_counts.{c}" for c in quality_rules.COUNTS[:5]], "base_failed", "kept")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, also with changed words."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class and links of every document among texts with 0.8 or more of their 5-word shingles in common."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    documents = _table(spark, root, "documents")
    model = language_model.train(documents.filter(~language_model.held_out(documents["doc_id"])))
    return language_model.score_documents(documents, model)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.removal_report(_table(spark, root, "documents"))


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text but for white space."""
    return exact_copies.find_copies(_table(spark, root, "documents"))
