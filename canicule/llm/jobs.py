"""Corpus jobs over the stored tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm import (
    decontamination,
    fingerprints,
    html_text,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_files,
)
from canicule.llm.text import crc_bucket


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that an earlier one has."""
    docs = table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_passages(docs).select("doc_id", "text", "removed_lines")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(
        F.zip_with("hits.starts", "hits.ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda n, x: n + x
    )
    return found.select(
        "row.doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of its sources takes."""
    return mixing.mixed_sizes(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(crc_bucket("doc_id", 3) != 1)
    model = quality.fit_quality_model(docs, labels)
    held_out = F.coalesce(crc_bucket("row.doc_id", 3) == 1, F.lit(False))
    return quality.score_quality(docs, model).select(
        "row.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(crc_bucket("doc_id", 7) == 2, F.lit(False))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = language_model.score_documents(docs, docs.where(~held_out), vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document for the 32k piece vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of every document, written to compressed token files and read back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_files.new_folder(spark)
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, vocabulary, end_id=1)
    return token_files.read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and how well it survives an edit of half the text."""
    return fingerprints.edit_resistance(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages"))
