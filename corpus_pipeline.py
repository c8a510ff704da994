"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``; ``run``
writes every stage's result as Parquet in the session's shared folder and hands the
stored table to the next, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from canicule.llm.jobs import table
from canicule.sources.storage import job_dir, write_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality_model(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.5").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return _recounted(line_dedup.remove_repeated_passages(docs).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages that stand in the benchmark."""
    return _recounted(decontamination.remove_benchmark_passages(docs, table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the remaining documents by source weight into blocks of fixed length."""
    return mixing.mixed_texts(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again after its texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the stored mix."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = job_dir(spark, "corpus_pipeline", data_dir) + "/" + name.replace(" ", "_")
        docs = write_parquet(stage(spark, docs, data_dir), folder)
    return docs
