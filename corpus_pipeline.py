"""Prepare a training corpus: drop toxic texts, near-duplicates and benchmark leaks, mask secrets, mix the sources.

Each stage reads the documents that the one before it kept and returns them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import minhash, mixing, queries, secret_scan, spaced_seeds, toxicity
from tablesmith.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    model = queries.toxicity_model(docs.select("doc_id", "text"), spark, sf_dir)
    return toxicity.score_toxicity(docs, model, keep_text=True).where(F.col("toxicity") < queries.TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80% or more.

    Rows without a doc_id are told apart by their text; of rows that repeat an id and a text one stays.
    """
    key = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))
    kept = minhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return spaced_seeds.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_scan.mask_secrets(docs, fresh_dir(spark, "secret_ledger")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
