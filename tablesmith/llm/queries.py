"""Ready-made jobs over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import (
    hard_negatives, language, minhash, mixing, periodic_runs, quantised, secret_scan, spaced_seeds, token_cache, toxicity, warc, wrappers,
)
from tablesmith.session import fresh_dir

CONTEXT_TOKENS = 2048
TOXIC = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_cache.count_tokens(docs, tokenizer, cache_dir or fresh_dir(spark, "token_counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    mixed = mixing.mix_documents(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.withColumnRenamed("lang_score", "score")


def _occurrences(values: Column, wanted: int) -> Column:
    return F.size(F.filter(values, lambda value: value == wanted)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets per document: counts by kind and the positions of all findings."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, ledger_dir or fresh_dir(spark, "secret_ledger"))
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = [_occurrences(F.col("spans.kind"), k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS)]
    return found.select("doc_id", *count, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def toxicity_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model of ``docs``, with the labels of documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it reaches the limit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, spark, data_dir)
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the benchmark text and the place of the overlap."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    items = _table(spark, data_dir, "benchmark")
    found = spaced_seeds.overlaps(docs, items)
    names = items.select("item_id", spaced_seeds.text_key().alias("item")).distinct()
    return docs.select("doc_id", spaced_seeds.text_key().alias("key")).join(found, "key").join(names, "item").select("doc_id", "item_id", "start", "n_words", "n_same")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return wrappers.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = folder or fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return quantised.similar_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of its repeating stretches, the most repetitive one, and digests of all of them and of
    the text without the repeats."""
    found = periodic_runs.fold_repeats(docs.select("doc_id", "text"))
    # Exponents are compared by cross-multiplication; the first of equal ones stays.
    top = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("folded", F.lit("")), 256).alias("collapsed_sha256"),
    )
    return found.select("doc_id", "n_runs", "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def training_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector by id."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
