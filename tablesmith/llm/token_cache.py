"""Token counts through a cache keyed by content and tokenizer version.

The cache is a Parquet folder of ``(key, n_tokens)``. A key digests the tokenizer file and the text
with its white space folded, so equal contents are encoded once, ever, and a new tokenizer file
never meets old counts. Only distinct contents that the cache lacks are encoded and appended.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import slices, split_words

_CACHE = "key binary, n_tokens long"
#: Counts of words that one Python worker remembers between batches.
REMEMBERED_WORDS = 500_000
_remembered: dict[str, dict[str, int]] = {}


def content_key(version: str, text: str = "text") -> Column:
    folded = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.unhex(F.sha2(F.concat(F.lit(version + ":"), folded), 256))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zlib.compress(t.as_buffer(), 1) if t.is_valid else zlib.compress(b"", 1) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(packed, pa.binary())], ["key", "packed"])


def word_token_counts(words: np.ndarray, tokenizer, known: dict[str, int]) -> np.ndarray:
    """Tokens of each word by the library; ``known`` is filled with what had to be encoded."""
    missing = [w for w in words if w not in known]
    for start in range(0, len(missing), 10_000):
        part = missing[start : start + 10_000]
        known.update(zip(part, (len(e) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
    return np.fromiter((known[w] for w in words), np.int64, len(words))


def _encoder(source: str, version: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = _remembered.setdefault(version, {})
        for batch in batches:
            texts = pa.array([zlib.decompress(t.as_buffer()).decode() for t in batch.column("packed")], pa.large_string())
            whole = pa.RecordBatch.from_arrays([batch.column("key"), texts], ["key", "text"])
            for piece in slices(whole, "text", 8 << 20):
                counts, codes, words = split_words(piece.column("text"))
                per_word = word_token_counts(words, tokenizer, known)[codes]
                sums = np.r_[0, np.cumsum(per_word)]
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(sums[ends] - sums[ends - counts])], ["key", "n_tokens"])
                if len(known) > REMEMBERED_WORDS:
                    known.clear()

    return encode


def read_cache(spark, cache_dir: str) -> DataFrame:
    """The cached counts; none if nothing has been written yet."""
    try:
        return spark.read.schema(_CACHE).parquet(cache_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CACHE)


def count_tokens(docs: DataFrame, tokenizer_json: str, cache_dir: str) -> DataFrame:
    """All columns of ``docs`` but text, with ``n_bytes`` and ``n_tokens`` of each row's whole text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens never span white space and
    which drops white space (a word-level BPE), so a text's count is the sum over its words. No begin
    or end tokens are added. NULL counts as empty: 0 bytes and 0 tokens. Repeated rows stay.
    Columns that are already named n_bytes or n_tokens are replaced.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()[:16]
    contents = docs.select(content_key(version).alias("key"), "text").mapInArrow(_pack, "key binary, packed binary")
    contents = contents.groupBy("key").agg(F.first("packed").alias("packed"))
    misses = contents.join(read_cache(spark, cache_dir).select("key"), "key", "left_anti")
    misses.mapInArrow(_encoder(tokenizer_json, version), _CACHE).write.mode("append").parquet(cache_dir)
    cached = read_cache(spark, cache_dir).groupBy("key").agg(F.max("n_tokens").alias("_tokens"))
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]
    rows = docs.select(*kept, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), content_key(version).alias("key"))
    return rows.join(cached, "key", "left").select(*kept, "n_bytes", F.col("_tokens").alias("n_tokens"))
