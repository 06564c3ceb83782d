"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts by language over all labelled rows. The log-probability matrix has one
row per language and a fixed number of columns; it is broadcast, and whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import slices

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # float32, languages x buckets
    prior: np.ndarray


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes per text and, for each order, the bucket of the n-gram that ends at each byte of the joined texts.

    Texts are lower-cased and start with a space, so n-grams do not reach into the text before by more
    than that; characters are taken as UTF-8 bytes.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    joined = pc.binary_join_element_wise(pa.scalar("  ", pa.large_string()), lowered, pa.scalar("", pa.large_string()))
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    offset = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(joined.buffers()[2], np.uint8)[offset[0] : offset[-1]].astype(np.uint32)
    out = np.empty((len(ORDERS), len(raw)), np.uint32)
    value = np.zeros(len(raw), np.uint32)
    for k, order in enumerate(ORDERS):
        back = np.r_[np.full(min(order - 1, len(raw)), 32, np.uint32), raw[: max(len(raw) - order + 1, 0)]]
        value = (value * np.uint32(257) + back + np.uint32(1)) * np.uint32(0x9E3779B1)
        out[k] = (value ^ (value >> np.uint32(15))) & np.uint32(BUCKETS - 1)
    return sizes, out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        for piece in slices(batch, "text"):
            sizes, grams = ngram_buckets(piece.column("text"))
            ends = np.cumsum(sizes)
            for lang, size, end in zip(piece.column("lang").to_pylist(), sizes, ends, strict=True):
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(grams[:, end - size : end].ravel(), minlength=BUCKETS) if size > 2000 else 0
                if size <= 2000:
                    np.add.at(total, grams[:, end - size : end].ravel(), 1)
                rows[lang] = rows.get(lang, 0) + 1
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(used) + 1), pa.string()), pa.array(np.r_[-1, used]), pa.array(np.r_[rows[lang], total[used]])],
            ["lang", "bucket", "n"],
        )


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row of ``labelled(text, lang)`` with a language; what reaches the driver is one row per language and bucket."""
    sums = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sums["lang"].unique())
    counts, rows = np.zeros((len(languages), BUCKETS)), np.ones(len(languages))
    place = sums["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int)
    bucket, n = sums["bucket"].to_numpy(int), sums["n"].to_numpy(float)
    counts[place[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    rows[place[bucket < 0]] = n[bucket < 0]
    log_prob = np.log(counts + smoothing) - np.log(counts.sum(1, keepdims=True) + smoothing * BUCKETS)
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(rows / rows.sum()))


def _scorer(broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_prob, prior = broadcast.value
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = piece.column("text")
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                if languages:
                    sizes, grams = ngram_buckets(texts)
                    starts = np.cumsum(sizes) - sizes
                    sums = np.stack([np.add.reduceat(row[grams].sum(0, dtype=np.float64), starts) for row in log_prob]) + prior[:, None]
                    best = sums.argmax(0)
                    score = 1 / np.exp(sums - sums.max(0)).sum(0)
                    names = [languages[k] if known else UNKNOWN for k, known in zip(best, letters, strict=True)]
                else:
                    names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                rest = [piece.column(k) for k in range(piece.num_columns) if piece.schema.names[k] != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                    [*(n for n in piece.schema.names if n != "text"), "lang_pred", "lang_score"],
                )

    return score


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` but text, with ``lang_pred`` and ``lang_score``, the posterior probability.

    NULL texts and texts without a letter get ``und`` and 0. Ties go to the first language by name.
    Existing columns of those names are replaced. Without any training row every text gets ``und``.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "lang_score")]
    rows = docs.select(*kept, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(
        _scorer(docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prob, model.prior))), (schema + ", " if schema else "") + "lang_pred string, lang_score double"
    )
