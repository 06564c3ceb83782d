"""Find secrets with an incremental ledger of scanned contents, in DataFrame functions only.

Every text is addressed by its SHA-256. The ledger is a Parquet folder with one row per content and
rule version. A run scans each content that the ledger lacks once, appends what it finds, and joins
the findings back to every document that holds the content.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of one character class are matched whole, so their least length can stand in the pattern.
PATTERNS = (ASSIGN, r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}")
LEAST_VALUE = 6
RULE_VERSION = "1"

_LEDGER = "blob string, rules string, spans array<struct<start:int,kind:int,end:int>>"


def blob_id(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``(blob, spans)`` for each row of ``blobs(blob, text)``; spans are sorted and empty if nothing is found.

    Offsets count code points, the end is exclusive. A match's offset is the length of all gaps and
    matches before it, summed in a window over one text's matches.
    """
    per_kind = [F.struct(F.lit(k).alias("kind"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("hits")) for k, p in enumerate(PATTERNS)]
    seen = F.struct(F.lit(-1).alias("kind"), F.array(F.lit("")).alias("hits"))  # keeps texts without findings
    found = blobs.select("blob", "text", F.inline(F.array(*per_kind, seen))).where(F.size("hits") > 0)
    gaps = F.array(F.lit(""))
    for k, p in enumerate(PATTERNS):
        gaps = F.when(F.col("kind") == k, F.split("text", p, -1)).otherwise(gaps)
    pieces = found.select("blob", "kind", F.posexplode(F.arrays_zip(gaps.alias("gap"), F.col("hits").alias("hit"))).alias("at", "piece"))
    pieces = pieces.select("blob", "kind", "at", F.col("piece.gap").alias("gap"), F.col("piece.hit").alias("hit"))
    width = F.coalesce(F.length("hit"), F.lit(0))
    end = F.sum(F.length("gap") + width).over(Window.partitionBy("blob", "kind").orderBy("at")).cast("int")
    valid = F.col("hit").isNotNull() & (F.col("kind") >= 0) & ((F.col("kind") > 0) | (F.length(F.regexp_extract("hit", ASSIGN, 2)) >= LEAST_VALUE))
    pieces = pieces.select("blob", F.when(valid, F.struct((end - width).alias("start"), "kind", end.alias("end"))).alias("span"))
    return pieces.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def read_ledger(spark, ledger_dir: str) -> DataFrame:
    """The ledger's rows; none if nothing has been written yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def update_ledger(docs: DataFrame, ledger_dir: str, rules: str = RULE_VERSION) -> DataFrame:
    """Scan the contents of ``docs.text`` that the ledger lacks for ``rules``, append them and return the ledger.

    If a run is repeated or two runs overlap, a content may be listed twice with the same spans.
    """
    spark = docs.sparkSession
    known = read_ledger(spark, ledger_dir).where(F.col("rules") == rules).select("blob")
    contents = docs.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    fresh = scan_blobs(contents.join(known, "blob", "left_anti"))
    fresh.select("blob", F.lit(rules).alias("rules"), "spans").write.mode("append").parquet(ledger_dir)
    return read_ledger(spark, ledger_dir).where(F.col("rules") == rules).groupBy("blob").agg(F.first("spans").alias("spans"))


def find_secrets(docs: DataFrame, ledger_dir: str, rules: str = RULE_VERSION) -> DataFrame:
    """All columns of ``docs`` but text, and ``spans``: the secrets in each row's whole text.

    NULL and empty texts have no spans. Repeated rows stay and share one scan.
    """
    ledger = update_ledger(docs, ledger_dir, rules).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    kept = [c for c in docs.columns if c not in ("text", "spans")]
    rows = docs.select(*kept, blob_id().alias("_blob"))
    return rows.join(ledger, "_blob", "left").select(*kept, F.col("_spans").alias("spans"))


def mask_secrets(docs: DataFrame, ledger_dir: str, mask: str = "[secret]", rules: str = RULE_VERSION) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; spans that overlap become one mask."""
    ledger = update_ledger(docs, ledger_dir, rules).where(F.size("spans") > 0)
    ledger = ledger.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, step, rest))
    return docs.withColumn("_blob", blob_id()).join(ledger, "_blob", "left").withColumn("text", masked).select(*docs.columns)
