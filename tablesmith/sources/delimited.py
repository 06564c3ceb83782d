"""Delimited text: reading numeric tables, writing round-trip text, and ingesting uploaded lines.

``read_delimited`` splits on a literal delimiter with no quoting, as the numeric tools expect, and
casts every cell to DOUBLE. ``write_delimited`` writes a header and Spark's shortest round-trip
form of each double, with NULL as an empty field. ``ingest_upload_lines`` turns a table of
uploaded lines (one row per line of many files) into typed long-format cells, per-upload schemas
and a quarantine of rejected lines, all as DataFrame operations grouped by upload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING_TOKENS = ("unknown", "?", "NA", "")
# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_delimited(
    spark: SparkSession, path: str, sep: str = "\t", header: bool = True, names: Sequence[str] | None = None
) -> DataFrame:
    """Read delimited text with no quoting; every cell is cast to DOUBLE (bad numbers become NULL).

    Headerless files get names ``X0 .. X(k-2), Y`` unless ``names`` is given.
    """
    raw = spark.read.options(sep=sep, header=header, quote="", escape="", inferSchema=False).csv(path)
    if not header:
        k = len(raw.columns)
        default = [f"X{i}" for i in range(k - 1)] + ["Y"]
        raw = raw.toDF(*(names or default))
    elif names:
        raw = raw.toDF(*names)
    return raw.select([F.expr(f"try_cast(`{c}` as double)").alias(c) for c in raw.columns])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", decimals: int | None = None) -> None:
    """Write a header and one line per row; doubles in round-trip form or with fixed decimals."""
    out = df
    if decimals is not None:
        out = df.select(
            [
                F.format_string(f"%.{decimals}f", F.col(f.name)).alias(f.name)
                if f.dataType.typeName() == "double"
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    out.write.mode("errorifexists").options(sep=sep, header=True, quote="", escape="", nullValue="").csv(path)


def ingest_upload_lines(lines: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> dict[str, DataFrame]:
    """Parse uploaded delimited files held one line per row.

    Input columns: ``upload_id, file_name, line_no, line``. Lines lose a trailing carriage return
    and surrounding spaces; empty lines are skipped. ``.csv`` files split on commas, others on runs
    of tabs or spaces. The first kept line is a header when any token is neither a number nor a
    missing token; otherwise names are ``X0 .. X(k-2), Y``. Missing tokens become NULL. A data line
    with the wrong token count or a non-numeric token is quarantined whole.

    Returns ``cells`` (upload_id, line_no, column_name, value), ``schemas`` (upload_id, position,
    column_name) and ``quarantine`` (upload_id, line_no, line, reason).
    """
    miss = [m for m in missing]
    text = F.trim(F.regexp_replace(F.col("line"), r"\r+$", ""))
    kept = lines.select("upload_id", "file_name", "line_no", text.alias("text")).where(F.col("text") != "")
    is_csv = F.lower(F.col("file_name")).endswith(".csv")
    tokens = F.when(is_csv, F.split(F.col("text"), ",")).otherwise(F.split(F.col("text"), r"[ \t]+"))
    tok = kept.withColumn("tokens", F.transform(tokens, lambda t: F.trim(t)))

    tok = tok.withColumn(
        "kinds",
        F.expr(
            "transform(tokens, t -> CASE WHEN array_contains(array("
            + ",".join("'" + m.replace("'", "''") + "'" for m in miss)
            + "), t) THEN 'missing' WHEN t RLIKE '" + NUMBER_PATTERN + "' THEN 'number' ELSE 'text' END)"
        ),
    )
    first = tok.groupBy("upload_id").agg(
        F.min_by(F.struct("line_no", "tokens", "kinds"), F.col("line_no")).alias("_h")
    )
    heads = first.select(
        "upload_id",
        F.col("_h.line_no").alias("_head_line"),
        F.exists("_h.kinds", lambda k: k == "text").alias("has_header"),
        F.col("_h.tokens").alias("tokens"),
    )
    names = F.when(
        F.col("has_header"), F.col("tokens")
    ).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size("tokens") - 1),
            lambda i: F.when(i == F.size("tokens") - 1, F.lit("Y")).otherwise(F.concat(F.lit("X"), i.cast("string"))),
        )
    )
    heads = heads.select("upload_id", "_head_line", "has_header", names.alias("names"))
    data = tok.join(heads, on="upload_id").where(
        ~(F.col("has_header") & (F.col("line_no") == F.col("_head_line")))
    )
    reason = F.when(F.size("tokens") != F.size("names"), F.lit("token_count")).when(
        F.exists("kinds", lambda k: k == "text"), F.lit("not_numeric")
    )
    judged = data.withColumn("reason", reason)
    quarantine = judged.where(F.col("reason").isNotNull()).select("upload_id", "line_no", F.col("text").alias("line"), "reason")
    good = judged.where(F.col("reason").isNull())
    cells = good.select(
        "upload_id",
        "line_no",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("tokens").alias("t"), F.col("kinds").alias("k"))).alias("pos", "c"),
    ).select(
        "upload_id",
        "line_no",
        F.col("c.n").alias("column_name"),
        F.when(F.col("c.k") == "number", F.expr("try_cast(c.t AS DOUBLE)")).alias("value"),
    )
    schemas = heads.select("upload_id", F.posexplode("names").alias("position", "column_name"))
    return {"cells": cells, "schemas": schemas, "quarantine": quarantine}
