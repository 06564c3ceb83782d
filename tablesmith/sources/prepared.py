"""Uploaded numeric files prepared for training: gaps filled, columns scaled, written back as text.

Statistics are kept per file and column, so any number of files goes through the same few jobs, and a large file
is spread over many tasks until its lines are written in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.ranks import with_position
from tablesmith.session import cut_lineage
from tablesmith.sources.delimited import MISSING_TOKENS, NUMBER_PATTERN

#: How a value that stays unknown is written; an empty token would vanish between spaces.
GAP = "NA"
DECIMALS = 16


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _tokens(line: Column, by_commas: Column) -> Column:
    return F.when(by_commas, F.transform(F.split(line, ","), _trimmed)).otherwise(F.split(line, r"\s+"))


def _number(token: Column) -> Column:
    """The value of a finite decimal, else NULL."""
    value = F.when(token.rlike(NUMBER_PATTERN), token.cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


@dataclass
class UploadTables:
    """``lines(upload_id, line_no, values)`` of kept lines, ``heads(upload_id, by_commas, names)`` of all files, and
    ``rejected(upload_id, line_no, line, reason)``."""

    lines: DataFrame
    heads: DataFrame
    rejected: DataFrame


def parse_uploads(lines: DataFrame) -> UploadTables:
    """Split the lines of uploaded files, given as ``upload_id, file_name, line_no, line``, into numbers.

    Files named .csv split on commas, others on white space. A file's first line is a header if it holds a token that is
    neither a number nor missing. Empty lines are skipped. Lines with another number of tokens than the first, or
    with such a token, are rejected.
    """
    by_commas = F.lower("file_name").endswith(".csv")
    text = lines.select("upload_id", by_commas.alias("by_commas"), "line_no", _trimmed(F.col("line")).alias("line")).where("line != ''")
    split = text.withColumn("tokens", _tokens(F.col("line"), F.col("by_commas"))).withColumn("values", F.transform("tokens", _number))
    odd = F.exists(F.arrays_zip("tokens", "values"), lambda t: t["values"].isNull() & ~t["tokens"].isin(*MISSING_TOKENS))
    split = cut_lineage(split.withColumn("odd", odd))
    first = split.groupBy("upload_id").agg(F.min_by(F.struct("line_no", "tokens", "odd", "by_commas"), "line_no").alias("first"))
    numbered = F.transform("first.tokens", lambda _, k: F.concat(F.lit("X"), k))
    heads = first.select(
        "upload_id", "first.by_commas", F.when(F.col("first.odd"), F.col("first.tokens")).otherwise(numbered).alias("names"),
        F.when(F.col("first.odd"), F.col("first.line_no")).alias("header_line"),
    )
    data = split.drop("by_commas").join(heads, "upload_id").where("header_line IS NULL OR line_no != header_line")
    reason = F.when(F.size("tokens") != F.size("names"), "token_count").when(F.col("odd"), "not_numeric")
    judged = cut_lineage(data.select("upload_id", "line_no", "line", "values", reason.alias("reason")))
    return UploadTables(
        judged.where("reason IS NULL").select("upload_id", "line_no", "values"), heads.drop("header_line"),
        judged.where("reason IS NOT NULL").select("upload_id", "line_no", "line", "reason"),
    )


def scale_uploads(lines: DataFrame, low: float = 0.1, high: float = 1.0) -> DataFrame:
    """Fill the gaps of each file's columns with their means and scale the columns to ``low`` .. ``high``.

    A column without any known value, or with one value throughout, becomes NULL.
    """
    cells = lines.select("upload_id", F.posexplode("values").alias("k", "v"))
    columns = cells.groupBy("upload_id", "k").agg(F.avg("v").alias("mean"), F.min("v").alias("low"), F.max("v").alias("high"))
    fitted = columns.groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct("k", "mean", "low", "high"))).alias("fitted"))

    def scaled(v: Column, k: Column) -> Column:
        column = F.get("fitted", k)
        span = column["high"] - column["low"]
        return F.when(span > 0, F.lit(low) + F.lit(high - low) * (F.coalesce(v, column["mean"]) - column["low"]) / span)

    return lines.join(fitted, "upload_id").select("upload_id", "line_no", F.transform("values", scaled).alias("values"))


def write_uploads(lines: DataFrame, heads: DataFrame, path: str) -> DataFrame:
    """Write one text file per upload under ``path``: a header, then its lines in order, with its own separator.

    Comma-separated files get the extension .csv, the others, split by tabs, .txt. Returns ``upload_id, place,
    line_no``: where in its file each line went, the header being at 0.
    """
    placed = with_position(lines.withColumn("key", F.col("line_no")), [("key", True)], "place", ["upload_id"])
    placed = cut_lineage(placed.withColumn("place", F.col("place") + 1).drop("key"))
    names = heads.select("upload_id", F.lit(0).cast("long").alias("place"), F.col("names").alias("cells"))
    cells = F.transform("values", lambda v: F.when(v.isNull(), GAP).otherwise(F.format_string(f"%.{DECIMALS}f", v)))
    rows = names.unionByName(placed.select("upload_id", "place", cells.alias("cells"))).join(heads.select("upload_id", "by_commas"), "upload_id")
    rows = rows.select("upload_id", "place", "by_commas", F.when(F.col("by_commas"), F.array_join("cells", ",")).otherwise(F.array_join("cells", "\t")).alias("value"))
    rows = rows.repartition("upload_id").sortWithinPartitions("upload_id", "place")
    plain = {"sep": "\u0001", "quote": "", "escape": "", "emptyValue": ""}
    rows.where("by_commas").select("upload_id", "value").write.partitionBy("upload_id").options(**plain).csv(path)
    rows.where("not by_commas").select("upload_id", "value").write.mode("append").partitionBy("upload_id").text(path)
    return placed.select("upload_id", "place", "line_no")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """``upload_id, place, values`` for each line behind the headers of the files that ``write_uploads`` wrote."""
    text = spark.read.text(path).select(
        F.col("upload_id").cast("long"), "value", F.col("_metadata.file_name").endswith(".csv").alias("by_commas"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
    )
    placed = with_position(text, [("block", True), ("row", True)], "place", ["upload_id"]).where("place > 0")
    return placed.select("upload_id", "place", F.transform(_tokens(F.col("value"), F.col("by_commas")), _number).alias("values"))
