"""Ingest uploaded delimited text files held one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import fresh_dir
from tablesmith.sources.delimited import ingest_upload_lines
from tablesmith.sources.prepared import parse_uploads, read_uploads, scale_uploads, write_uploads
from tablesmith.sources.tables import read_table


def delimited_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every upload into typed cells (written per upload), its schema (names in order) and
    a quarantine of rejected lines with a reason; returns the cells."""
    out_dir = out_dir or fresh_dir(spark, "delimited_ingest")
    parsed = ingest_upload_lines(read_table(spark, data_dir, "upload_lines"))
    parsed["quarantine"].write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    parsed["schemas"].write.mode("errorifexists").parquet(f"{out_dir}/schemas")
    parsed["cells"].write.mode("errorifexists").partitionBy("upload_id").parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    return cells.select(F.col("upload_id").cast("long"), "line_no", "column_name", "value")


def upload_preparation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill and scale every uploaded file, write it back as numeric text with its own separator, and return its lines as
    read from there; rejected lines are written with a reason."""
    out_dir = out_dir or fresh_dir(spark, "upload_preparation")
    parsed = parse_uploads(read_table(spark, data_dir, "upload_lines"))
    parsed.rejected.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    places = write_uploads(scale_uploads(parsed.lines), parsed.heads, f"{out_dir}/prepared")
    read = read_uploads(spark, f"{out_dir}/prepared")
    return places.join(read, ["upload_id", "place"]).select("upload_id", "line_no", "values")
