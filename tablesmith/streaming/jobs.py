"""Structured Streaming jobs: a restartable latest-version upsert, outlier flags and scoring.

Every stream keeps its progress in a checkpoint folder, so stopping and starting it again resumes
after the last committed micro-batch. The upsert writes each micro-batch's merge as a complete new
table version numbered by the batch id: replaying a batch after a failure rewrites the same
version with the same rows, so a restart neither loses nor duplicates anything. Flags and scores
are stateless row-wise steps appended to a Parquet sink, whose commit log makes them
exactly-once. No watermark is set, so no late row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.ranks import _small
from tablesmith.operators.versions import clean_nans
from tablesmith.sources import store


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files matching ``path`` (a folder or a pattern of files in
    one folder) with the given schema."""
    reader = spark.readStream.schema(schema).option("basePath", path.rsplit("/", 1)[0])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_upsert_stream(
    source: DataFrame, table_dir: str, checkpoint: str, key: str, version_col: str, nan_cols=(),
) -> None:
    """Merge every micro-batch into the versioned table at ``table_dir`` (newest ``version_col``
    per ``key`` wins, exact repeats collapse, NaN becomes NULL); runs until the input is drained."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_nans(batch, nan_cols)
        store.upsert(cleaned, table_dir, key, version_col, version=batch_id + 1)

    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_append_stream(flagged: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append a stateless stream to a Parquet sink until the input is drained."""
    query = (
        flagged.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def flag_power_outliers(readings: DataFrame, fences: DataFrame) -> DataFrame:
    """Stream-static join to per-plant fences: power strictly outside them is an outlier; NULL
    when power is NULL or NaN or the plant has no fences."""
    power = F.nanvl(F.col("power"), F.lit(None).cast("double"))
    joined = readings.join(_small(fences.select("plant_id", "lower", "upper")), "plant_id", "left")
    return joined.select(
        "reading_id", "plant_id", "loaded_at", power.alias("power"),
        F.when(power.isNull() | F.col("lower").isNull(), F.lit(None).cast("boolean"))
        .otherwise((power < F.col("lower")) | (power > F.col("upper"))).alias("is_outlier"),
    )
