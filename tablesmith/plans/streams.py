"""Streaming jobs over turbine readings and bank contacts.

Each job reads its table as a stream, keeps progress in a checkpoint folder under the job's
output folder, and returns the final table once the available input has been processed. Calling
a job again with the same ``out_dir`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.outliers import iqr_bounds
from tablesmith.plans.contacts import contact_score
from tablesmith.session import fresh_dir
from tablesmith.sources import store
from tablesmith.sources.tables import TURBINE_MEASURES, current_readings, read_table, utc_instant
from tablesmith.streaming.jobs import flag_power_outliers, run_append_stream, run_upsert_stream, stream_table


def _table_path(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's file; the streaming source lists files by pattern."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def turbine_reading_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw readings into a current table of the newest version per reading."""
    out_dir = out_dir or fresh_dir(spark, "turbine_stream_upsert")
    schema = read_table(spark, data_dir, "turbine_readings").schema
    source = stream_table(spark, _table_path(data_dir, "turbine_readings"), schema)
    run_upsert_stream(source, f"{out_dir}/current", f"{out_dir}/progress", "reading_id", "loaded_at", TURBINE_MEASURES)
    current = store.read_current(spark, f"{out_dir}/current")
    return current.select(
        "reading_id", "plant_id", "measured_at", "loaded_at", *TURBINE_MEASURES
    )


def stream_outlier_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-plant floor-index IQR fences of power fitted once on current 2023 readings (written),
    then every raw reading streamed through them and appended with its flag.

    A later call with the same ``out_dir`` uses the written fences and reads only what has come since."""
    out_dir = out_dir or fresh_dir(spark, "stream_outlier_flags")
    try:
        fences = spark.read.parquet(f"{out_dir}/fences")
    except AnalysisException:  # nothing has been written yet
        cur = current_readings(spark, data_dir)
        year = cur.where((F.col("measured_at") >= utc_instant(2023, 1, 1)) & (F.col("measured_at") < utc_instant(2024, 1, 1)))
        fences = iqr_bounds(year.select("plant_id", "power"), ["power"], group_cols=["plant_id"]).drop("column_name")
        fences.write.mode("append").parquet(f"{out_dir}/fences")
        fences = spark.read.parquet(f"{out_dir}/fences")
    schema = read_table(spark, data_dir, "turbine_readings").schema
    source = stream_table(spark, _table_path(data_dir, "turbine_readings"), schema)
    run_append_stream(flag_power_outliers(source, fences), f"{out_dir}/flags", f"{out_dir}/progress")
    return spark.read.parquet(f"{out_dir}/flags")


def contact_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every streamed contact with the fixed linear model; class 1 above 0.5."""
    out_dir = out_dir or fresh_dir(spark, "contact_stream_scoring")
    schema = read_table(spark, data_dir, "bank_contacts").schema
    source = stream_table(spark, _table_path(data_dir, "bank_contacts"), schema)
    scored = source.select(
        "contact_id", "loaded_at", contact_score().alias("score")
    ).withColumn("prediction", F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(0)))
    run_append_stream(scored, f"{out_dir}/scores", f"{out_dir}/progress")
    return spark.read.parquet(f"{out_dir}/scores")
