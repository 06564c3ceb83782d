"""Readers for the raw tables and their current (latest-version) views.

Every reader takes the folder that holds one Parquet file per table. Nothing here collects rows:
the current views are grouped aggregates that Spark plans lazily, with column pruning and filter
pushdown reaching the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.versions import clean_nans, latest_versions

TURBINE_MEASURES = ["height_over_sea_level", "fall", "net_fall", "flow", "power"]
TURBINE_INPUTS = ["height_over_sea_level", "fall", "net_fall", "flow"]
MARKET_COLUMNS = [
    "in_store_spending",
    "discount",
    "tv_spending",
    "stock_rate",
    "price",
    "radio",
    "online_ads_spending",
    "sale",
]
MARKET_FEATURES = MARKET_COLUMNS[:-1]
CONTACT_NUMERIC = [
    "age",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
]
CONTACT_CATEGORIES = [
    "job",
    "marital",
    "education",
    "credit_default",
    "housing",
    "loan",
    "contact",
    "month",
    "day_of_week",
    "poutcome",
    "y",
]
STAR_FEATURES = ["temperature", "luminosity", "radius", "abs_magnitude"]
POINT_COORDS = ["x", "y", "z", "t"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine readings, one latest version (greatest ``loaded_at``) per ``reading_id``; NaN is NULL."""
    raw = read_table(spark, data_dir, "turbine_readings")
    return clean_nans(latest_versions(raw, "reading_id", "loaded_at"), TURBINE_MEASURES)


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank contacts, one latest version (greatest ``loaded_at``) per ``contact_id``."""
    return latest_versions(read_table(spark, data_dir, "bank_contacts"), "contact_id", "loaded_at")


def normalised_label(col: str = "y") -> F.Column:
    """1 for a trimmed, lower-cased ``yes``, 0 for ``no``, NULL otherwise."""
    token = F.lower(F.trim(F.col(col)))
    return F.when(token == "yes", F.lit(1)).when(token == "no", F.lit(0))


def labelled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contacts with a known age and a yes/no outcome, with integer ``label``.

    The label is made before the newest versions are picked: text cannot be kept in a hash aggregate, so picking the
    outcome's text would sort the whole table."""
    raw = read_table(spark, data_dir, "bank_contacts").withColumn("label", normalised_label())
    cur = latest_versions(raw, "contact_id", "loaded_at")
    return cur.where(F.col("age").isNotNull() & F.col("label").isNotNull())


def utc_instant(year: int, month: int, day: int) -> F.Column:
    """A timestamp literal for midnight UTC of the given day, whatever the session time zone."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))
