"""A versioned Parquet table folder with atomic commits and idempotent merges.

Each merge writes a complete new version into a new attempt folder
``<table>/version=NNNNNNNN/attempt=<id>``; Spark's job commit leaves a ``_SUCCESS`` marker only when
every task has finished, and readers take the newest version that has a committed attempt. A job
that stops mid-write leaves its attempt uncommitted, so the previous version stays current; the
partial folder is left in place and ignored, as nothing is ever deleted. Committing a version that
already has a committed attempt is a no-op, so replaying a merge neither loses nor duplicates data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.versions import merge_versions


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_attempt(fs, jvm, version_dir) -> str | None:
    if not fs.exists(version_dir):
        return None
    for status in sorted(fs.listStatus(version_dir), key=lambda st: st.getPath().getName()):
        if status.isDirectory() and status.getPath().getName().startswith("attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                return status.getPath().toString()
    return None


def committed_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Version number -> folder of its committed attempt, for versions whose write completed."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            attempt = _committed_attempt(fs, jvm, status.getPath())
            if attempt:
                out[int(name.split("=", 1)[1])] = attempt
    return out


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/version={version:08d}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version, or None for a table that has none yet."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(versions[max(versions)])


def commit(df: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as the next version (or the given one) and return the committed version read
    back; a version that is already committed is returned as it is."""
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    if version is None:
        version = (max(versions) + 1) if versions else 1
    if version in versions:
        return spark.read.parquet(versions[version])
    path = f"{version_path(table_dir, version)}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert(incoming: DataFrame, table_dir: str, key: str, version_col: str, version: int | None = None) -> DataFrame:
    """Merge a load into the table: per ``key`` the greatest ``version_col`` wins; repeats collapse."""
    spark = incoming.sparkSession
    current = read_current(spark, table_dir)
    if current is not None:
        current = current.select(*incoming.columns)
    return commit(merge_versions(current, incoming, key, version_col), table_dir, version)
