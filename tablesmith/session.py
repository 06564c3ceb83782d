"""Session-level helpers: the shared checkpoint folder, lineage cuts and output folders.

Iterative jobs (model fitting, exact rank selection, running totals) cut their lineage with a
reliable checkpoint so that a lost executor recomputes from stable files instead of replaying a
long plan whose random or sampled steps could come out differently the second time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "tablesmith.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints into, taken from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary folder; a cluster session
    must name a shared folder, since executor-local folders do not survive the loss of a node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tablesmith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the checkpointed frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller gives no path.

    ``tablesmith.output.dir`` wins; otherwise a ``tablesmith-output`` folder beside the
    checkpoint folder, which is shared on a cluster.
    """
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ck = checkpoint_dir(spark)
        base = ck.rsplit("/", 1)[0]
    return base.rstrip("/") + "/tablesmith-output"


def fresh_dir(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """A new, unique folder path for one run of job ``name``; nothing is written yet."""
    root = (parent or output_root(spark)).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"
