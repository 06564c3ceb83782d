"""Jobs over network files, which declare their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources.networks import network_edges, network_nodes, parse_network_files
from tablesmith.sources.tables import read_table


def network_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all network files and write their edges, their nodes, and the invalid files with a reason; returns the edges."""
    out_dir = out_dir or fresh_dir(spark, "network_ingest")
    parsed = cut_lineage(parse_network_files(read_table(spark, data_dir, "network_files")))
    parsed.where("problem is not null").select("file_name", "problem").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    network_nodes(parsed).write.mode("errorifexists").parquet(f"{out_dir}/nodes")
    network_edges(parsed).write.mode("errorifexists").parquet(f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/edges")
