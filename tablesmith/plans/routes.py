"""Jobs over route instance files and proposed tours.

Route files are parsed once per job into instance, node, matrix and tour tables; "valid" files
are those that parse completely. Proposed tours are checked against their files, costed by joining
the stops' coordinates (or matrix entries), and summarised per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.ranks import running_totals
from tablesmith.operators.routes import (
    all_pair_edges,
    best_routes as cheapest_tours,
    coordinate_pairs,
    matrix_edges,
    route_convergence as convergence_table,
    search_routes,
    tour_costs,
    validate_tours,
    weighted_instances,
)
from tablesmith.functions.route_weights import edge_weight
from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources.routes import RouteTables, parse_route_files
from tablesmith.sources.tables import read_table

PLANAR_TYPES = ["EUC_2D", "EUC_3D", "MAN_2D", "MAX_2D", "CEIL_2D"]


def route_tables(spark: SparkSession, data_dir: str) -> RouteTables:
    """Parsed route tables, checkpointed so a job that joins them several times parses once."""
    parsed = parse_route_files(read_table(spark, data_dir, "route_files"))
    return RouteTables(
        cut_lineage(parsed.instances), cut_lineage(parsed.nodes), cut_lineage(parsed.weights), cut_lineage(parsed.tours)
    )


def route_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every route file; write the instance, node, explicit weight and tour tables of valid
    files and quarantine invalid ones with their problem; return one summary row per file."""
    out_dir = out_dir or fresh_dir(spark, "route_ingest")
    tables = route_tables(spark, data_dir)
    inst = tables.instances
    inst.write.mode("errorifexists").parquet(f"{out_dir}/instances")
    inst = spark.read.parquet(f"{out_dir}/instances")
    valid = inst.where("is_valid").select("file_name")
    tables.nodes.join(valid, "file_name").write.mode("errorifexists").parquet(f"{out_dir}/nodes")
    tables.weights.join(valid, "file_name").write.mode("errorifexists").parquet(f"{out_dir}/weights")
    tables.tours.join(valid, "file_name").write.mode("errorifexists").parquet(f"{out_dir}/tours")
    read_table(spark, data_dir, "route_files").join(
        inst.where(~F.col("is_valid")).select("file_name", "problem"), "file_name"
    ).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return inst.select(
        "file_name", "instance_id", "type", "dimension", "capacity", "edge_weight_type", "edge_weight_format",
        "node_coord_type", "display_data_type", "node_count", "has_tour", "is_valid",
    )


def instance_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, kind and structural flags of each valid route file."""
    inst = route_tables(spark, data_dir).valid()
    t, f = F.col("edge_weight_type"), F.col("edge_weight_format")

    def has(section: str):
        return F.array_contains(F.col("sections"), section)

    return inst.select(
        "file_name", "instance_id", "type", "dimension", "edge_weight_type", "edge_weight_format",
        F.coalesce(t == "EXPLICIT", F.lit(False)).alias("is_explicit"),
        F.coalesce(f == "FULL_MATRIX", F.lit(False)).alias("is_full_matrix"),
        (t.isNotNull() | f.isNotNull()).alias("is_weighted"),
        F.coalesce(t == "SPECIAL", F.lit(False)).alias("is_special"),
        F.col("edge_data_format").isNull().alias("is_complete"),
        (~(F.coalesce(f == "FULL_MATRIX", F.lit(False)) | F.coalesce(t == "SPECIAL", F.lit(False)))).alias("is_symmetric"),
        F.when(has("DISPLAY_DATA_SECTION"), F.lit(True))
        .when(F.coalesce(F.col("display_data_type") == "NO_DISPLAY", F.lit(False)), F.lit(False))
        .otherwise(has("NODE_COORD_SECTION")).alias("is_depictable"),
    )


def route_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node of each valid route file: coordinates, display position, demand, depot."""
    tables = route_tables(spark, data_dir)
    return tables.nodes.join(tables.valid().select("file_name"), "file_name")


def route_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered node pair (self-pairs included) of each valid file with its weight."""
    return all_pair_edges(route_tables(spark, data_dir))


def _typed_pair_weights(spark: SparkSession, data_dir: str, types, strict: bool) -> DataFrame:
    pairs = coordinate_pairs(route_tables(spark, data_dir), types, strict)
    return pairs.select(
        "file_name", "src", "dst",
        edge_weight(F.col("ca"), F.col("cb"), F.col("edge_weight_type")).cast("long").alias("weight"),
    )


def planar_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded planar or 3-D weights of node pairs ``src < dst`` of valid coordinate files."""
    return _typed_pair_weights(spark, data_dir, PLANAR_TYPES, True)


def geo_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle weights of node pairs ``src <= dst`` of valid GEO files (self-pairs weigh 1)."""
    return _typed_pair_weights(spark, data_dir, ["GEO"], False)


def att_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-Euclidean weights of node pairs ``src < dst`` of valid ATT files."""
    return _typed_pair_weights(spark, data_dir, ["ATT"], True)


def xray_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crystallography weights of node pairs ``src < dst`` of valid XRAY1 and XRAY2 files."""
    return _typed_pair_weights(spark, data_dir, ["XRAY1", "XRAY2"], True)


def matrix_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full, mirrored edge list of every valid explicit-matrix file, any of nine layouts."""
    return matrix_edges(route_tables(spark, data_dir))


def file_tour_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop count and closed cost of the tour stored in each valid file that has one."""
    tables = route_tables(spark, data_dir)
    stored = tables.tours.join(tables.valid().select("file_name"), "file_name")
    return tour_costs(stored, ["file_name"], tables).select("file_name", "stops", "cost")


def canonical_tour_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed cost of visiting each valid, weighted file's nodes in ascending id order."""
    tables = route_tables(spark, data_dir)
    weighted = weighted_instances(tables).select("file_name", "dimension")
    stops = tables.nodes.join(weighted.select("file_name"), "file_name").groupBy("file_name").agg(
        F.array_sort(F.collect_list("node_id")).alias("stops")
    )
    costs = tour_costs(stops, ["file_name"], tables).select("file_name", "cost")
    return weighted.join(costs, "file_name").select("file_name", "dimension", "cost")


def _checked_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = route_tables(spark, data_dir)
    return validate_tours(read_table(spark, data_dir, "route_tours"), tables)


def tour_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each distinct proposed tour; write valid tours with cost and quarantine the rest
    with their reason; return one row per tour."""
    out_dir = out_dir or fresh_dir(spark, "tour_validation")
    checked = _checked_tours(spark, data_dir)
    checked.write.mode("errorifexists").parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    checked.where(F.col("reason").isNull()).write.mode("errorifexists").parquet(f"{out_dir}/valid")
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return checked.select("tour_id", "file_name", "reason", "cost")


def best_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest valid proposed tour per file, its solver and the number of valid tours."""
    return cheapest_tours(_checked_tours(spark, data_dir))


def solver_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per solver: tours proposed, valid ones, files where it reaches the best known cost, and by how many percent its
    valid tours exceed that cost on average. Files with a best cost of 0 are left out of the last figure."""
    checked = cut_lineage(_checked_tours(spark, data_dir).select("tour_id", "file_name", "solver", "reason", "cost"))
    best = checked.where("reason IS NULL").groupBy("file_name").agg(F.min("cost").alias("best"))
    rated = checked.join(best, "file_name", "left")
    valid = F.col("reason").isNull()
    return rated.groupBy("solver").agg(
        F.count(F.lit(1)).alias("tours"), F.count_if(valid).alias("valid_tours"),
        F.count_distinct(F.when(valid & (F.col("cost") == F.col("best")), F.col("file_name"))).alias("files_won"),
        F.avg(F.when(valid & (F.col("best") != 0), 100 * (F.col("cost") / F.col("best") - 1))).alias("mean_excess_pct"),
    )


def route_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best valid tour cost so far per file after each proposal in time order."""
    return convergence_table(_checked_tours(spark, data_dir))


def route_search_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Genetic search (10 restarts x 25 generations, rank selection, ordered crossover,
    inversion, elitism 0.1) for every valid coordinate file; the convergence table (best cost
    so far per instance over restarts) and the best tours are written; returns the best tour per
    instance with its cost recomputed from the file's weights."""
    out_dir = out_dir or fresh_dir(spark, "route_search")
    tables = route_tables(spark, data_dir)
    found = search_routes(tables, restarts=10, generations=25, seed=seed)
    found.write.mode("errorifexists").parquet(f"{out_dir}/restarts")
    found = spark.read.parquet(f"{out_dir}/restarts")
    costed = found.join(
        tour_costs(found.select("file_name", "restart", "stops"), ["file_name", "restart"], tables).select(
            "file_name", "restart", "cost"
        ),
        ["file_name", "restart"],
    )
    running = running_totals(costed.select("file_name", "instance_id", "restart", "cost"),
                             [("restart", True)], {"best_so_far": "cost"}, ["file_name"], kind="min")
    running.write.mode("errorifexists").parquet(f"{out_dir}/convergence")
    best = costed.groupBy("file_name", "instance_id").agg(
        F.min(F.struct("cost", "restart", "stops")).alias("_b")
    ).select(
        "instance_id", F.col("_b.stops").alias("stops"), F.col("_b.cost").alias("cost"),
        F.col("_b.restart").alias("restart"),
    )
    best.write.mode("errorifexists").parquet(f"{out_dir}/best")
    return spark.read.parquet(f"{out_dir}/best")
