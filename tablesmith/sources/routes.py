"""Ingest route instance files (the classic text format, one file per row) into tables.

A file is a header of ``KEY: value`` lines (spaces around the colon optional), then sections
that start with a ``*_SECTION`` keyword and hold whitespace-separated numbers, and an optional
``EOF``. Every file is split into lines with their positions; a window over one file's lines
carries the current section forward. Files are bounded in size (about 100 KB), so each window
holds one file, and any number of files spreads over the cluster like any other table.

The result is a set of DataFrames keyed by ``file_name``:

* ``instances``: header fields, node count, flags and ``is_valid`` (with the first problem found);
* ``nodes``: ``(file_name, node_id, coord, display, demand, is_depot)``;
* ``weights``: explicit matrix values in file order ``(file_name, k, value)``;
* ``tours``: the stored tour ``(file_name, stops)`` when ``TOUR_SECTION`` ends in -1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.route_weights import THREE_D_TYPES

HEADER_KEYS = [
    "NAME", "TYPE", "COMMENT", "DIMENSION", "CAPACITY", "EDGE_WEIGHT_TYPE", "EDGE_WEIGHT_FORMAT",
    "EDGE_DATA_FORMAT", "NODE_COORD_TYPE", "DISPLAY_DATA_TYPE",
]
SECTIONS = [
    "NODE_COORD_SECTION", "DISPLAY_DATA_SECTION", "DEMAND_SECTION", "DEPOT_SECTION", "TOUR_SECTION",
    "EDGE_WEIGHT_SECTION", "EDGE_DATA_SECTION", "FIXED_EDGES_SECTION",
]
# Number of explicit matrix values each layout needs for n nodes.
FULL_LAYOUTS = ("FULL_MATRIX",)
STRICT_TRIANGLES = ("UPPER_ROW", "LOWER_ROW", "UPPER_COL", "LOWER_COL")
DIAGONAL_TRIANGLES = ("UPPER_DIAG_ROW", "LOWER_DIAG_ROW", "UPPER_DIAG_COL", "LOWER_DIAG_COL")


@dataclass
class RouteTables:
    instances: DataFrame
    nodes: DataFrame
    weights: DataFrame
    tours: DataFrame

    def valid(self) -> DataFrame:
        return self.instances.where("is_valid")


def _lines(files: DataFrame) -> DataFrame:
    exploded = files.select("file_name", F.posexplode(F.split(F.col("body"), "\n")).alias("line_no", "raw"))
    line = F.trim(F.regexp_replace(F.col("raw"), "\r", ""))
    header = F.regexp_extract(line, r"^([A-Za-z_]+)\s*:(.*)$", 1)
    section = F.regexp_extract(line, r"^([A-Z_]+_SECTION)\s*:?$", 1)
    marker = (
        F.when(section != "", section)
        .when(line == "EOF", F.lit("EOF"))
        .when(header != "", F.lit("_HEADER"))
    )
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return exploded.select(
        "file_name",
        "line_no",
        line.alias("line"),
        F.when(header != "", F.upper(header)).alias("key"),
        F.when(header != "", F.trim(F.regexp_extract(line, r"^[A-Za-z_]+\s*:(.*)$", 1))).alias("value"),
        marker.alias("marker"),
        F.last(marker, ignorenulls=True).over(w).alias("section"),
    )


def _try_long(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?\d+$"), c.cast("bigint"))


def _try_double(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), c.cast("double"))


def parse_route_files(files: DataFrame) -> RouteTables:
    """Parse a ``(file_name, body)`` table into the route tables described above."""
    lines = _lines(files)
    headers = lines.where(F.col("key").isNotNull() & F.col("marker").eqNullSafe("_HEADER")).groupBy("file_name").agg(
        *[F.first(F.when(F.col("key") == k, F.col("value")), ignorenulls=True).alias(k.lower()) for k in HEADER_KEYS]
    )
    present = lines.where(F.col("marker").isin(SECTIONS)).groupBy("file_name").agg(
        F.collect_set("marker").alias("sections")
    )
    data = lines.where(F.col("marker").isNull() & (F.col("line") != "") & F.col("section").isin(SECTIONS))
    tokens = data.select("file_name", "line_no", "section", F.split(F.col("line"), r"\s+").alias("tok"))

    base = files.select("file_name").join(headers, "file_name", "left").join(present, "file_name", "left")
    base = base.select(
        "file_name",
        F.col("name").alias("instance_id"),
        F.col("type"),
        F.col("comment"),
        _try_long(F.col("dimension")).cast("int").alias("dimension"),
        _try_long(F.col("capacity")).cast("int").alias("capacity"),
        F.col("edge_weight_type"),
        F.col("edge_weight_format"),
        F.col("edge_data_format"),
        F.col("node_coord_type"),
        F.col("display_data_type"),
        F.coalesce(F.col("sections"), F.array().cast("array<string>")).alias("sections"),
    )
    width = (
        F.when(F.col("node_coord_type") == "THREED_COORDS", F.lit(3))
        .when(F.col("node_coord_type") == "TWOD_COORDS", F.lit(2))
        .when(F.col("edge_weight_type").isin(list(THREE_D_TYPES)), F.lit(3))
        .otherwise(F.lit(2))
    )
    base = base.withColumn("coord_width", width)

    def rows_of(section: str) -> DataFrame:
        t = tokens.where(F.col("section") == section)
        return t.select(
            "file_name", "line_no", F.size("tok").alias("ntok"),
            _try_long(F.col("tok")[0]).alias("node_id"),
            F.transform(F.slice("tok", 2, 1000), lambda x: _try_double(x)).alias("vals"),
        )

    coords = rows_of("NODE_COORD_SECTION")
    display = rows_of("DISPLAY_DATA_SECTION")
    demand_rows = rows_of("DEMAND_SECTION")

    def list_of(section: str) -> DataFrame:
        t = tokens.where(F.col("section") == section).select(
            "file_name", "line_no", F.posexplode("tok").alias("pos", "token")
        )
        ordered = Window.partitionBy("file_name").orderBy("line_no", "pos")
        t = t.withColumn("k", F.row_number().over(ordered) - 1).withColumn("id", _try_long(F.col("token")))
        end = t.groupBy("file_name").agg(
            F.min(F.when(F.col("id") == -1, F.col("k"))).alias("_end"),
            F.count_if(F.col("id").isNull()).alias("_bad"),
        )
        items = t.join(end, "file_name").where(F.col("_end").isNull() | (F.col("k") < F.col("_end")))
        listed = items.groupBy("file_name").agg(
            F.sort_array(F.collect_list(F.struct("k", "id"))).alias("_items")
        ).select("file_name", F.transform("_items", lambda s: s["id"]).alias("ids"))
        return end.join(listed, "file_name", "left")

    depots = list_of("DEPOT_SECTION")
    tour_list = list_of("TOUR_SECTION")

    values = tokens.where(F.col("section") == "EDGE_WEIGHT_SECTION").select(
        "file_name", "line_no", F.posexplode("tok").alias("pos", "token")
    )
    ordered = Window.partitionBy("file_name").orderBy("line_no", "pos")
    values = values.select(
        "file_name", (F.row_number().over(ordered) - 1).cast("long").alias("k"),
        _try_double(F.col("token")).alias("value"),
    )

    def summary(df: DataFrame, prefix: str, width_col: bool) -> DataFrame:
        joined = df.join(base.select("file_name", "dimension", "coord_width"), "file_name")
        short = F.size("vals") < F.col("coord_width") if width_col else F.size("vals") < 1
        bad_value = F.exists("vals", lambda v: v.isNull())
        return joined.groupBy("file_name").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count_if(
                F.col("node_id").isNull() | short | bad_value
                | (F.col("node_id") < 1) | (F.col("node_id") > F.col("dimension"))
            ).alias(f"{prefix}_bad"),
        )

    coord_sum = summary(coords, "coord", True)
    display_sum = summary(display, "display", False)
    demand_sum = summary(demand_rows, "demand", False)
    value_sum = values.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("value_count"), F.count_if(F.col("value").isNull()).alias("value_bad")
    )
    depot_sum = depots.select(
        "file_name", F.col("_end").isNull().alias("depot_open"), (F.col("_bad") > 0).alias("depot_badtok"), F.col("ids").alias("depot_ids")
    )
    tour_sum = tour_list.select(
        "file_name", F.col("_end").isNull().alias("tour_open"), (F.col("_bad") > 0).alias("tour_badtok"), F.col("ids").alias("tour_ids")
    )

    inst = (
        base.join(coord_sum, "file_name", "left")
        .join(display_sum, "file_name", "left")
        .join(demand_sum, "file_name", "left")
        .join(value_sum, "file_name", "left")
        .join(depot_sum, "file_name", "left")
        .join(tour_sum, "file_name", "left")
    )
    n = F.col("dimension")

    def has(section: str) -> Column:
        return F.array_contains(F.col("sections"), section)

    fmt = F.col("edge_weight_format")
    needed = (
        F.when(fmt.isin(*FULL_LAYOUTS), n * n)
        .when(fmt.isin(*STRICT_TRIANGLES), n * (n - 1) / 2)
        .when(fmt.isin(*DIAGONAL_TRIANGLES), n * (n + 1) / 2)
    )

    def out_of_range(ids: Column) -> Column:
        return F.exists(ids, lambda i: i.isNull() | (i < 1) | (i > n))

    problems = [
        (n.isNull() | (n < 1), "no_dimension"),
        (has("NODE_COORD_SECTION") & (F.coalesce(F.col("coord_rows"), F.lit(0)) < n), "short_coordinates"),
        (has("DISPLAY_DATA_SECTION") & (F.coalesce(F.col("display_rows"), F.lit(0)) < n), "short_display"),
        (has("DEMAND_SECTION") & (F.coalesce(F.col("demand_rows"), F.lit(0)) < n), "short_demands"),
        (F.coalesce(F.col("coord_bad"), F.lit(0)) + F.coalesce(F.col("display_bad"), F.lit(0))
         + F.coalesce(F.col("demand_bad"), F.lit(0)) > 0, "bad_node_row"),
        (has("DEPOT_SECTION") & (F.coalesce(F.col("depot_open"), F.lit(True)) | F.coalesce(F.col("depot_badtok"), F.lit(False))), "open_depots"),
        (has("TOUR_SECTION") & (F.coalesce(F.col("tour_open"), F.lit(True)) | F.coalesce(F.col("tour_badtok"), F.lit(False))), "open_tour"),
        (F.coalesce(out_of_range(F.col("depot_ids")), F.lit(False)) | F.coalesce(out_of_range(F.col("tour_ids")), F.lit(False)), "node_out_of_range"),
        ((F.col("edge_weight_type") == "EXPLICIT") & (
            needed.isNull() | (F.coalesce(F.col("value_count"), F.lit(0)) < needed) | (F.coalesce(F.col("value_bad"), F.lit(0)) > 0)
        ), "short_matrix"),
    ]
    problem = F.lit(None).cast("string")
    for cond, label in reversed(problems):
        problem = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(problem)
    node_count = (
        F.when(has("NODE_COORD_SECTION"), F.coalesce("coord_rows", F.lit(0)))
        .when(has("DISPLAY_DATA_SECTION"), F.coalesce("display_rows", F.lit(0)))
        .when(has("DEMAND_SECTION"), F.coalesce("demand_rows", F.lit(0)))
        .otherwise(n)
    )
    instances = inst.select(
        "file_name", "instance_id", "type", "comment", "dimension", "capacity", "edge_weight_type",
        "edge_weight_format", "edge_data_format", "node_coord_type", "display_data_type", "sections",
        node_count.cast("int").alias("node_count"),
        (has("TOUR_SECTION") & ~F.coalesce(F.col("tour_open"), F.lit(True))).alias("has_tour"),
        problem.isNull().alias("is_valid"),
        problem.alias("problem"),
        "depot_ids",
        "tour_ids",
    )

    first_ids = (
        coords.select("file_name", "node_id", F.lit(1).alias("_src"))
        .unionByName(display.select("file_name", "node_id", F.lit(2).alias("_src")))
        .unionByName(demand_rows.select("file_name", "node_id", F.lit(3).alias("_src")))
    )
    chosen = first_ids.groupBy("file_name").agg(F.min("_src").alias("_first"))
    listed_ids = first_ids.join(chosen, "file_name").where(F.col("_src") == F.col("_first")).select("file_name", "node_id")
    range_ids = instances.join(chosen, "file_name", "left_anti").where(F.col("dimension") >= 1).select(
        "file_name", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("dimension").cast("bigint"))).alias("node_id")
    )
    node_ids = listed_ids.unionByName(range_ids).where(F.col("node_id").isNotNull()).dropDuplicates(["file_name", "node_id"])
    coord_vals = coords.groupBy("file_name", "node_id").agg(F.first("vals").alias("coord"))
    disp_vals = display.groupBy("file_name", "node_id").agg(F.first("vals").alias("display_pos"))
    dem_vals = demand_rows.groupBy("file_name", "node_id").agg(F.first(F.col("vals")[0]).cast("int").alias("demand"))
    depot_set = depots.select("file_name", F.explode("ids").alias("node_id")).distinct().withColumn("is_depot", F.lit(True))
    kinds = instances.select("file_name", "display_data_type")
    nodes = (
        node_ids.join(coord_vals, ["file_name", "node_id"], "left")
        .join(disp_vals, ["file_name", "node_id"], "left")
        .join(dem_vals, ["file_name", "node_id"], "left")
        .join(depot_set, ["file_name", "node_id"], "left")
        .join(kinds, "file_name", "left")
        .select(
            "file_name",
            F.col("node_id").cast("long"),
            F.col("coord"),
            F.coalesce(
                F.col("display_pos"),
                F.when(F.col("display_data_type") == "COORD_DISPLAY", F.col("coord")),
            ).alias("display"),
            "demand",
            F.coalesce(F.col("is_depot"), F.lit(False)).alias("is_depot"),
        )
    )
    tours = instances.where("has_tour").select("file_name", F.col("tour_ids").alias("stops"))
    return RouteTables(instances.drop("tour_ids", "depot_ids"), nodes, values, tours)
