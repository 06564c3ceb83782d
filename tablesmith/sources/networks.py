"""Network files: instances that list their own edges, as pairs or as neighbours of a node.

A file is parsed within its row: the body is cut where a line starts with a letter, so each piece is a header
line or a section, and array functions turn sections into edges and nodes. Nothing is shuffled before the edges
of a file are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS, NEIGHBOURS = "EDGE_LIST", "ADJ_LIST"


def _whole(token: Column) -> Column:
    return F.when(token.rlike(r"^[+-]?\d{1,18}$"), token.cast("bigint"))


def _decimal(token: Column) -> Column:
    return F.when(token.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), token.cast("double"))


def _header(key: str) -> Column:
    """The value of the first ``KEY: value`` line, NULL if there is none or it is empty."""
    found = F.get(F.filter("pieces", lambda p: p.rlike(rf"(?i)^{key}\s*:")), F.lit(0))
    value = F.regexp_extract(found, r"^[^:\n]*:[ \t]*([^\n]*?)[ \t]*(\n|$)", 1)
    return F.when(value != "", value)


def _section(key: str) -> Column:
    """The lines of a section as arrays of tokens, without empty ones; NULL if the file lacks it."""
    found = F.get(F.filter("pieces", lambda p: p.rlike(rf"^{key}[ \t]*:?[ \t]*(\n|$)")), F.lit(0))
    lines = F.transform(F.slice(F.split(found, "\n"), 2, F.length(found)), lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.split(line, r"\s+"))


def _until_end(section: str) -> Column:
    """The lines before the one that holds -1 alone; NULL if no line ends the section."""
    end = F.array_position(section, F.array(F.lit("-1")))
    return F.when(end > 0, F.slice(section, 1, (end - 1).cast("int")))


def _pairs(lines: Column, by_neighbours: Column) -> Column:
    """``(a, b)`` for each listed edge. A line of pairs with another number of ids gives an unknown id."""

    def edge(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def of_node(line: Column) -> Column:
        others = F.filter(F.slice(line, 2, F.size(line)), lambda t: t != "-1")
        return F.transform(others, lambda other: edge(_whole(F.get(line, F.lit(0))), _whole(other)))

    def of_pair(line: Column) -> Column:
        return F.array(edge(_whole(F.get(line, F.lit(0))), F.when(F.size(line) == 2, _whole(F.get(line, F.lit(1))))))

    return F.flatten(F.transform(lines, lambda line: F.when(by_neighbours, of_node(line)).otherwise(of_pair(line))))


def parse_network_files(files: DataFrame) -> DataFrame:
    """``file_name, dimension, weight_type, nodes, edges, fixed, problem`` for each row of ``files(file_name, body)``.

    ``edges`` and ``fixed`` list pairs of ids as written, ``nodes`` the ids with their coordinates, once each and
    in order. ``problem`` is NULL for a valid file, else the first of: ``no_dimension``, ``no_edge_format``,
    ``no_edges``, ``open_edges``, ``open_fixed_edges``, ``short_coordinates``, ``node_out_of_range``. A missing
    EOF is no problem, nor is anything behind the end of a section.
    """
    body = F.regexp_replace(F.coalesce("body", F.lit("")), r"\r", "")
    pieces = files.select("file_name", F.split(body, r"(?m)^[ \t]*(?=[A-Za-z])").alias("pieces"))
    read = pieces.select(
        "file_name",
        _whole(_header("DIMENSION")).alias("dimension"),
        F.upper(_header("EDGE_DATA_FORMAT")).alias("edge_format"),
        _header("EDGE_WEIGHT_TYPE").alias("weight_type"),
        *[_section(f"{name}_SECTION").alias(name.lower()) for name in ("EDGE_DATA", "FIXED_EDGES", "NODE_COORD")],
    )
    by_neighbours = F.col("edge_format") == NEIGHBOURS
    # A node that lists no neighbours still names an id.
    lone = F.transform(F.filter("edge_lines", lambda line: by_neighbours), lambda line: _whole(F.get(line, F.lit(0))))
    place = F.transform("node_coord", lambda line, k: F.struct(
        _whole(F.get(line, F.lit(0))).alias("node_id"), k.alias("k"), _decimal(F.get(line, F.lit(1))).alias("x"), _decimal(F.get(line, F.lit(2))).alias("y")
    ))
    listed = read.select(
        "*", _until_end("edge_data").alias("edge_lines"), _until_end("fixed_edges").alias("fixed_lines"), F.array_sort(place).alias("places")
    ).select(
        "*", _pairs(F.col("edge_lines"), by_neighbours).alias("edges"), _pairs(F.col("fixed_lines"), F.lit(False)).alias("fixed"), lone.alias("lone"),
        F.filter("places", lambda p, k: (k == 0) | ~p["node_id"].eqNullSafe(F.get("places", k - 1)["node_id"])).alias("nodes"),
    )

    def outside(node: Column) -> Column:
        return node.isNull() | (node < 1) | (node > F.col("dimension"))

    def any_outside(pairs: str) -> Column:
        return F.coalesce(F.exists(pairs, lambda p: outside(p["a"]) | outside(p["b"])), F.lit(False))

    strange = any_outside("edges") | any_outside("fixed") | F.coalesce(F.exists("lone", outside), F.lit(False))
    strange |= F.coalesce(F.exists("nodes", lambda p: outside(p["node_id"])), F.lit(False))
    problem = (
        F.when(F.col("dimension").isNull(), "no_dimension")
        .when(~F.coalesce(F.col("edge_format").isin(PAIRS, NEIGHBOURS), F.lit(False)), "no_edge_format")
        .when(F.col("edge_data").isNull(), "no_edges")
        .when(F.col("edge_lines").isNull(), "open_edges")
        .when(F.col("fixed_edges").isNotNull() & F.col("fixed_lines").isNull(), "open_fixed_edges")
        .when(F.col("node_coord").isNotNull() & (F.size("nodes") < F.col("dimension")), "short_coordinates")
        .when(strange, "node_out_of_range")
    )
    return listed.select("file_name", "dimension", "weight_type", "nodes", "edges", "fixed", problem.alias("problem"))


def network_edges(parsed: DataFrame) -> DataFrame:
    """``file_name, src, dst, weight, is_fixed``: the distinct edges of valid files, src <= dst.

    An edge weighs 1 in files without a weight type, the distance of its ends rounded to the nearest whole number
    for EUC_2D, and NULL otherwise. A fixed pair counts either way round, and only if it is listed as an edge.
    """

    def turned(pair: Column, *more: Column) -> Column:
        return F.struct(F.least(pair["a"], pair["b"]).alias("src"), F.greatest(pair["a"], pair["b"]).alias("dst"), *more)

    def length(pair: Column) -> Column:
        a, b = (F.get("nodes", (pair[side] - 1).cast("int")) for side in ("a", "b"))
        distance = F.sqrt((a["x"] - b["x"]) * (a["x"] - b["x"]) + (a["y"] - b["y"]) * (a["y"] - b["y"]))
        planar = F.when(F.col("weight_type") == "EUC_2D", F.floor(distance + 0.5).cast("double"))
        return F.when(F.col("weight_type").isNull(), F.lit(1.0)).otherwise(planar)

    listed = F.transform("edges", lambda p: turned(p, length(p).alias("weight"), F.lit(True).alias("listed")))
    fixed = F.transform("fixed", lambda p: turned(p, F.lit(None).cast("double").alias("weight"), F.lit(False).alias("listed")))
    pairs = parsed.where("problem is null").select("file_name", F.explode(F.concat(listed, F.coalesce(fixed, F.slice(listed, 1, 0)))).alias("e"))
    found = pairs.select("file_name", "e.*").groupBy("file_name", "src", "dst").agg(
        F.max("weight").alias("weight"), F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("is_fixed")
    )
    return found.where("listed").drop("listed")


def network_nodes(parsed: DataFrame) -> DataFrame:
    """``file_name, node_id, x, y`` for every node of the valid files; without coordinates, x and y are NULL."""
    valid = parsed.where("problem is null and dimension > 0")
    nodes = valid.select("file_name", "nodes", F.explode(F.sequence(F.lit(1).cast("long"), "dimension")).alias("node_id"))
    place = F.get("nodes", (F.col("node_id") - 1).cast("int"))
    return nodes.select("file_name", "node_id", place["x"].alias("x"), place["y"].alias("y"))
