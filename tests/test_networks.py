"""Network files: one made-up file per rule, and whole tables against a plain parser."""

from __future__ import annotations

import math

import pytest

from tablesmith.plans import networks
from tablesmith.sources.networks import network_edges, network_nodes, parse_network_files

HEAD = "NAME: n\nDIMENSION : 4\nEDGE_DATA_FORMAT: EDGE_LIST  \n"
PLACES = "EDGE_WEIGHT_TYPE:EUC_2D\nNODE_COORD_SECTION\n1 0 0\n 2 3 4\n4 0 1.5\n3 1e1 0\n"
EDGES = "EDGE_DATA_SECTION\n1 2\n4 1\n2 1\n3 3\n-1\n"

VALID = {
    "no weights, repeated and turned edges": (HEAD + EDGES + "EOF\n", {(1, 2, 1, False), (1, 4, 1, False), (3, 3, 1, False)}),
    "carriage returns and no EOF": ((HEAD + EDGES).replace("\n", "\r\n"), {(1, 2, 1, False), (1, 4, 1, False), (3, 3, 1, False)}),
    "rounded distances": (HEAD + PLACES + EDGES, {(1, 2, 5, False), (1, 4, 2, False), (3, 3, 0, False)}),
    "another weight type": (HEAD + "EDGE_WEIGHT_TYPE: GEO\n" + EDGES, {(1, 2, None, False), (1, 4, None, False), (3, 3, None, False)}),
    "fixed edges, turned and not listed": (HEAD + EDGES + "FIXED_EDGES_SECTION\n2 1\n2 3\n-1\n", {(1, 2, 1, True), (1, 4, 1, False), (3, 3, 1, False)}),
    "neighbours": (HEAD.replace("EDGE_LIST", "ADJ_LIST") + "EDGE_DATA_SECTION\n1 2 4 -1\n 2 1 -1 \n3 -1\n-1\nEOF", {(1, 2, 1, False), (1, 4, 1, False)}),
    "no edge at all": (HEAD + "EDGE_DATA_SECTION\n-1\n", set()),
}
INVALID = {
    "no_dimension": "NAME: n\nEDGE_DATA_FORMAT: EDGE_LIST\n" + EDGES,
    "no_edge_format": "DIMENSION: 4\n" + EDGES,
    "no_edges": HEAD + PLACES,
    "open_edges": HEAD + "EDGE_DATA_SECTION\n1 2\n4 ",
    "open_fixed_edges": HEAD + EDGES + "FIXED_EDGES_SECTION\n1 2\nEOF\n",
    "short_coordinates": HEAD + "NODE_COORD_SECTION\n1 0 0\n2 0 0\n2 1 1\n3 0 0\n" + EDGES,
    "node_out_of_range": HEAD + EDGES.replace("3 3", "3 5"),
}


def test_each_rule(spark):
    bodies = [(name, body) for name, (body, _) in VALID.items()] + list(INVALID.items()) + [("empty", ""), ("null", None)]
    parsed = parse_network_files(spark.createDataFrame(bodies, "file_name string, body string"))
    problems = {r["file_name"]: r["problem"] for r in parsed.collect()}
    assert problems == dict.fromkeys(VALID) | {name: name for name in INVALID} | {"empty": "no_dimension", "null": "no_dimension"}
    found = {tuple(r) for r in network_edges(parsed).collect()}
    assert found == {(name, *edge) for name, (_, edges) in VALID.items() for edge in edges}
    nodes = {tuple(r)[1:] for r in network_nodes(parsed).where("file_name = 'rounded distances'").collect()}
    assert nodes == {(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 10.0, 0.0), (4, 0.0, 1.5)}


def plain_edges(body):
    """Edges of a file read line by line, or None if it is invalid."""
    head, sections, now = {}, {}, None
    for line in (raw.strip() for raw in body.replace("\r", "").split("\n")):
        if ":" in line:
            key, value = line.split(":", 1)
            head.setdefault(key.strip(), value.strip())
        elif line.endswith("_SECTION"):
            now = sections.setdefault(line, [])
        elif line == "EOF":
            now = None
        elif line and now is not None:
            now.append(line.split())
    if not head.get("DIMENSION") or "EDGE_DATA_FORMAT" not in head or "EDGE_DATA_SECTION" not in sections:
        return None
    n, lists = int(head["DIMENSION"]), {}
    for name in ("EDGE_DATA_SECTION", "FIXED_EDGES_SECTION"):
        lines = sections.get(name, [["-1"]])
        if ["-1"] not in lines:
            return None
        lines = [[int(t) for t in line if t != "-1"] for line in lines[: lines.index(["-1"])]]
        lists[name] = {(min(line[0], b), max(line[0], b)) for line in lines for b in line[1:]}
    places = {int(k): (float(x), float(y)) for k, x, y in (line for line in sections.get("NODE_COORD_SECTION", []) if len(line) == 3)}
    if "NODE_COORD_SECTION" in sections and len(places) < n or any(not 1 <= i <= n for pairs in lists.values() for p in pairs for i in p):
        return None

    def weight(a, b):
        if "EDGE_WEIGHT_TYPE" not in head:
            return 1.0
        return float(math.floor(math.dist(places[a], places[b]) + 0.5)) if head["EDGE_WEIGHT_TYPE"] == "EUC_2D" else None

    return {(a, b, weight(a, b), (a, b) in lists["FIXED_EDGES_SECTION"]) for a, b in lists["EDGE_DATA_SECTION"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_a_plain_parser(spark, data_root, scratch_dir, folder):
    files = {tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/network_files.parquet").select("file_name", "body").collect()}
    expected = {name: plain_edges(body or "") for name, body in files}
    found = [tuple(r) for r in networks.network_ingest_job(spark, f"{data_root}/{folder}", f"{scratch_dir}/out").collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(name, *edge) for name, edges in expected.items() for edge in edges or ()}
    bad = {r["file_name"] for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()}
    assert bad == {name for name, edges in expected.items() if edges is None} and bad
