"""Route parsing, weights, costs and checks; restartable streams; uploaded file ingestion."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.route_weights import COORDINATE_TYPES, edge_weight, np_weight_matrix
from tablesmith.plans import routes, streams, turbine
from tablesmith.sources.delimited import ingest_upload_lines

LAYOUT_CELLS = {
    "FULL_MATRIX": lambda n: [(i, j) for i in range(n) for j in range(n)],
    "UPPER_ROW": lambda n: [(i, j) for i in range(n) for j in range(i + 1, n)],
    "LOWER_ROW": lambda n: [(i, j) for i in range(n) for j in range(i)],
    "UPPER_DIAG_ROW": lambda n: [(i, j) for i in range(n) for j in range(i, n)],
    "LOWER_DIAG_ROW": lambda n: [(i, j) for i in range(n) for j in range(i + 1)],
    "UPPER_COL": lambda n: [(i, j) for j in range(n) for i in range(j)],
    "LOWER_COL": lambda n: [(i, j) for j in range(n) for i in range(j + 1, n)],
    "UPPER_DIAG_COL": lambda n: [(i, j) for j in range(n) for i in range(j + 1)],
    "LOWER_DIAG_COL": lambda n: [(i, j) for j in range(n) for i in range(j, n)],
}


def test_spark_weights_match_numpy_twin(spark):
    rng = np.random.default_rng(11)
    coords = np.round(rng.uniform(-80, 80, size=(6, 3)), 2)
    rows = [(k, i, j, [float(v) for v in coords[i]], [float(v) for v in coords[j]])
            for k in COORDINATE_TYPES for i in range(6) for j in range(6)]
    df = spark.createDataFrame(rows, "kind string, i int, j int, a array<double>, b array<double>")
    got = df.select("kind", "i", "j", edge_weight(F.col("a"), F.col("b"), F.col("kind")).alias("w")).collect()
    for r in got:
        assert r["w"] == pytest.approx(np_weight_matrix(coords, r["kind"])[r["i"], r["j"]])


# Made-up route files for the test: one valid, one with a short coordinate section, one explicit.
FILES = [
    ("ok.tsp", "NAME : ok\r\nTYPE: TSP\r\nDIMENSION:4 \r\nEDGE_WEIGHT_TYPE: EUC_2D\r\nNODE_COORD_SECTION\r\n"
               "1 0 0\r\n2 3 0\r\n3 3 4\r\n4 0 4\r\nTOUR_SECTION\r\n1 2 3 4 -1\r\n"),
    ("short.tsp", "NAME: short\nTYPE: TSP\nDIMENSION: 4\nEDGE_WEIGHT_TYPE: EUC_2D\nNODE_COORD_SECTION\n1 0 0\n2 3 0\n"),
    ("m.tsp", "NAME: m\nTYPE: TSP\nDIMENSION: 3\nEDGE_WEIGHT_TYPE: EXPLICIT\nEDGE_WEIGHT_FORMAT: UPPER_ROW \n"
              "EDGE_WEIGHT_SECTION\n5 7\n9\nEOF\n"),
]


def _brute_parse(body: str):
    head, secs, cur = {}, {}, None
    for raw in body.split("\n"):
        line = raw.replace("\r", "").strip()
        if not line:
            continue
        m = re.match(r"^([A-Z_]+_SECTION)\s*:?$", line)
        if m:
            cur = m.group(1)
            secs.setdefault(cur, [])
        elif line == "EOF":
            cur = None
        elif re.match(r"^([A-Za-z_]+)\s*:(.*)$", line):
            k, v = re.match(r"^([A-Za-z_]+)\s*:(.*)$", line).groups()
            head[k.upper()] = v.strip()
            cur = None
        elif cur:
            secs[cur].append(line.split())
    return head, secs


def test_canonical_costs_match_a_plain_parser(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    ours = {r["file_name"]: r["cost"] for r in routes.canonical_tour_costs(spark, sf_dir).collect()}
    files = duckdb.sql(f"SELECT file_name, body FROM '{sf_dir}/route_files.parquet'").fetchall()
    checked = 0
    for name, body in files:
        head, secs = _brute_parse(body)
        kind, n = head.get("EDGE_WEIGHT_TYPE"), int(head["DIMENSION"])
        if kind == "EXPLICIT":
            vals = [float(v) for row in secs["EDGE_WEIGHT_SECTION"] for v in row]
            m = np.zeros((n, n))
            for (i, j), v in zip(LAYOUT_CELLS[head["EDGE_WEIGHT_FORMAT"]](n), vals):
                m[i, j] = m[j, i] = v
        else:
            rows = sorted(secs["NODE_COORD_SECTION"], key=lambda r: int(r[0]))
            m = np_weight_matrix(np.array([[float(v) for v in r[1:]] for r in rows]), kind)
        if name in ours:
            assert ours[name] == pytest.approx(sum(m[i, (i + 1) % n] for i in range(n)))
            checked += 1
    assert checked > 0


def test_stream_upsert_restarts_to_the_batch_result(spark, odd_dir, scratch_dir):
    first = streams.turbine_reading_stream_upsert(spark, odd_dir, scratch_dir)
    again = streams.turbine_reading_stream_upsert(spark, odd_dir, scratch_dir)
    batch = turbine.turbine_reading_upsert(spark, odd_dir, f"{scratch_dir}/batch")
    cols = first.columns
    a = sorted(tuple(r) for r in first.select(cols).collect())
    assert a == sorted(tuple(r) for r in again.select(cols).collect())
    assert a == sorted(tuple(r) for r in batch.select(cols).collect())


def test_stream_scores_every_row_once(spark, odd_dir, scratch_dir):
    out = streams.contact_stream_scoring(spark, odd_dir, scratch_dir)
    n = out.count()
    assert n == spark.read.parquet(f"{odd_dir}/bank_contacts.parquet").count()
    assert streams.contact_stream_scoring(spark, odd_dir, scratch_dir).count() == n


def test_uploaded_lines_are_typed_and_quarantined(spark):
    # Made-up uploaded files for the test.
    lines = [
        (1, "a.csv", 1, "#h,flow,power\r"), (1, "a.csv", 2, " 1,2.5,NA "), (1, "a.csv", 3, ""),
        (1, "a.csv", 4, "3,x,4"), (1, "a.csv", 5, "5,6"),
        (2, "b.txt", 1, "1\t2   3"), (2, "b.txt", 2, "4 ? 6"),
    ]
    parsed = ingest_upload_lines(spark.createDataFrame(lines, "upload_id long, file_name string, line_no int, line string"))
    cells = {(r["upload_id"], r["line_no"], r["column_name"]): r["value"] for r in parsed["cells"].collect()}
    assert cells[(1, 2, "#h")] == 1.0 and cells[(1, 2, "power")] is None
    assert cells[(2, 1, "X0")] == 1.0 and cells[(2, 1, "Y")] == 3.0 and cells[(2, 2, "X1")] is None
    bad = {(r["upload_id"], r["line_no"]): r["reason"] for r in parsed["quarantine"].collect()}
    assert bad == {(1, 4): "not_numeric", (1, 5): "token_count"}
    names = [r["column_name"] for r in parsed["schemas"].where("upload_id = 1").orderBy("position").collect()]
    assert names == ["#h", "flow", "power"]
