"""Prepared uploads against a plain reading of the same lines."""

from __future__ import annotations

import glob
import re
from collections import defaultdict

import pytest

from tablesmith.plans import uploads

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
MISSING = {"unknown", "?", "NA", ""}


def plain_preparation(rows):
    """Values per (upload, line), and the rejected lines, worked out file by file."""
    files, found, rejected = defaultdict(list), {}, set()
    for r in rows:
        if r["line"].strip():
            parts = r["line"].strip().split("," if r["file_name"].lower().endswith(".csv") else None)
            files[r["upload_id"]].append((r["line_no"], [p.strip() for p in parts]))

    def value(token):
        return float(token) if NUMBER.fullmatch(token) and abs(float(token)) < float("inf") else None

    for upload, lines in files.items():
        lines.sort()
        odd = {n for n, tokens in lines if any(value(t) is None and t not in MISSING for t in tokens)}
        width, data = len(lines[0][1]), lines[1:] if lines[0][0] in odd else lines
        rejected |= {(upload, n) for n, tokens in data if len(tokens) != width or n in odd}
        kept = [(n, [value(t) for t in tokens]) for n, tokens in data if (upload, n) not in rejected]
        for n, values in kept:
            found[upload, n] = []
            for k, v in enumerate(values):
                known = [other[k] for _, other in kept if other[k] is not None]
                if not known or min(known) == max(known):
                    found[upload, n].append(None)
                else:
                    filled = sum(known) / len(known) if v is None else v
                    found[upload, n].append(0.1 + 0.9 * (filled - min(known)) / (max(known) - min(known)))
    return found, rejected


def check(spark, data_dir, out_dir):
    expected, rejected = plain_preparation(spark.read.parquet(f"{data_dir}/upload_lines.parquet").collect())
    found = uploads.upload_preparation_job(spark, data_dir, out_dir).collect()
    assert len(found) == len(expected)
    assert {(r["upload_id"], r["line_no"]): r["values"] for r in found} == {k: pytest.approx(v, abs=1e-12) for k, v in expected.items()}
    assert {(r["upload_id"], r["line_no"]) for r in spark.read.parquet(f"{out_dir}/quarantine").collect()} == rejected


def test_each_rule(spark, scratch_dir):
    files = {
        "a.CSV": [" x , y,z \r", "1,?,5", "", "3 , 2,5", "bad,1,5", "1,2", "NA,4e0,5"],
        "no header.txt": ["1\t2", "3   unknown", "1e999 3", "5 8"],
        "gaps.txt": ["u v", "? 1", "NA 2"],
        "only header.csv": ["a,b"],
    }
    lines = [(u, name, n, line) for u, (name, content) in enumerate(files.items()) for n, line in enumerate(content, 1)]
    spark.createDataFrame(lines, "upload_id long, file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/upload_lines.parquet")
    check(spark, scratch_dir, f"{scratch_dir}/out")
    (comma,) = glob.glob(f"{scratch_dir}/out/prepared/upload_id=0/*.csv")
    with open(comma, encoding="utf-8") as file:
        assert file.read() == "x,y,z\n0.1000000000000000,0.5500000000000000,NA\n1.0000000000000000,0.1000000000000000,NA\n0.5500000000000000,1.0000000000000000,NA\n"
    (tabs,) = glob.glob(f"{scratch_dir}/out/prepared/upload_id=1/*.txt")
    with open(tabs, encoding="utf-8") as file:
        assert file.readline() == "X0\tX1\n"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, scratch_dir, folder):
    check(spark, f"{data_root}/{folder}", f"{scratch_dir}/out")
