"""Saved category codes on later rows, against plain dictionaries."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from tablesmith.plans import contacts
from tablesmith.session import cut_lineage
from tablesmith.sources.tables import CONTACT_CATEGORIES, CONTACT_NUMERIC


def test_only_columns_that_encoding_uses_are_kept(spark, sf_small, monkeypatch):
    kept = []
    monkeypatch.setattr(contacts, "cut_lineage", lambda df: kept.append(set(df.columns)) or cut_lineage(df))
    table = contacts.encoding_table(spark, sf_small)
    used = {"contact_id", "contacted_at", *CONTACT_CATEGORIES}
    assert {r["column_name"] for r in table.collect()} == set(CONTACT_CATEGORIES)
    contacts.label_encoding_job(spark, sf_small)
    assert kept == [used, used | set(CONTACT_NUMERIC)]


def test_codes_of_odd_contacts(spark, scratch_dir):
    blank = dict.fromkeys([*CONTACT_CATEGORIES, *CONTACT_NUMERIC])
    # Made up for the test: a correction, a repeated row, a contact without an id, and columns without any known token.
    rows = [
        blank | {"contact_id": 1, "contacted_at": 5, "loaded_at": 1, "job": "old"},
        blank | {"contact_id": 1, "contacted_at": 5, "loaded_at": 2, "job": "b"},
        blank | {"contact_id": 2, "contacted_at": 4, "loaded_at": 1, "job": "a"},
        blank | {"contact_id": 2, "contacted_at": 4, "loaded_at": 1, "job": "a"},
        blank | {"contact_id": 3, "contacted_at": 6, "loaded_at": 1, "job": "unknown"},
        blank | {"contact_id": None, "contacted_at": 7, "loaded_at": 1, "job": "b"},
    ]
    kinds = {"contact_id": "long", "contacted_at": "long", "loaded_at": "long"} | dict.fromkeys(CONTACT_NUMERIC, "double")
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in rows[0])
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(f"{scratch_dir}/bank_contacts.parquet")
    assert {tuple(r) for r in contacts.encoding_table(spark, scratch_dir).collect()} == {("job", "a", 0, False), ("job", "b", 1, False), ("job", "unknown", 0, True)}
    found = contacts.label_encoding_job(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert {r["contact_id"]: r["job"] for r in found} == {1: 1.0, 2: 0.0, 3: 0.0, None: 1.0} and len(found) == 4
    assert all(r[c] is None for r in found for c in CONTACT_CATEGORIES if c != "job")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reuse_equals_plain_dictionaries(spark, data_root, scratch_dir, folder):
    columns = contacts.REUSED_CATEGORIES
    current = {}
    for r in spark.read.parquet(f"{data_root}/{folder}/bank_contacts.parquet").collect():
        if r["contact_id"] not in current or r["loaded_at"] > current[r["contact_id"]]["loaded_at"]:
            current[r["contact_id"]] = r
    start = datetime(2025, 7, 1, tzinfo=timezone.utc).timestamp()
    rows = sorted((r for r in current.values()), key=lambda r: (r["contacted_at"], r["contact_id"]))
    codes, expected = {c: {} for c in columns}, {}
    totals = {c: [0, 0] for c in columns}
    for r in rows:
        if r["contacted_at"].timestamp() < start:
            for c in columns:
                if r[c] not in (None, "unknown"):
                    totals[c][0] += codes[c].setdefault(r[c], len(codes[c]))
                    totals[c][1] += 1
    for r in rows:
        if r["contacted_at"].timestamp() >= start:
            fills = {c: totals[c][0] // totals[c][1] if totals[c][1] else None for c in columns}
            expected[r["contact_id"]] = tuple(fills[c] if r[c] in (None, "unknown") else codes[c].get(r[c]) for c in columns)
    found = contacts.encoding_reuse_job(spark, f"{data_root}/{folder}", f"{scratch_dir}/out").collect()
    assert {r["contact_id"]: tuple(r[c] for c in columns) for r in found} == expected and len(found) == len(expected)
