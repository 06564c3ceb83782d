"""Near-duplicate vectors by product quantisation, with exact cosines for all candidates.

Unit vectors go to the nearest of some coarse lists, and what remains is coded in subspaces. A query
visits its nearest lists, adds up table distances to the codes there, and the exact cosine decides
about every vector that could be near enough given its own coding error. Large lists are cut into
blocks, so no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.components import components
from tablesmith.session import cut_lineage

#: Vectors from which the lists and codes are learned: those with the lowest hashes.
TRAINING_VECTORS = 20_000
VECTORS_PER_LIST, MOST_LISTS = 1024, 4096
#: Lists that a query visits.
PROBES = 8
SUBSPACE, CODES = 8, 64
BLOCK = 2048


def kmeans(x: np.ndarray, k: int, rounds: int, seed: int = 7) -> np.ndarray:
    """Centres of at most ``k`` clusters; a centre that loses all its points stays where it is."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _parts(width: int) -> list[slice]:
    return [slice(k, min(k + SUBSPACE, width)) for k in range(0, width, SUBSPACE)]


def _fit(sample: np.ndarray, total: int) -> tuple[np.ndarray, list[np.ndarray]]:
    lists = kmeans(sample, int(np.clip(total // VECTORS_PER_LIST, 1, MOST_LISTS)), 8)
    rest = sample - lists[(sample @ lists.T - (lists**2).sum(1) / 2).argmax(1)]
    return lists, [kmeans(rest[:, part], CODES, 6) for part in _parts(sample.shape[1])]


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(model, width: int):
    """For each vector a row in its own list, with codes, and one for each list that it visits as a query."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, books = model.value
        for batch in batches:
            x = _unit(batch.column("vector"), width)
            near = np.argsort((lists**2).sum(1) / 2 - x @ lists.T, axis=1, kind="stable")[:, :PROBES]
            rest = x - lists[near[:, 0]]
            codes = [(rest[:, part] @ book.T - (book**2).sum(1) / 2).argmax(1) for part, book in zip(_parts(width), books, strict=True)]
            coded = np.concatenate([book[code] for book, code in zip(books, codes, strict=True)], axis=1)
            error = np.linalg.norm(rest - coded, axis=1)
            packed = pa.array([row.tobytes() for row in np.stack(codes, 1).astype(np.uint8)], pa.binary())
            items = [pa.array(near[:, 0].astype(np.int32)), packed, pa.array(error), *(batch.column(n) for n in ("id", "copies", "vector"))]
            names = ["list", "codes", "error", "id", "copies", "vector"]
            yield pa.RecordBatch.from_arrays(items, names)
            again = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
            nothing = [pa.nulls(len(again), pa.binary()), pa.nulls(len(again), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), *nothing, *(batch.column(n).take(again) for n in ("id", "copies", "vector"))], names)

    return place


def _labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index reachable from each of ``size`` nodes over the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _search(model, width: int, cosine: float):
    reach = np.sqrt(2 - 2 * cosine)

    def search(group: pa.Table) -> pa.Table:
        lists, books = model.value
        group = group.combine_chunks()
        is_item = group.column("codes").is_valid().to_numpy()
        items, queries = group.filter(pa.array(is_item)), group.filter(pa.array(~is_item))
        empty = pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        if not len(items) or not len(queries):
            return empty
        x, q = _unit(items.column("vector").combine_chunks(), width), _unit(queries.column("vector").combine_chunks(), width)
        codes = np.frombuffer(b"".join(items.column("codes").to_pylist()), np.uint8).reshape(len(x), -1)
        rest = q - lists[group.column("list")[0].as_py()]
        distance = np.zeros((len(q), len(x)))
        for k, (part, book) in enumerate(zip(_parts(width), books, strict=True)):
            table = (rest[:, part] ** 2).sum(1)[:, None] - 2 * rest[:, part] @ book.T + (book**2).sum(1)
            distance += table[:, codes[:, k]]
        near = np.sqrt(np.maximum(distance, 0)) <= reach + items.column("error").to_numpy() + 1e-9
        a, b = np.nonzero(near)
        ids, own = items.column("id").to_numpy(), queries.column("id").to_numpy()
        linked = np.concatenate([np.einsum("ij,ij->i", q[a[k : k + 50_000]], x[b[k : k + 50_000]]) >= cosine for k in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
        linked &= own[a] != ids[b]
        a, b = a[linked], b[linked]
        if not len(a):
            return empty
        links = np.bincount(a, items.column("copies").to_numpy()[b], minlength=len(q)).astype(np.int64)
        names, place = np.unique(np.r_[own, ids], return_inverse=True)
        label = names[_labels(place[a], place[len(own) + b], len(names))]
        found = np.flatnonzero(links)
        ends = np.unique(place[len(own) + b])
        return pa.table({"id": np.r_[own[found], names[ends]], "links": np.r_[links[found], np.zeros(len(ends), np.int64)], "other": np.r_[label[place[found]], label[ends]]})

    return search


def _similar(distinct: DataFrame, width: int, cosine: float) -> DataFrame:
    """``(id, links, other)``: parts of each vector's number of links, and an id of the same component."""
    session = distinct.sparkSession
    total = distinct.count()
    sample = distinct.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("vector").toArrow()
    model = session.sparkContext.broadcast(_fit(_unit(sample.column("vector").combine_chunks(), width), total))
    shape = f"list int, codes binary, error double, id long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}"
    placed = distinct.select("id", "copies", "vector").mapInArrow(_place(model, width), shape)
    placed = placed.withColumn("item", F.col("codes").isNotNull())
    blocks = placed.groupBy("list").agg(
        F.ceil(F.count_if("item") / BLOCK).cast("int").alias("item_blocks"), F.ceil(F.count_if(~F.col("item")) / BLOCK).cast("int").alias("query_blocks")
    )
    blocks = F.broadcast(cut_lineage(blocks))  # at most MOST_LISTS rows
    own = F.when(F.col("item"), F.pmod(F.xxhash64("id"), F.greatest("item_blocks", F.lit(1)))).otherwise(F.pmod(F.xxhash64("id"), F.greatest("query_blocks", F.lit(1)))).cast("int")
    others = F.when(F.col("item"), F.col("query_blocks")).otherwise(F.col("item_blocks"))
    dealt = placed.join(blocks, "list").where("item_blocks > 0 and query_blocks > 0").withColumn("own", own).withColumn("across", F.explode(F.sequence(F.lit(0), others - 1)))
    dealt = dealt.select(
        "list", "codes", "error", "id", "copies", "vector",
        F.when(F.col("item"), F.col("own")).otherwise(F.col("across")).alias("item_block"),
        F.when(F.col("item"), F.col("across")).otherwise(F.col("own")).alias("query_block"),
    )
    return dealt.groupBy("list", "item_block", "query_block").applyInArrow(_search(model, width, cosine), "id long, links long, other long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``; ``component_id`` is the smallest
    vec_id reachable by links. Vectors that are NULL, empty, zero, or hold a NULL or a number that is not finite
    link with nothing; neither do vectors of different lengths. Rows with equal vectors are searched once.
    Rows without a vec_id are returned without links.
    """
    good = F.size("embedding") > 0
    good &= F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = cut_lineage(vectors.select("vec_id", F.when(good & F.col("vec_id").isNotNull(), F.col("embedding")).alias("vector")))
    distinct = cut_lineage(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = None
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        part = _similar(distinct.where(F.size("vector") == width), width, cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut_lineage(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = distinct.join(links, "id", "left").join(groups, "id", "left").select("vector", "id", "copies", "links", "component")
    out = rows.join(known, "vector", "left")
    component = F.coalesce("component", "id", "vec_id")
    return out.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
