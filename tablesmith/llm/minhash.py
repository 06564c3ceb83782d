"""Near-duplicate documents by circulant MinHash, with exact Jaccard checks on full shingle sets.

Two permutations make all signature coordinates: the first scrambles the shingles' 32-bit universe,
the second is applied again and again to circularly shifted values. Bands of coordinates are bucket keys.

Texts with equal shingle sets count once. In a bucket, every member is checked against one central
member instead of against all others. In a small bucket the remaining pairs are checked too, but for
those that links found so far connect, or whose distances from the centre or parity sketches rule a
link out. A large bucket is dealt anew by narrower keys: members that are not linked with the centre meet
each other by two bands at once, and meet linked members by single shingles in which both differ from
the centre. So a group of near copies costs work in proportion to its rows, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.bitmap import hash_bitmap, in_bitmap
from tablesmith.llm.components import components
from tablesmith.llm.texts import mix64, shingle_hashes, slices, word_hashes
from tablesmith.session import cut_lineage

#: A pair at the threshold of 0.85 meets in none of the bands once in a million, at 0.8 once in 14,000.
BANDS, ROWS = 24, 5
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 64
#: Shingles that stand for a linked member's difference from its centre. A text that is linked with the member but not
#: with the centre shares at least 0.44 of that difference, so it has none of them less than once in a million.
EDIT_KEYS = 24
#: Distances of two bands that form one narrower key.
BAND_STEPS = (1, 2, 3)
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 16


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's shingle set and the sets' hashes, sorted within a text."""
    n, hashes = shingle_hashes(*word_hashes(texts), width)
    ends = np.cumsum(n)
    for start, end in zip(ends - n, ends, strict=True):
        hashes[start:end].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[(ends - n)[n > 0]] = True
    sums = np.r_[0, np.cumsum(keep)]
    return sums[ends] - sums[ends - n], hashes[keep]


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Circulant MinHash: coordinates x sets, for non-empty sets that begin at ``starts``."""
    first = (mix64(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BANDS * ROWS, len(starts)), np.uint32)
    x, high = np.empty_like(first), np.empty_like(first)
    for k in range(BANDS * ROWS):
        np.add(first, np.uint32(k), out=x)  # the circular shift
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, np.uint32(shift), out=high)
            np.bitwise_xor(x, high, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=high)
        np.bitwise_xor(x, high, out=x)
        out[k] = np.minimum.reduceat(x, starts)
    return out


def parities(n: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each set of ``n`` hashes, whether it has an odd number of them in each of 1024 cells.

    Two sets differ in at least as many hashes as their sketches differ in bits, since what they share cancels out.
    """
    out = np.zeros(len(n) * PARITY_WORDS, np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(out, np.repeat(np.arange(len(n)), n) * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return out.reshape(len(n), PARITY_WORDS)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1 << 20):
                n, hashes = distinct_shingles(piece.column("text"), width)
                full = n > 0
                starts = (np.cumsum(n) - n)[full]
                bands, high, low = np.zeros((len(n), BANDS), np.int64), np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
                if full.any():
                    coordinates = signatures(hashes, starts).reshape(BANDS, ROWS, -1).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros_like(coordinates[:, 0])
                    for row in range(ROWS):
                        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, row])
                    bands[full] = key.T.view(np.int64)
                    high[full] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    low[full] = np.add.reduceat(mix64(hashes ^ np.uint64(0x14057B7EF767814F)), starts)
                offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(n), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))],
                    ["doc_id", "n_shingles", "high", "low", "bands"],
                )

    return describe


def _sets_of(wanted, width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(in_bitmap(wanted.value, slot)))
            for piece in slices(batch, "text", 1 << 20):
                n, hashes = distinct_shingles(piece.column("text"), width)
                offsets = pa.array(np.r_[0, np.cumsum(n)].astype(np.int32))
                shingles = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))
                cells = pa.array(np.arange(len(n) + 1, dtype=np.int32) * PARITY_WORDS)
                parity = pa.ListArray.from_arrays(cells, pa.array(parities(n, hashes).ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), shingles, parity], ["id", "shingles", "parity"])

    return sets


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b, ...)`` with both shingle sets as ``left`` and ``right``, the ``parity`` sketch of ``b``, the size
    of their difference as ``gap``, and whether they are ``linked``."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"), "parity")
    both = pairs.join(two, "b").join(one, "a")
    gap = F.size("left") + F.size("right") - 2 * F.size(F.array_intersect("left", "right"))
    return both.withColumn("gap", gap).withColumn("linked", F.col("gap") <= _reach(F.size("left"), F.size("right"), percent))


def _reach(left: Column, right: Column, percent: int) -> Column:
    """The largest difference of two linked sets of these sizes."""
    return F.floor((left + right) * (100 - percent) / F.lit(100 + percent) + 1e-9)


def _edit_keys() -> Column:
    """Keys of a member from its ``difference`` to the centre ``a``: all of it for a member that is not linked
    with the centre, an evenly drawn part for one that is."""
    keys = F.sort_array(F.transform("difference", lambda x: F.xxhash64("a", x)))
    return F.when(F.col("linked"), F.slice(keys, 1, EDIT_KEYS)).otherwise(keys)


def _place(rows: DataFrame, part: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` that each ``id`` belongs to; an id without links is its own."""
    return rows.join(part, "id", "left").withColumn("part", F.coalesce("part", "id"))


def _parts(links: DataFrame) -> DataFrame:
    """``(id, part)``: ids of one part are connected by ``links(a, b)``; a component may still have several parts.

    Each id follows its neighbour with the most links, and that one's. This spares the passes of a full
    search for components where it only saves comparisons.
    """
    degree = links.groupBy("a").agg(F.count("*").alias("degree"))
    ends = links.select("a", "b").unionByName(degree.select("a", F.col("a").alias("b")))
    hub = cut_lineage(ends.join(degree, "a").groupBy("b").agg(F.max(F.struct("degree", "a")).alias("top")).select(F.col("b").alias("id"), F.col("top.a").alias("hub")))
    return hub.join(hub.select(F.col("id").alias("hub"), F.col("hub").alias("part")), "hub").select("id", "part")


def _bucket_links(rows: DataFrame, links: DataFrame | None, sets: DataFrame, percent: int, small: int | None) -> tuple[DataFrame, DataFrame]:
    """``links(a, b)`` and those found in the buckets of ``rows(key, id, n)``, and each member's comparison with its centre.

    Buckets of up to ``small`` members, or all if it is None, are searched for every link between parts.
    """
    weight = rows.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = rows.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
    placed = cut_lineage(rows.join(centre.select("key", (-F.col("top.minus")).alias("centre")), "key").where("id != centre"))
    pairs = placed.groupBy(F.col("centre").alias("a"), F.col("id").alias("b")).agg(F.max("n").alias("n"))
    difference = F.array_union(F.array_except("left", "right"), F.array_except("right", "left"))
    is_near = F.col("gap") <= 2 * _reach(F.size("left"), F.size("right"), percent)
    wide = F.lit(False) if small is None else F.col("n") > small
    compared = _compare(pairs, sets, percent).withColumn("difference", F.when(wide & is_near, difference))
    keys = F.when(F.col("difference").isNotNull(), _edit_keys())
    compared = cut_lineage(compared.select("a", "b", "n", "linked", "gap", F.size("right").alias("size"), "parity", keys.alias("keys")))
    found = compared.where("linked").select("a", "b")
    links = found if links is None else links.unionByName(found)

    members = placed if small is None else placed.where(F.col("n") <= small)
    described = _place(compared.select(F.col("a").alias("centre"), F.col("b").alias("id"), "gap", "size", "parity"), _parts(links))
    members = cut_lineage(members.select("key", "id", "centre").join(described, ["centre", "id"]).drop("centre"))
    one, two = (members.select("key", *(F.col(c).alias(c + end) for c in ("id", "part", "gap", "size", "parity"))) for end in ("_a", "_b"))
    reach = _reach(F.col("size_a"), F.col("size_b"), percent)
    odd = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    possible = (F.abs(F.col("gap_a") - F.col("gap_b")) <= reach) & (odd <= reach)
    rest = one.join(two, "key").where((F.col("id_a") < F.col("id_b")) & (F.col("part_a") != F.col("part_b")) & possible)
    rest = rest.groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b")).agg(F.lit(1).alias("one"))
    return links.unionByName(cut_lineage(_compare(rest.select("a", "b"), sets, percent).where("linked").select("a", "b"))), compared


def _shared(rows: DataFrame) -> DataFrame:
    """``rows(key, id, part)`` whose key joins several parts, with the number ``n`` of the key's rows."""
    counts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("part").alias("first"), F.max("part").alias("last")).where("first != last")
    return cut_lineage(rows.select("key", "id").join(counts.select("key", "n"), "key"))


def _keep_keys(wanted):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            hit = in_bitmap(wanted.value, keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            ends = np.r_[0, np.cumsum(hit)][np.r_[0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))]]
            kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), keys.flatten().filter(pa.array(hit)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), kept], ["id", "keys"]).filter(pa.array(np.diff(ends) > 0))

    return keep


def _useful_keys(compared: DataFrame) -> DataFrame:
    """``(id, keys)``: the edit keys that a member not linked with its centre has.

    Members that are linked with the centre are of one part, so keys that only they have would find nothing new.
    """
    near = compared.where("keys is not null")
    apart = near.where("not linked").select(F.explode("keys").alias("slot"))
    wanted = compared.sparkSession.sparkContext.broadcast(hash_bitmap(apart, "slot"))
    return near.select(F.col("b").alias("id"), "keys").mapInArrow(_keep_keys(wanted), "id long, keys array<long>")


def _find_links(groups: DataFrame, sets_for, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of ``groups(id, bands)``."""
    rows = _shared(groups.select(F.explode("bands").alias("key"), "id", F.col("id").alias("part")))
    sets = cut_lineage(sets_for(rows.select("id")))
    links, compared = _bucket_links(rows, None, sets, percent, SMALL_BUCKET)
    apart = compared.where(f"n > {SMALL_BUCKET} and not linked").select(F.col("b").alias("id")).distinct().join(groups, "id")
    # whoever shares a small bucket has been compared, so only pairs of bands whose buckets are both large are left
    apart = apart.join(rows.where(F.col("n") > SMALL_BUCKET).groupBy("id").agg(F.collect_set("key").alias("large")), "id")
    large = F.transform("bands", lambda band: F.when(F.array_contains("large", band), band))
    pairs = [(large[k], large[(k + step) % BANDS]) for step in BAND_STEPS for k in range(BANDS)]
    two_bands = F.array_compact(F.array(*[F.when(one.isNotNull() & two.isNotNull(), F.xxhash64(one, two)) for one, two in pairs]))
    keyed = _place(_useful_keys(compared).unionByName(apart.select("id", two_bands.alias("keys"))), _parts(links))
    narrow = _shared(cut_lineage(keyed).select(F.explode("keys").alias("key"), "id", "part"))
    return _bucket_links(narrow, links, sets, percent, None)[0]


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Two documents are linked if their sets of ``width``-word shingles share at least ``percent`` of
    their union. ``component_id`` is the smallest doc_id reachable by links, and ``kept`` marks the
    document that has it. Words end at ASCII white space; A-Z counts as a-z. A text with fewer words is
    one shingle; NULL and empty texts have none and stay alone. Rows that repeat a doc_id are one
    document. Rows without a doc_id get no component and are kept. Other columns are ignored.
    """
    described = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(_describe(width), "doc_id long, n_shingles long, high long, low long, bands array<long>")
    )
    usable = described.where("n_shingles > 0 and doc_id is not null")
    groups = cut_lineage(usable.groupBy("high", "low").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))

    def sets_for(ids: DataFrame) -> DataFrame:
        wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(ids.select(F.xxhash64("id").alias("slot")), "slot"))
        rows = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64(F.col("doc_id").cast("long")).alias("slot"))
        return rows.mapInArrow(_sets_of(wanted, width), "id long, shingles array<long>, parity array<long>").distinct()

    rows = described.join(groups.select("high", "low", "id"), ["high", "low"], "left")
    rows = rows.join(components(_find_links(groups, sets_for, percent)), "id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id", "doc_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
