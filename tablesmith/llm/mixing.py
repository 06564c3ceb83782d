"""Mix sources to target weights by hash thresholds.

Each document has a fixed pseudo-random hash. A source's budget becomes whole copies of all its
documents plus those whose hash lies below a threshold. The threshold comes from histograms of words
by source and hash bucket: the bucket in which the budget ends is split again until it holds one hash.
No rows are sorted, and a larger budget always keeps the documents of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.texts import WORD
from tablesmith.session import cut_lineage

HASH_BITS = 60
LEVEL_BITS = 12


def source_key(source: str = "source") -> Column:
    """The source as a join key that is never NULL; NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def document_hash(id_col: str = "doc_id", text: str = "text") -> Column:
    """60 bits from the id and the text, alike in every run."""
    return F.xxhash64(id_col, text).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``(key, source_size, target)`` per source of ``sized(key, source, size)``.

    Sources in code-point order, NULL last, weigh ``weights`` over and over. They share the total
    size by weight; a target ends at ``most`` times its source's size and the excess goes to the
    others by weight. The windows run over one row per source.
    """
    sources = sized.groupBy("key", "source").agg(F.sum("size").cast("double").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ).withColumn("limit", most * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    up_to, everyone = by_fill.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    sources = sources.withColumn(
        "share",  # what a unit of weight gets if all sources with a lower limit are full
        (F.sum("source_size").over(everyone) - F.sum("limit").over(up_to) + F.col("limit"))
        / (F.sum("weight").over(everyone) - F.sum("weight").over(up_to) + F.col("weight")),
    )
    below_limit = F.col("share") * F.col("weight") < F.col("limit")
    first_open = F.min(F.when(below_limit, F.struct(F.col("limit") / F.col("weight"), "key", "share"))).over(everyone)
    open_share = first_open["share"]
    return sources.select(
        "key", "source_size", F.least("limit", F.coalesce(open_share * F.col("weight"), "limit")).alias("target")
    )


def mix_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``(key, source_size, target, copies, threshold)`` per source from ``sized(key, size, hash)``.

    A document is taken ``copies`` times, and once more if its hash is below ``threshold``. The last
    document before the budget ends is taken when that brings the source nearer to its target.
    """
    state = cut_lineage(
        targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("need", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumns({"prefix": F.lit(0).cast("long"), "done": F.col("need") <= 0, "threshold": F.lit(0).cast("long")})
    )
    for level in range(HASH_BITS // LEVEL_BITS):
        shift = HASH_BITS - LEVEL_BITS * (level + 1)
        open_sources = state.where(~F.col("done")).select("key", "prefix", "need")
        sums = (
            sized.join(open_sources, "key")
            .where(F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))
            .groupBy("key", "need", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))  # at most 4,096 rows a source
        edge = (
            sums.withColumn("upto", upto)
            .where("upto > need")
            .groupBy("key")
            .agg(F.min_by(F.struct("bucket", "words", "low", "high", "upto"), "bucket").alias("edge"))
        )
        single = F.col("edge.low") == F.col("edge.high")
        left = F.col("need") - (F.col("edge.upto") - F.col("edge.words"))
        nearer = 2 * left >= F.col("edge.words")
        beyond = F.when(F.col("edge").isNull(), F.lit(1 << HASH_BITS)).when(nearer, F.col("edge.high") + 1).otherwise(F.col("edge.low"))
        state = cut_lineage(
            state.join(edge, "key", "left").select(
                "key", "source_size", "target", "copies",
                F.when(F.col("done"), F.col("need")).otherwise(left).alias("need"),
                F.when(F.col("done"), F.col("prefix")).otherwise(F.col("edge.bucket")).alias("prefix"),
                F.when(F.col("done"), F.col("threshold")).otherwise(beyond).alias("threshold"),
                (F.col("done") | F.col("edge").isNull() | single).alias("done"),
            )
        )
        if not state.where(~F.col("done")).limit(1).count():
            break
    return state.select("key", "source_size", "target", F.col("copies").cast("int").alias("copies"), "threshold")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Sizes and copies of every document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` has doc_id, text and source; other columns are ignored. NULL and empty texts have size
    0 and get the copies of their source, which add nothing. Repeated rows share a hash and are
    taken or left together. An empty table gives an empty result.
    """
    sized = cut_lineage(
        docs.select("doc_id", "source", source_key().alias("key"), word_count().alias("size"), document_hash().alias("hash"))
    )
    plan = mix_thresholds(sized, source_targets(sized, weights, most))
    return sized.join(plan, "key").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") + (F.col("hash") < F.col("threshold")).cast("int")).alias("copies"),
    )


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with all its columns."""
    sized = cut_lineage(docs.select("source", source_key().alias("key"), word_count().alias("size"), document_hash().alias("hash")))
    plan = mix_thresholds(sized, source_targets(sized, weights, most))
    plan = plan.select(F.col("key").alias("_mix_key"), F.col("copies").alias("_mix_copies"), F.col("threshold").alias("_mix_threshold"))
    times = F.col("_mix_copies") + (document_hash() < F.col("_mix_threshold")).cast("int")
    return (
        docs.join(plan, source_key() == F.col("_mix_key"))
        .withColumn("_mix_turn", F.explode(F.array_repeat(F.lit(1), times)))
        .select(*docs.columns)
    )
