"""Exact order statistics and running totals without sorting a whole column in one task.

``values_at_ranks`` finds the values at given 0-based ranks of each group's ascending order by
distributed selection: each pass is one scan with a small grouped histogram (combined map-side),
which narrows every target to one bin; once a bin holds at most ``exact_limit`` values, a window
over just those values finishes the job. Every quantile rule in the library (floor-index, linear,
R-8, median) is derived from these ranks, so none of them needs ``percentile`` (which keeps all
distinct values of a group in one buffer) or an unpartitioned window.

``running_totals`` computes cumulative sums, counts or minima along an order, optionally restarting
per group, from a range-partitioned, checkpointed copy: per-partition totals are tiny, their
prefix gives each partition's offset, and the in-partition window is bounded by the partition size.
Row positions are the running count minus one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.session import cut_lineage

BROADCAST_ROWS = 200_000


def _small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast a table whose row count is at most ``BROADCAST_ROWS``; otherwise leave the join
    strategy to the planner (a shuffle join). ``rows`` is the known count; without it the table
    is counted, which callers only do for small fitted tables built from driver-side rows."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def values_at_ranks(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_for_n: Callable[[int], Mapping[str, int]],
    *,
    exact_limit: int = 200_000,
    bins: int = 1024,
) -> DataFrame:
    """Per group, the values at the 0-based ranks that ``ranks_for_n(n)`` names.

    ``long_df`` holds ``group_cols`` and a numeric ``value_col``; NULL values are ignored, ``n`` is
    the count of the others. The result has one row per non-empty group: the group columns, ``n``
    and one DOUBLE column per rank name. Ranks are clamped to ``[0, n-1]``. Values are compared as
    doubles, so integers beyond 2**53 are not supported.
    """
    spark = long_df.sparkSession
    group_cols = list(group_cols)
    data = long_df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    # Every pass below scans these values; checkpoint them once so upstream work (such as a
    # latest-version shuffle) runs a single time and a lost executor recomputes from files.
    data = cut_lineage(data)
    stats = data.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")
    ).collect()

    group_fields = [f for f in data.schema.fields if f.name in group_cols]
    group_fields = [next(f for f in group_fields if f.name == g) for g in group_cols]
    rank_names: list[str] = []
    targets: list[dict] = []
    results: dict[int, float] = {}
    for row in stats:
        n = int(row["_n"])
        wanted = ranks_for_n(n)
        for name, rank in wanted.items():
            if name not in rank_names:
                rank_names.append(name)
            rank = min(max(int(rank), 0), n - 1)
            tid = len(targets)
            targets.append(
                {
                    "tid": tid,
                    "group": tuple(row[g] for g in group_cols),
                    "name": name,
                    "rank": rank,
                    "lo": float(row["_mn"]),
                    "hi": float(row["_mx"]),
                    "below": 0,
                    "count": n,
                }
            )
            if row["_mn"] == row["_mx"]:
                results[tid] = float(row["_mn"])

    state_schema = T.StructType(
        group_fields
        + [
            T.StructField("_tid", T.LongType(), False),
            T.StructField("_lo", T.DoubleType(), False),
            T.StructField("_hi", T.DoubleType(), False),
        ]
    )

    def bracketed(active: list[dict]) -> DataFrame:
        rows = [(*t["group"], t["tid"], t["lo"], t["hi"]) for t in active]
        state = spark.createDataFrame(rows, state_schema)
        joined = data.join(_small(state, len(rows)), on=group_cols)
        return joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))

    while True:
        open_targets = [t for t in targets if t["tid"] not in results]
        if not open_targets:
            break
        exact = [t for t in open_targets if t["count"] <= exact_limit]
        coarse = [t for t in open_targets if t["count"] > exact_limit]
        if exact:
            inside = bracketed(exact)
            order = Window.partitionBy("_tid").orderBy("_v")
            want = spark.createDataFrame(
                [(t["tid"], t["rank"] - t["below"]) for t in exact], "_tid long, _k long"
            )
            picked = (
                inside.select("_tid", "_v")
                .withColumn("_r", F.row_number().over(order) - 1)
                .join(_small(want, len(exact)), on="_tid")
                .where(F.col("_r") == F.col("_k"))
                .select("_tid", "_v")
                .collect()
            )
            for row in picked:
                results[int(row["_tid"])] = float(row["_v"])
        if coarse:
            inside = bracketed(coarse)
            width = F.col("_hi") - F.col("_lo")
            bin_no = F.least(
                F.floor((F.col("_v") - F.col("_lo")) / width * F.lit(bins)).cast("int"),
                F.lit(bins - 1),
            )
            hist = (
                inside.groupBy("_tid", bin_no.alias("_b"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmn"), F.max("_v").alias("_bmx"))
                .collect()
            )
            by_target: dict[int, list] = {}
            for row in hist:
                by_target.setdefault(int(row["_tid"]), []).append(row)
            for t in coarse:
                seen = t["below"]
                for row in sorted(by_target.get(t["tid"], []), key=lambda r: r["_b"]):
                    c = int(row["_c"])
                    if seen + c > t["rank"]:
                        t["below"] = seen
                        t["lo"], t["hi"], t["count"] = float(row["_bmn"]), float(row["_bmx"]), c
                        if row["_bmn"] == row["_bmx"]:
                            results[t["tid"]] = float(row["_bmn"])
                        break
                    seen += c

    out_rows: dict[tuple, dict] = {}
    counts = {tuple(r[g] for g in group_cols): int(r["_n"]) for r in stats}
    for t in targets:
        out_rows.setdefault(t["group"], {})[t["name"]] = results[t["tid"]]
    schema = T.StructType(
        group_fields
        + [T.StructField("n", T.LongType(), False)]
        + [T.StructField(name, T.DoubleType(), True) for name in rank_names]
    )
    rows = [
        (*g, counts[g], *[vals.get(name) for name in rank_names]) for g, vals in out_rows.items()
    ]
    return spark.createDataFrame(rows, schema)


def floor_index_ranks(*probs: float, names: Sequence[str] | None = None) -> Callable[[int], dict]:
    """Ranks ``floor(p*n)`` (0-based) for each probability: the floor-index quantile rule."""
    labels = list(names) if names else [f"p{p}" for p in probs]

    def ranks(n: int) -> dict:
        return {label: math.floor(p * n) for label, p in zip(labels, probs)}

    return ranks


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    values: Mapping[str, str],
    partition_cols: Sequence[str] = (),
    kind: str = "sum",
) -> DataFrame:
    """Add inclusive running aggregates of ``values`` (output name -> input column) along ``order``.

    ``order`` is a list of ``(column, ascending)`` that must be unique within each partition group;
    ``kind`` is ``sum`` or ``min``. The running aggregate restarts for each combination of
    ``partition_cols``. The input is range-partitioned on the groups and order and checkpointed, so
    a group that dominates the table is spread over many tasks.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_cols = list(partition_cols)
    sort_exprs = [F.col(c).asc() for c in partition_cols] + [
        F.col(c).asc() if up else F.col(c).desc() for c, up in order
    ]
    ranged = cut_lineage(df.repartitionByRange(parts, *sort_exprs)).withColumn(
        "_pid", F.spark_partition_id()
    )
    agg = F.sum if kind == "sum" else F.min
    totals = ranged.groupBy("_pid", *partition_cols).agg(
        *[agg(src).alias(f"_t_{out}") for out, src in values.items()]
    )
    earlier = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_pid",
        *partition_cols,
        *[agg(f"_t_{out}").over(earlier).alias(f"_o_{out}") for out in values],
    )
    within = Window.partitionBy("_pid", *partition_cols).orderBy(*sort_exprs[len(partition_cols):]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = ranged.select(
        "*", *[agg(src).over(within).alias(f"_w_{out}") for out, src in values.items()]
    )
    joined = running.join(offsets, on=["_pid", *partition_cols], how="left")
    if kind == "sum":
        combined = {
            out: F.col(f"_w_{out}") + F.coalesce(F.col(f"_o_{out}"), F.lit(0)) for out in values
        }
    else:
        combined = {
            out: F.least(F.col(f"_w_{out}"), F.coalesce(F.col(f"_o_{out}"), F.col(f"_w_{out}")))
            for out in values
        }
    return joined.withColumns(combined).drop(
        "_pid", *[f"_w_{o}" for o in values], *[f"_o_{o}" for o in values]
    )


def with_position(
    df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "position",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the 0-based position of each row along a unique ``order`` (per group if given)."""
    counted = running_totals(
        df.withColumn("_one", F.lit(1).cast("long")), order, {"_cum": "_one"}, partition_cols
    )
    return counted.withColumn(name, F.col("_cum") - 1).drop("_one", "_cum")
