"""Vector distances as Spark column expressions, and nearest-centre assignment.

Two forms are offered. ``distance`` works on lists of scalar columns (or literals), which keeps
fixed-width feature rows inside whole-stage code generation; ``array_distance`` works on
``ARRAY<DOUBLE>`` columns of any length through higher-order functions. Both use textbook
formulas. Assigning a row to the nearest of a few centres compares ``(distance, id)`` structs, so
ties go to the lower id, and needs no join: the centres are literals in the expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = (
    "sq_euclidean",
    "euclidean",
    "manhattan",
    "chebyshev",
    "minkowski",
    "canberra",
    "braycurtis",
    "cosine",
    "hamming",
    "jaccard",
    "dice",
)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def _sum(terms: Sequence[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _counted(metric: str, count) -> Column:
    """Distances made of counts of coordinates; ``count`` takes a test of a coordinate pair."""
    if metric == "dice":
        both = count(lambda x, y: (x != 0) & (y != 0))
        one = count(lambda x, y: (x != 0) != (y != 0))
        return F.coalesce(F.try_divide(one, 2 * both + one), one)
    unequal = count(lambda x, y: x != y)
    if metric == "hamming":
        return unequal
    return F.coalesce(F.try_divide(unequal, count(lambda x, y: (x != 0) | (y != 0))), unequal)


def distance(u: Sequence, v: Sequence, metric: str = "sq_euclidean", p: float | None = None) -> Column:
    """Distance between two equal-length vectors given as columns or numbers.

    ``minkowski`` needs its order ``p``. Canberra terms with a zero denominator count 0; cosine
    is ``1 - u.v/(|u||v|)`` and NULL when either norm is 0. Hamming counts unequal coordinates,
    Jaccard divides that by the coordinates that are not both 0, and Dice only asks which
    coordinates are 0; two zero vectors are 0 apart under each.
    """
    if len(u) != len(v) or not u:
        raise ValueError("vectors must be non-empty and of equal length")
    a = [_lit(x) for x in u]
    b = [_lit(x) for x in v]
    d = [x - y for x, y in zip(a, b)]
    if metric == "sq_euclidean":
        return _sum([t * t for t in d])
    if metric == "euclidean":
        return F.sqrt(_sum([t * t for t in d]))
    if metric == "manhattan":
        return _sum([F.abs(t) for t in d])
    if metric == "chebyshev":
        return F.greatest(*[F.abs(t) for t in d]) if len(d) > 1 else F.abs(d[0])
    if metric == "minkowski":
        if not p or p <= 0:
            raise ValueError("minkowski needs a positive order p")
        return F.pow(_sum([F.pow(F.abs(t), F.lit(float(p))) for t in d]), F.lit(1.0 / p))
    if metric == "canberra":
        terms = []
        for t, x, y in zip(d, a, b):
            den = F.abs(x) + F.abs(y)
            terms.append(F.when(den == 0, F.lit(0.0)).otherwise(F.abs(t) / den))
        return _sum(terms)
    if metric == "braycurtis":
        den = _sum([F.abs(x + y) for x, y in zip(a, b)])
        return F.try_divide(_sum([F.abs(t) for t in d]), den)
    if metric == "cosine":
        dot = _sum([x * y for x, y in zip(a, b)])
        nu = F.sqrt(_sum([x * x for x in a]))
        nv = F.sqrt(_sum([y * y for y in b]))
        return F.when((nu == 0) | (nv == 0), F.lit(None).cast("double")).otherwise(
            F.lit(1.0) - dot / (nu * nv)
        )
    if metric in ("hamming", "jaccard", "dice"):
        return _counted(metric, lambda test: _sum([test(x, y).cast("double") for x, y in zip(a, b)]))
    raise ValueError(f"unknown metric {metric!r}")


def array_distance(u: Column, v: Column, metric: str = "sq_euclidean", p: float | None = None) -> Column:
    """Distance between two ``ARRAY<DOUBLE>`` columns of equal length (higher-order functions)."""
    zero = F.lit(0.0)

    def total(fn) -> Column:
        return F.aggregate(F.zip_with(u, v, fn), zero, lambda acc, t: acc + t)

    if metric == "sq_euclidean":
        return total(lambda x, y: (x - y) * (x - y))
    if metric == "euclidean":
        return F.sqrt(total(lambda x, y: (x - y) * (x - y)))
    if metric == "manhattan":
        return total(lambda x, y: F.abs(x - y))
    if metric == "chebyshev":
        return F.array_max(F.zip_with(u, v, lambda x, y: F.abs(x - y)))
    if metric == "minkowski":
        if not p or p <= 0:
            raise ValueError("minkowski needs a positive order p")
        return F.pow(total(lambda x, y: F.pow(F.abs(x - y), F.lit(float(p)))), F.lit(1.0 / p))
    if metric == "canberra":
        return total(
            lambda x, y: F.when(F.abs(x) + F.abs(y) == 0, zero).otherwise(F.abs(x - y) / (F.abs(x) + F.abs(y)))
        )
    if metric == "braycurtis":
        return F.try_divide(total(lambda x, y: F.abs(x - y)), total(lambda x, y: F.abs(x + y)))
    if metric == "cosine":
        dot = total(lambda x, y: x * y)
        nu = F.sqrt(total(lambda x, y: x * x))
        nv = F.sqrt(total(lambda x, y: y * y))
        return F.when((nu == 0) | (nv == 0), F.lit(None).cast("double")).otherwise(F.lit(1.0) - dot / (nu * nv))
    if metric in ("hamming", "jaccard", "dice"):
        return _counted(metric, lambda test: total(lambda x, y: test(x, y).cast("double")))
    raise ValueError(f"unknown metric {metric!r}")


def nearest(
    point: Sequence, centres: Sequence[tuple[int, Sequence[float]]], metric: str = "sq_euclidean",
    p: float | None = None,
) -> Column:
    """``struct(distance, id)`` of the nearest centre; ties go to the lower id.

    ``centres`` is a short list of ``(id, vector)``; each becomes literals in the expression.
    A NULL distance (e.g. cosine against a zero vector) never wins.
    """
    if not centres:
        raise ValueError("no centres")
    big = F.lit(float("inf"))
    options = [
        F.struct(F.coalesce(distance(point, vec, metric, p), big).alias("distance"), F.lit(int(cid)).alias("id"))
        for cid, vec in centres
    ]
    return F.least(*options) if len(options) > 1 else options[0]
