"""Edge weights of route instances, as Spark column expressions and as NumPy twins.

Coordinates are ``ARRAY<DOUBLE>`` columns (1-based ``element_at``). With ``nint(v) = floor(v+0.5)``:

* ``EUC_2D``/``EUC_3D``: nint of the Euclidean distance; ``CEIL_2D``: its ceiling;
* ``MAN_2D``/``MAN_3D``: nint of the Manhattan distance; ``MAX_2D``/``MAX_3D``: of the largest
  coordinate difference;
* ``GEO``: coordinates are ``DDD.MM`` (degrees, then minutes); great-circle distance on a sphere
  of radius 6378.388, plus one, truncated; a node to itself weighs 1;
* ``ATT``: pseudo-Euclidean ``r = sqrt((dx^2+dy^2)/10)``, rounded up when nint falls below ``r``;
* ``XRAY1``/``XRAY2``: ``nint(100*max(dx/sx, dy/sy, dz/sz))`` with the first axis wrapping at 360
  and speeds (1, 1, 1) or (1.25, 1.5, 1.15).

Any other weight type gives NULL (NaN in NumPy).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_TYPES = (
    "EUC_2D", "EUC_3D", "MAN_2D", "MAN_3D", "MAX_2D", "MAX_3D", "CEIL_2D", "GEO", "ATT", "XRAY1", "XRAY2",
)
THREE_D_TYPES = ("EUC_3D", "MAN_3D", "MAX_3D", "XRAY1", "XRAY2")
EARTH_RADIUS = 6378.388
# Axis speeds of the two crystallography weight types (x, y, z).
XRAY_SPEEDS = {"XRAY1": (1.0, 1.0, 1.0), "XRAY2": (1.25, 1.5, 1.15)}


def _nint(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def _axis(c: Column, i: int) -> Column:
    return F.element_at(c, i)


def _geo_radians(c: Column) -> Column:
    whole = c.cast("bigint").cast("double")
    return F.lit(math.pi) * (whole + F.lit(5.0) * (c - whole) / F.lit(3.0)) / F.lit(180.0)


def edge_weight(a: Column, b: Column, kind: str | Column) -> Column:
    """Weight between coordinate arrays ``a`` and ``b`` under weight type ``kind`` (DOUBLE)."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    dx, dy, dz = (_axis(a, i) - _axis(b, i) for i in (1, 2, 3))
    l2_2 = F.sqrt(dx * dx + dy * dy)
    l2_3 = F.sqrt(dx * dx + dy * dy + dz * dz)
    lat_a, lng_a = _geo_radians(_axis(a, 1)), _geo_radians(_axis(a, 2))
    lat_b, lng_b = _geo_radians(_axis(b, 1)), _geo_radians(_axis(b, 2))
    q1 = F.cos(lng_a - lng_b)
    q2 = F.cos(lat_a - lat_b)
    q3 = F.cos(lat_a + lat_b)
    arg = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.lit(0.5) * ((F.lit(1.0) + q1) * q2 - (F.lit(1.0) - q1) * q3)))
    geo = F.floor(F.lit(EARTH_RADIUS) * F.acos(arg) + F.lit(1.0))
    r = F.sqrt((dx * dx + dy * dy) / F.lit(10.0))
    att = F.when(_nint(r) < r, _nint(r) + 1).otherwise(_nint(r))
    wrap_dx = F.least(F.abs(dx), F.abs(F.abs(dx) - F.lit(360.0)))

    def xray(name: str) -> Column:
        sx, sy, sz = XRAY_SPEEDS[name]
        return _nint(F.lit(100.0) * F.greatest(wrap_dx / F.lit(sx), F.abs(dy) / F.lit(sy), F.abs(dz) / F.lit(sz)))

    out = (
        F.when(k == "EUC_2D", _nint(l2_2))
        .when(k == "EUC_3D", _nint(l2_3))
        .when(k == "CEIL_2D", F.ceil(l2_2))
        .when(k == "MAN_2D", _nint(F.abs(dx) + F.abs(dy)))
        .when(k == "MAN_3D", _nint(F.abs(dx) + F.abs(dy) + F.abs(dz)))
        .when(k == "MAX_2D", _nint(F.greatest(F.abs(dx), F.abs(dy))))
        .when(k == "MAX_3D", _nint(F.greatest(F.abs(dx), F.abs(dy), F.abs(dz))))
        .when(k == "GEO", geo)
        .when(k == "ATT", att)
        .when(k == "XRAY1", xray("XRAY1"))
        .when(k == "XRAY2", xray("XRAY2"))
    )
    return out.cast("double")


def np_weight_matrix(coords: np.ndarray, kind: str) -> np.ndarray:
    """All-pairs weight matrix of one instance's coordinates (rows = nodes)."""
    a = coords[:, None, :]
    b = coords[None, :, :]
    d = a - b

    def nint(x):
        return np.floor(x + 0.5)

    if kind in ("EUC_2D", "CEIL_2D", "ATT", "MAN_2D", "MAX_2D"):
        d = d[:, :, :2]
    if kind in ("EUC_2D", "EUC_3D"):
        return nint(np.sqrt((d * d).sum(axis=2)))
    if kind == "CEIL_2D":
        return np.ceil(np.sqrt((d * d).sum(axis=2)))
    if kind in ("MAN_2D", "MAN_3D"):
        return nint(np.abs(d).sum(axis=2))
    if kind in ("MAX_2D", "MAX_3D"):
        return nint(np.abs(d).max(axis=2))
    if kind == "ATT":
        r = np.sqrt((d * d).sum(axis=2) / 10.0)
        t = nint(r)
        return np.where(t < r, t + 1, t)
    if kind == "GEO":
        whole = np.trunc(coords)
        rad = math.pi * (whole + 5.0 * (coords - whole) / 3.0) / 180.0
        lat, lng = rad[:, 0], rad[:, 1]
        q1 = np.cos(lng[:, None] - lng[None, :])
        q2 = np.cos(lat[:, None] - lat[None, :])
        q3 = np.cos(lat[:, None] + lat[None, :])
        arg = np.clip(0.5 * ((1.0 + q1) * q2 - (1.0 - q1) * q3), -1.0, 1.0)
        return np.floor(EARTH_RADIUS * np.arccos(arg) + 1.0)
    if kind in XRAY_SPEEDS:
        sx, sy, sz = XRAY_SPEEDS[kind]
        dx = np.abs(d[:, :, 0])
        dx = np.minimum(dx, np.abs(dx - 360.0))
        return nint(100.0 * np.maximum(np.maximum(dx / sx, np.abs(d[:, :, 1]) / sy), np.abs(d[:, :, 2]) / sz))
    return np.full(d.shape[:2], np.nan)
