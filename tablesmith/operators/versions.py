"""Latest-version selection and NaN cleaning for tables that receive corrections.

Raw feeds deliver exact repeats and re-sent corrections of the same key; the current table keeps,
per key, the row with the greatest version stamp. The choice is made with ``max_by`` inside a
grouped aggregate, which Spark combines map-side, so a key that owns a large share of the rows is
reduced within each input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_nans(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be identical (exact repeats), so no tie can change the
    result, and re-running the merge over the same or overlapping loads gives the same table.
    Column order is kept. Each column is its own ``max_by``, so a query that uses a few columns
    lets Catalyst drop the other aggregates and prune those columns from the scan.
    """
    others = [c for c in df.columns if c not in (key, version)]
    picked = df.groupBy(key).agg(
        F.max(F.col(version)).alias(version), *[F.max_by(F.col(c), F.col(version)).alias(c) for c in others]
    )
    return picked.select(*df.columns)


def merge_versions(current: DataFrame | None, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Merge a new load into a current table: newest version per key wins, repeats collapse."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_versions(both, key, version)
