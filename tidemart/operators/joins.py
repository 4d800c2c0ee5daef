"""Joins used by the models and checks.

* ``not_in``: SQL ``NOT IN`` with three-valued logic, as a sort-merge
  ``left_anti`` join plus a one-row guard (Spark's own ``NOT IN`` rewrite
  forces a broadcast of the subquery, whatever its size).
* ``with_new_keys``: the same rows, found by comparing distinct keys first, so
  that neither the rows nor stored keys in matching buckets are shuffled.
* ``lookup``: left equi-join from a fact to a dimension that broadcasts the
  dimension only when its measured size is under a bound, and otherwise
  lets AQE plan a shuffle join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that a lookup may broadcast.
BROADCAST_ROW_LIMIT = 1_000_000

_N = "__not_in_rows"
_NULLS = "__not_in_nulls"


def not_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN`` ``other``'s key column.

    Three-valued logic: an empty ``other`` keeps every row (NULL keys
    included); otherwise a NULL key in ``df`` is dropped, and one NULL key in
    ``other`` drops every row.
    """
    other_key = other_key or key
    right = other.select(F.col(other_key).alias(key))
    # One aggregate row of the right side; broadcasting it is bounded by
    # construction (exactly one row).
    guard = right.agg(
        F.count(F.lit(1)).alias(_N),
        F.count_if(F.col(key).isNull()).alias(_NULLS),
    )
    absent = df.join(right.where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    kept = absent.crossJoin(F.broadcast(guard)).where(
        (F.col(_N) == 0) | ((F.col(_NULLS) == 0) & F.col(key).isNotNull())
    )
    return kept.select(*[F.col(c) for c in df.columns])


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.count() <= limit


def with_new_keys(
    df: DataFrame, stored: DataFrame, key: str, *, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN`` the ``stored`` keys, as by ``not_in``.

    Only the distinct keys of ``df`` are shuffled to meet the stored ones, which
    stay in place if their table is bucketed by the key. The new keys, few on
    most days, then pick the rows by a broadcast; above ``broadcast_limit`` they
    take a shuffle join.
    """
    new = not_in(df.select(key).distinct(), stored, key).select(F.col(key).alias("__new_key"))
    if row_count_at_most(new, broadcast_limit):
        new = F.broadcast(new)
    return df.join(new, F.col(key).eqNullSafe(F.col("__new_key")), "left_semi")


def lookup(
    df: DataFrame,
    dim: DataFrame,
    condition: Column | str | Sequence[str],
    *,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join ``df`` to ``dim``; broadcast ``dim`` only if its row count is checked small."""
    if row_count_at_most(dim, broadcast_limit):
        dim = F.broadcast(dim)
    return df.join(dim, condition, "left")


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding more than ``share`` of the rows of ``df`` (at most 1/share of them).

    One aggregate with map-side combining; NULL is never a hot key.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > threshold)
    )
    return [r[0] for r in counts.select(key).collect()]


def skew_safe_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    *,
    hot_share: float = 0.01,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``key == dim_key`` with hot keys split off.

    Rows of keys that hold more than ``hot_share`` of ``df`` are joined to
    their dimension rows by broadcast (after checking those rows are few),
    so no task receives a hot key's rows; all other rows take an ordinary
    shuffle join. The union is the same bag of rows as one left join.
    """
    hot = hot_keys(df, key, hot_share)
    if not hot:
        return df.join(dim, F.col(key) == F.col(dim_key), "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    dim_hot = dim.where(F.col(dim_key).isin(hot))
    dim_cold = dim.where(~F.coalesce(F.col(dim_key).isin(hot), F.lit(False)))
    cold = df.where(~is_hot).join(dim_cold, F.col(key) == F.col(dim_key), "left")
    if row_count_at_most(dim_hot, broadcast_limit):
        dim_hot = F.broadcast(dim_hot)
    warm = df.where(is_hot).join(dim_hot, F.col(key) == F.col(dim_key), "left")
    return cold.unionByName(warm)
