"""Top-1 per group: keep one whole row per key, chosen by an ordering.

``row_number() = 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key
holding a large share of the rows is cut down to one row per map task before
it reaches the exchange: a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def keep_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the first row by ``order``.

    Ties on ``order`` are broken on ``tie_break`` columns (default: every
    other column in table order), ascending with NULLs first, so the kept
    row does not depend on how the input was partitioned.
    """
    key_names = {k for k in keys if isinstance(k, str)}
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in key_names]
    window = Window.partitionBy(*keys).orderBy(*order, *[F.asc_nulls_first(c) for c in tie_break])
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
