"""Helpers shared by the corpus steps: checkpoints and distributed running totals."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.sources.warehouse import checkpoint_root

#: Largest table, in rows, that is sent to every executor.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from a copy in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if ``rows``, a bound on its size, allows it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def with_running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    totals: Mapping[str, Column],
    rows: int,
    keys: int,
    largest: int | None = None,
) -> DataFrame:
    """Add, per value of ``key``, the sum of a quantity over all rows that come before.

    ``totals`` maps new column names to the quantities summed. The order of
    rows within a key is fixed but scattered: first by a hash of ``order``,
    then by ``order`` itself. That lets a key with most of the rows be split
    over about ``sqrt(rows)`` parts: each part is summed on its own, and a
    second, small sum over the parts gives what comes before each part.
    ``rows`` and ``keys`` are the numbers of rows and of distinct keys, and
    ``largest`` the rows of the largest key, if known. NULL is a key like any
    other.
    """
    parts = max(1, math.isqrt(rows if largest is None else largest))
    split = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = split.withColumns(
        {name: F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long") for name, size in totals.items()}
    )
    sums = split.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of")).agg(
        *[F.sum(size).cast("long").alias(f"_{name}") for name, size in totals.items()]
    )
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_key", "_of", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals]
    )
    joined = inside.join(
        small(starts, min(rows, parts * keys)), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of"))
    )
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(
        "_part", "_key", "_of", *[f"_{name}" for name in totals]
    )
