"""Scores from 1 to n by exact rank, without sorting all rows in one task.

A value's score depends only on how many rows lie strictly below it, so equal
values get equal scores. Rows are first counted per value, then per bin of
values that share their sign, length and first three digits. There are at most
about 30,000 such bins however many rows there are, so the one running total
over all of them is small; the totals inside the bins run in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bin(value: Column) -> Column:
    """The value with all but its first three digits set to zero; never falls as values rise."""
    digits = F.length(F.abs(value).cast("string"))
    unit = F.pow(F.lit(10), F.greatest(digits - 3, F.lit(0))).cast("long")
    return value - value % unit


def score_floors(df: DataFrame, measures: Mapping[str, Column], levels: int = 5) -> dict[str, dict[int, int]]:
    """Per measure, the lowest value that earns each score.

    ``measures`` are whole numbers and never NULL. A value with L of N rows
    strictly below it has the score 1 + floor(levels * L / N). Scores that no
    value earns are absent. At most ``levels`` values per measure reach the driver.
    """
    each = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("long").alias("value")) for m, c in measures.items()])
    )
    counts = df.select(each.alias("m")).select("m.*").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    binned = counts.withColumn("bin", _bin(F.col("value")))
    before = (Window.unboundedPreceding, -1)
    lower_bins = Window.partitionBy("measure").orderBy("bin")
    bins = (
        binned.groupBy("measure", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "measure",
            "bin",
            F.coalesce(F.sum("n").over(lower_bins.rowsBetween(*before)), F.lit(0)).alias("below_bin"),
            F.sum("n").over(Window.partitionBy("measure")).alias("total"),
        )
    )
    lower_values = Window.partitionBy("measure", "bin").orderBy("value").rowsBetween(*before)
    below = F.col("below_bin") + F.coalesce(F.sum("n").over(lower_values), F.lit(0))
    floors = (
        binned.join(bins, ["measure", "bin"])
        .withColumn("below", below)
        .groupBy("measure", F.expr(f"1 + {int(levels)} * below div total").alias("score"))
        .agg(F.min("value").alias("value"))
    )
    out: dict[str, dict[int, int]] = {m: {} for m in measures}
    for r in floors.collect():
        out[r["measure"]][r["score"]] = r["value"]
    return out


def score(value: Column, floors: Mapping[int, int]) -> Column:
    """The score of a value by the lowest values found by ``score_floors``."""
    earned = [F.when(value >= F.lit(low), F.lit(s)) for s, low in floors.items()]
    return F.greatest(F.lit(1), F.lit(1), *earned).cast("int")
