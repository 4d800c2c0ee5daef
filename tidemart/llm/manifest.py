"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row has a leaf digest over its fields. The rows of a group (a language, for
example) are numbered in order, and every eight consecutive nodes are hashed
into one until a single node is left. The groups' digests are combined the same
way into the root of the dataset.

A row number in base eight names the way from a leaf to the top. Rows are dealt
into blocks of 512 consecutive leaves, and inside a block the digits are grouped
away one by one, the lowest first; each grouping nests the structs of the one
before. Blocks then become the rows of the next round, without their content. On
the way back, every block is unfolded into its rows, which take their siblings
along. So no task holds more than a block, however large a group is, and the only
joins are of one row per block.

Digests are SHA-256 in lower-case hexadecimal, and nodes hash that text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed, small

#: Nodes hashed into one, a power of two, and the digits grouped away inside a block.
BITS, DIGITS = 3, 3
FANOUT = 1 << BITS
_NO_STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _numbered(items: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_rank``, the row's number in its ``_key`` from 0, and ``_count``, the rows of the key.

    Rows are sorted over all tasks, whatever the size of a key, so that a task
    only needs to know how many rows of its keys lie in the tasks before it.
    """
    ordered = checkpointed(items.repartitionByRange("_key", *order).sortWithinPartitions("_key", *order))
    # The number of the task in the upper bits, of the row in the lower ones.
    placed = ordered.withColumn("_at", F.monotonically_increasing_id())
    runs = placed.groupBy("_key", F.shiftright("_at", 33).alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    key = Window.partitionBy("_key")
    before = key.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("_key").alias("_of"),
        F.col("_task"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(key).alias("_count"),
    )
    same = F.col("_key").eqNullSafe(F.col("_of")) & (F.shiftright("_at", 33) == F.col("_task"))
    return (
        placed.join(small(starts, starts.count()), same)
        .withColumn("_rank", F.col("_at") + F.col("_shift"))
        .drop("_at", "_of", "_task", "_shift")
    )


def _several(digit: int) -> Column:
    """Whether a key has more than one node below the given level, so that they are hashed."""
    return F.col("_count") > (1 << BITS * digit)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest the nodes of each block, one digit of their rank after the other."""
    digits = [F.shiftright("_rank", BITS * i).bitwiseAND(FANOUT - 1).alias(f"_digit{i}") for i in range(DIGITS)]
    block = F.shiftright("_rank", BITS * DIGITS).alias("_block")
    # All groupings below are finer than this partitioning, so they move nothing.
    tree = nodes.select("_key", "_count", block, *digits, "digest", "inner").repartition("_key", "_block")
    for i in range(DIGITS):
        above = [f"_digit{j}" for j in range(i + 1, DIGITS)]
        node = F.struct(F.col(f"_digit{i}").alias("digit"), "digest", "inner")
        tree = tree.groupBy("_key", "_count", "_block", *above).agg(F.sort_array(F.collect_list(node)).alias("inner"))
        joined = F.sha2(F.array_join("inner.digest", ""), 256)
        tree = tree.withColumn("digest", F.when(_several(i), joined).otherwise(F.col("inner")[0]["digest"]))
    return tree


def _unfolded(blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One row per node of each block, with the siblings on its way up added to ``path``."""

    def with_siblings(node: Column, place: Column) -> Column:
        digests = F.col("inner.digest")
        step = F.struct(
            F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
            F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("right"),
        )
        return F.struct(node.alias("node"), step.alias("step"))

    for i in reversed(range(DIGITS)):
        path = F.when(_several(i), F.concat(F.array("found.step"), "path")).otherwise(F.col("path"))
        blocks = blocks.select("_count", "path", *carried, F.explode(F.transform("inner", with_siblings)).alias("found")).select(
            "_count", path.alias("path"), *carried, F.col("found.node.digest").alias("digest"), F.col("found.node.inner").alias("inner")
        )
    return blocks


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks, and so on, until each key has a single one."""
    rounds = []
    while True:
        rounds.append(checkpointed(_blocks(nodes)))
        if not rounds[-1].agg(F.max("_block")).first()[0]:
            return rounds
        held = F.ceil(F.col("_count") / FANOUT**DIGITS).alias("_count")
        nodes = rounds[-1].select("_key", held, F.col("_block").alias("_rank"), "digest", F.struct("_key", "_block").alias("inner"))


def _proofs(rounds: list[DataFrame], carried: Sequence[str]) -> DataFrame:
    """The path of every leaf, given blocks of the last round that have a ``path`` and the ``carried`` columns."""
    for lower in reversed(rounds[:-1]):
        above = _unfolded(rounds.pop(), carried).select(
            F.col("inner._key").alias("_of"), F.col("inner._block").alias("_nth"), "path", *carried
        )
        same = F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_nth"))
        rounds[-1] = lower.join(small(above, lower.count()), same)
    return _unfolded(rounds[0], carried)


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """Add the way to the root to rows that have a leaf digest.

    The rows of each value of ``group`` are ordered by ``order``, then by their
    digest; groups are ordered by value. NULL comes first in both, and text is
    compared byte by byte. All columns are kept, and added or replaced are
    ``subroot`` (the digest of the group), ``root`` (that of the dataset) and
    ``path``: from the leaf to the root, the joined digests ``left`` and
    ``right`` of it among the nodes it is hashed with. A lone node is not hashed
    and adds no step. Repeated rows are leaves of their own, and no rows have no
    manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.col(group).alias("_key"), *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        F.col(digest).alias("digest"), F.struct(*kept).alias("inner"),
    )
    rounds = _rounds(_numbered(leaves, [*[f"_order{i}" for i in range(len(order))], "digest"]))
    empty = F.array().cast(_NO_STEPS).alias("path")

    tops = rounds[-1].select(F.lit(0).alias("_key"), F.col("_key").alias("_group"), "digest", F.struct(F.col("_key").alias("group")).alias("inner"))
    over = _rounds(_numbered(tops, ["_group"]))
    over[-1] = over[-1].select("*", empty, F.col("digest").alias("root"))
    groups = _proofs(over, ["root"]).select(F.col("inner.group").alias("_of"), F.col("digest").alias("subroot"), "root", "path")
    rounds[-1] = rounds[-1].join(small(groups, rounds[-1].count()), F.col("_key").eqNullSafe(F.col("_of")))
    return _proofs(rounds, ["subroot", "root"]).select("inner.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path; the dataset's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
