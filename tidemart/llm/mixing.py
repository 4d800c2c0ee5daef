"""Interleave the sources of a corpus so that every prefix has the target mix.

Each source is cut into blocks of equal size, and every slot of the mix takes one
block (Pfair scheduling). A source with share ``w`` may place its block number
``k`` from slot ``k / w`` on and must do so before slot ``(k + 1) / w``. Of the
blocks that may be placed, the one with the earliest deadline comes next; then all
keep their deadlines, and a source is never a whole block away from its share.

A long mix is scheduled in stretches, all at the same time. How many blocks of each
source lie before a stretch follows from the shares alone: the whole part of what is
due, and one more for those with the largest remainders. Inside a stretch the
windows come from the blocks that the source has there. Both together put a source
less than two blocks off, so blocks are half as large as the deviation allowed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import small, with_running_totals

#: Units in which shares are counted; finer than a block in any corpus.
UNITS = 1 << 40
#: Slots of a stretch, unless a source is too small to have a block in each.
STRETCH = 4096


def shares_of_period(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Whole slots per source, at least one each, that add up to ``period``."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    excess = sum(exact.values()) - period
    above = sum(x - 1 for x in exact.values())
    exact = {s: x - excess * (x - 1) / above if above else x for s, x in exact.items()}
    slots = {s: int(x + 1e-9) for s, x in exact.items()}
    left = period - sum(slots.values())
    for s in sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))[:left]:
        slots[s] += 1
    return slots


def turns_before(slot: int, units: Mapping[str | None, int]) -> dict[str | None, int]:
    """How many blocks of each source lie before ``slot``, where a stretch begins."""
    total = sum(units.values())
    turns = {s: n * slot // total for s, n in units.items()}
    for s in sorted(units, key=lambda s: (-(units[s] * slot % total), str(s)))[: slot - sum(turns.values())]:
        turns[s] += 1
    return turns


def earliest_deadline_first(turns: Mapping[str | None, int]) -> list[str | None]:
    """The source of each slot of a stretch in which the sources have the given numbers of blocks."""
    length, order = sum(turns.values()), []
    # Blocks by release time, then by deadline once they are released.
    waiting, ready = [(0, i, s, 0) for i, s in enumerate(turns) if turns[s]], []
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, i, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * length // turns[s]), i, s, k))
        _, i, s, k = heapq.heappop(ready)
        order.append(s)
        if k + 1 < turns[s]:
            heapq.heappush(waiting, ((k + 1) * length // turns[s], i, s, k + 1))
    return order


@dataclass(frozen=True)
class Schedule:
    """Stretches of ``length`` slots up to slot ``end``, when all sources have had their blocks."""

    units: Mapping[str | None, int]
    length: int
    stretches: int
    end: int
    #: Blocks per source before ``end``.
    turns: Mapping[str | None, int]

    def stretch(self, number: int) -> Iterator[tuple[str | None, int, int]]:
        """Source, number of the block and slot, for the slots of a stretch."""
        begin = number * self.length
        done, after = turns_before(begin, self.units), turns_before(begin + self.length, self.units)
        for slot, s in enumerate(earliest_deadline_first({s: after[s] - n for s, n in done.items()}), begin):
            yield s, done[s], slot
            done[s] += 1


def plan_schedule(units: Mapping[str | None, int], blocks: Mapping[str | None, int]) -> Schedule:
    """The shortest schedule in which each source gets at least its ``blocks``."""
    if not blocks:
        return Schedule(units, 1, 0, 0, {})
    total = sum(units.values())

    def too_short(slots: int) -> bool:
        turns = turns_before(slots, units)
        return any(turns[s] < n for s, n in blocks.items())

    # No source gets its last block before this slot.
    least = max(1, *((n - 1) * total // units[s] for s, n in blocks.items()))
    # Every source has a block in each stretch, so that its blocks only ever add up.
    length = max(STRETCH, -(-total // min(units.values())))
    if least <= length:
        length = least
        while too_short(length):
            length += max(1, length // 64)
    stretches = max(1, least // length)
    while too_short(stretches * length):
        stretches += 1
    schedule, turns = Schedule(units, length, stretches, 0, {}), turns_before((stretches - 1) * length, units)
    missing, end = {s for s, n in blocks.items() if turns[s] < n}, (stretches - 1) * length
    for s, turn, slot in schedule.stretch(stretches - 1):
        if not missing:
            break
        turns[s], end = turn + 1, slot + 1
        if turn + 1 >= blocks[s]:
            missing.discard(s)
    return replace(schedule, end=end, turns=turns)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    flatten: float = 1.0,
    block_bytes: int = 1 << 20,
    repeat: bool = False,
) -> DataFrame:
    """Give every document its slot in a mix of the sources.

    ``weights`` are the target shares by ``source``; a source without one
    takes its share of the bytes, raised to the power ``flatten`` (below 1,
    small sources gain). With ``repeat``, sources that run out start again
    until every source has been used in full, so the shares hold to the end;
    otherwise each document occurs once, and a source that runs out leaves its
    later slots empty. A source without any text is not repeated. After any slot
    each source is less than ``block_bytes``, and the rest of a document, away
    from its share.

    ``docs`` has ``doc_id``, ``source`` and either ``text`` or a column
    ``bytes`` with its size. All its columns are kept, and ``bytes``,
    ``pass`` (0 for the first use), ``block`` (of the source, counted on through
    its passes), ``slot`` and
    ``place`` (byte offset in the block) are added or replaced; sort by
    ``slot, place`` for the order of the mix. A NULL source is a source of its
    own, a NULL text or size is no bytes, repeated rows are placed one after the
    other, and no documents give no rows.
    """
    added = ["bytes", "pass", "block", "slot", "place"]
    size = F.coalesce(F.octet_length("text") if "text" in docs.columns else F.col("bytes"), F.lit(0))
    packed = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("_row"),
        F.col("source").alias("_source"),
        F.col("doc_id").alias("_id"),
        (size.cast("long") + 1).alias("_bytes"),
    )
    # One row per source: corpora name their sources, they do not number them by document.
    measured = packed.groupBy("_source").agg(F.count("*").alias("rows"), F.sum("_bytes").alias("bytes")).collect()
    total = sum(r.bytes for r in measured)
    targets = {r["_source"]: (r.bytes / total) ** flatten for r in measured}
    scale = sum(targets.values())
    targets = {s: (weights or {}).get(s, w / scale) for s, w in targets.items()}
    if any(w <= 0 for w in targets.values()):
        raise ValueError("target weights must be positive")

    half = max(1, block_bytes // 2)
    blocks = {r["_source"]: -(-r.bytes // half) for r in measured}
    schedule = plan_schedule(shares_of_period(targets, UNITS) if targets else {}, blocks)
    plan = []
    for i, r in enumerate(measured):
        again = repeat and r.bytes > r.rows
        plan.append((r["_source"], i, r.bytes, schedule.turns[r["_source"]] * half if again else r.bytes))
    plan_df = docs.sparkSession.createDataFrame(plan, "_name string, _nth int, _once long, _wanted long")
    number = {name: i for name, i, *_ in plan}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stretch in batch["id"]:
                slots = [(number[s], turn, slot) for s, turn, slot in schedule.stretch(stretch) if slot < schedule.end]
                yield pd.DataFrame(slots, columns=["_of", "_turn", "slot"])

    slots = docs.sparkSession.range(schedule.stretches).mapInPandas(place, "_of int, _turn long, slot long")

    rows = sum(r.rows for r in measured)
    placed = with_running_totals(packed, "_source", ["_id", "_bytes"], {"_start": F.col("_bytes")}, rows, len(plan))
    last = F.floor((F.col("_wanted") - 1 - F.col("_start")) / F.col("_once"))

    return (
        placed.join(F.broadcast(plan_df), F.col("_source").eqNullSafe(F.col("_name")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("_at", F.col("pass") * F.col("_once") + F.col("_start"))
        .withColumn("block", F.floor(F.col("_at") / half))
        .join(small(slots, schedule.end), (F.col("_nth") == F.col("_of")) & (F.col("block") == F.col("_turn")))
        .select(
            "_row.*",
            (F.col("_bytes") - 1).alias("bytes"),
            "pass",
            "block",
            "slot",
            (F.col("_at") % half).alias("place"),
        )
    )
