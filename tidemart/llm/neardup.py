"""Near-duplicate documents by SuperMinHash, banding and exact confirmation.

A document is the set of its word shingles. In a SuperMinHash signature each
shingle offers its values for all positions in the order of a random
permutation, with values that rise along it. Positions thus share out the
shingles, which makes estimates steadier than those of independent hashes, and
a document is done as soon as no later value can win a position.

1. Documents with equal sets form a class; only its smallest id goes on.
2. Classes that agree on a band of signature positions share a bucket. Each
   is tied to the smallest of its bucket, never to all, and connected classes
   become a group of candidates.
3. Groups are compared on their full sets. Large ones are split into blocks,
   and every pair of blocks is its own piece of work, so no link is lost and
   no task holds a whole group.
4. Union-find over the confirmed links gives the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed, small
from tidemart.llm.words import mixed, word_hashes

#: Positions of a signature; values hold the step of the permutation in their top byte.
POSITIONS = 256
#: Accepted chance that a pair just similar enough shares no bucket.
MISSED = 1e-5
#: Classes of a candidate group compared in one task are at most about twice as many.
BLOCK = 2_000
#: Characters of text that are signed at once; a longer text is taken alone.
SIGNED_AT_ONCE = 1 << 21
_U = np.uint64
_TOP = _U(56)


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has none.
    """
    sets = []
    for hashes in word_hashes(texts):
        n = max(len(hashes) - words + 1, min(len(hashes), 1))
        shingles = np.zeros(n, dtype=_U)
        for i in range(min(words, len(hashes))):
            shingles = mixed(shingles * _U(3) + hashes[i : i + n] + _U(1))
        sets.append(np.unique(shingles))
    return sets


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each set, a row of ``POSITIONS`` values."""
    result = np.full((len(sets), POSITIONS), ~_U(0))
    flat, items = result.reshape(-1), np.concatenate([*sets, np.array([], dtype=_U)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    start, stride = items & _U(POSITIONS - 1), (items >> _U(8)) | _U(1)
    for step in range(POSITIONS):
        if not len(items):
            break
        place = (start + stride * _U(step)) & _U(POSITIONS - 1)
        value = (_U(step) << _TOP) | (mixed(items + _U(step + 1) * (stride | _U(1 << 40))) >> _U(8))
        np.minimum.at(flat, owner * POSITIONS + place.astype(np.int64), value)
        # Later steps only bring larger values: a document without an open position is done.
        open_rows = (result >> _TOP).max(axis=1) > step
        more = open_rows[owner]
        if not more.all():
            items, owner, start, stride = items[more], owner[more], start[more], stride[more]
    return result


def rows_per_band(similarity: float) -> int:
    """The widest bands that still bring similar pairs together."""
    wide = [r for r in range(1, 17) if (1 - similarity**r) ** (POSITIONS // r) <= MISSED]
    return max(wide, default=1)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band for each signature."""
    count = POSITIONS // rows
    parts = signature[:, : count * rows].reshape(-1, count, rows)
    keys = np.broadcast_to(np.arange(count, dtype=_U), parts.shape[:2])
    for i in range(rows):
        keys = mixed(keys * _U(3) + parts[:, :, i])
    return keys.view(np.int64)


def roots(left: np.ndarray, right: np.ndarray) -> dict[int, int]:
    """Union-find: the smallest member of the component of every node."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in zip(left.tolist(), right.tolist()):
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes of ``a``-``b`` links.

    Each partition first joins its own links by union-find. Then every node
    passes the smallest of its neighbours to the others, towards larger and
    smaller nodes by turns, until all point at their root.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = pd.concat([*batches, pd.DataFrame({"a": [], "b": []}, dtype="int64")])
        found = roots(edges["a"].to_numpy(dtype="int64"), edges["b"].to_numpy(dtype="int64"))
        yield pd.DataFrame({"a": list(found.keys()), "b": list(found.values())}, dtype="int64")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Tie the larger (or smaller) neighbours of each node to the smallest around it."""
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        tied = around.join(least, "a")
        kept = tied.where("b > a") if larger else tied
        ties = kept.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            ties = ties.unionByName(least.select("a", F.col("m").alias("b")))
        return ties.where("a > b").distinct()

    edges = checkpointed(links.select("a", "b").mapInPandas(local, "a long, b long").where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            break
        state = now
        edges = checkpointed(star(star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def linked_pairs(sets: Sequence[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least ``percent`` of their union."""
    signature = signatures(sets)
    sizes = np.array([len(s) for s in sets])
    # Five standard deviations below the least similarity.
    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / POSITIONS)
    near: list[np.ndarray] = []
    for i in range(len(sets) - 1):
        close = (signature[i + 1 :] == signature[i]).mean(axis=1) >= least
        near.append(i + 1 + np.flatnonzero(close))
    pairs = sum(map(len, near))
    if not pairs:
        return np.array([], dtype=int), np.array([], dtype=int)
    a, b = np.repeat(np.arange(len(near)), [len(x) for x in near]), np.concatenate(near)
    if pairs <= 8 * len(sets):
        common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)])
    else:
        # Many pairs among few sets: count common shingles by multiplying membership matrices.
        used = np.unique(np.concatenate([a, b]))
        names, times = np.unique(np.concatenate([sets[i] for i in used]), return_counts=True)
        names, total = names[times > 1], np.zeros((len(used), len(used)), dtype=np.float32)
        for at in range(0, len(names), 2048):
            part = names[at : at + 2048]
            holds = np.stack([np.isin(part, sets[i], assume_unique=True) for i in used]).astype(np.float32)
            total += holds @ holds.T
        common = total[np.searchsorted(used, a), np.searchsorted(used, b)].astype(int)
    linked = 100 * common >= percent * (sizes[a] + sizes[b] - common)
    return a[linked], b[linked]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by near-equal sets of shingles.

    Two documents are linked if their common shingles of ``words`` words are at
    least ``percent`` per cent of all their shingles. ``docs`` has an integer
    ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest connected ``doc_id``) and
    ``kept``, true for that document alone. Texts that are NULL or have no
    words are linked with nothing. Rows repeating a ``doc_id`` share its fate.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows_per_band(percent / 100)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // SIGNED_AT_ONCE
            for _, some in batch.groupby(part.to_numpy()):
                sets = shingle_sets(some["text"], words)
                kinds = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": some["doc_id"], "n_shingles": [len(s) for s in sets], "kind": kinds,
                    "bands": list(bands(signatures(sets), rows)),
                })

    signed = checkpointed(texts.mapInPandas(sign, "doc_id long, n_shingles long, kind binary, bands array<long>"))
    classes = signed.where("kind IS NOT NULL").groupBy("kind").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"), F.count("*").alias("copies")
    )
    in_buckets = classes.select("first", F.explode("bands").alias("bucket"))
    smallest = in_buckets.groupBy("bucket").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = in_buckets.join(smallest, "bucket").where("first > b").select(F.col("first").alias("a"), "b").distinct()
    groups = checkpointed(connected_components(ties))

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    candidates = groups.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    work = (
        texts.join(small(candidates, candidates.count()), F.col("doc_id") == F.col("node"))
        .withColumn("other", other)
        .select("doc_id", "text", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        a, b = linked_pairs(shingle_sets(group["text"], words), percent)
        # A tree over what is linked here tells as much as all the links.
        found = roots(ids[a], ids[b])
        return pd.DataFrame({"a": list(found.keys()), "b": list(found.values())}, dtype="int64")

    links = checkpointed(work.groupBy("root", "low", "high").applyInPandas(link, "a long, b long"))
    components = connected_components(links)
    firsts = classes.where("copies > 1").select("kind", "first")
    found = (
        signed.select("doc_id", "n_shingles", "kind")
        .join(firsts, "kind", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(components, F.col("first") == F.col("node"), "left")
    )
    component = F.coalesce("root", "first")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
