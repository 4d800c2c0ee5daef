"""Phrases whose words occur together more often than chance would have it.

Phrases are found length by length. A phrase of some words is a pair: a frequent
phrase with one word less, and a frequent word. Frequent items are ranked, and
the ranks of a pair address a cell of a table of counts that is split into
tiles. Each task counts the pairs of a crowded tile by direct addressing, and
all others by sorting them. Frequent pairs are ranked in turn, as the first
parts of the next longer phrases.

Tasks need to know two things of the shorter phrases, both of fixed size however
large the corpus is: the highest ranks, for the table, and a bitmap of all
frequent phrases, to pass over pairs that cannot be frequent. The bitmap lets
some others through when it fills up; they cost time, but the counts after the
shuffle decide.

Words and phrases go by 64-bit hashes until they are known to be frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed
from tidemart.llm.words import hash_text, mixed

#: Ranks that have a place in the table of counts, and the side of its tiles.
RANKED, TILE = 1 << 18, 1024
#: Share of its cells that a tile must receive in pairs to be counted by direct addressing.
CROWDED = 0.1
#: Bits of the map of frequent phrases, as a power of two, and of the part built in one task.
MAP_BITS, PART_BITS = 26, 20
#: Words counted at once, and bytes of text hashed at once; a longer text is taken whole.
WORDS_AT_ONCE, BYTES_AT_ONCE = 1 << 20, 1 << 20

_U = np.uint64
#: Characters that end a piece of text, and those that end a word.
_TO_BREAKS = bytes.maketrans(b".,;:!?", b"\n" * 6)
_TO_ENDS = bytes.maketrans(b" \t\x0b\x0c\r", b"\n" * 5)


@dataclass(frozen=True)
class Words:
    """Words of some texts in one language, in order."""

    text: bytes
    starts: np.ndarray
    keys: np.ndarray
    #: Whether a word opens a new piece, so that no phrase reaches across.
    opens: np.ndarray


def read_words(texts: Sequence[str | None], lang: str) -> Iterator[Words]:
    """The words of texts, a few texts or one long one at a time."""
    seed = _U(int.from_bytes(hashlib.md5(lang.encode()).digest()[:8], "little"))
    group, size = [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        group.append(data)
        size += len(data) + 1
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            joined = b"\n".join(group).translate(_TO_BREAKS)
            hashes, starts = hash_text(joined)
            buffer = np.frombuffer(joined, np.uint8)
            breaks = np.flatnonzero((buffer >= 0x0A) & (buffer <= 0x0D))
            opens = np.diff(np.searchsorted(breaks, starts), prepend=-1) != 0
            yield Words(joined, starts, mixed(hashes ^ seed), opens)
            group, size = [], 0


def count_words(words: Words) -> tuple[list[str], np.ndarray]:
    """The distinct words and how often each occurs."""
    _, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
    ends = words.text.translate(_TO_ENDS) + b"\n"
    places = words.starts[first].tolist()
    # Lower-casing bytes changes A-Z alone.
    return [words.text[s : ends.index(b"\n", s)].lower().decode("utf-8", "surrogatepass") for s in places], counts


def phrase_key(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of phrases and the word after them; scattered twice, as sums of keys can coincide."""
    return mixed(mixed(first + _U(0x9E3779B97F4A7C15)) + word)


class Ranks:
    """The ranks of the most frequent items, by key."""

    def __init__(self, keys: np.ndarray):
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, -1 for those without one."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], -1)


def _ids(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Short names of items, which take little room in a shuffle: the rank, or a negative number from the key."""
    return np.where(ranks >= 0, ranks, (keys | _U(1 << 63)).view(np.int64))


def count_pairs(first: np.ndarray, second: np.ndarray, firsts: Ranks, seconds: Ranks) -> tuple[np.ndarray, ...]:
    """Distinct pairs and how often each occurs: the ids of ``first`` and ``second``, and the counts."""
    x, y = firsts.of(first), seconds.of(second)
    side = RANKED // TILE
    tile = np.where((x >= 0) & (y >= 0), x // TILE * side + y // TILE, side * side)
    found, rest = [], np.ones(len(first), dtype=bool)
    for t in np.flatnonzero(np.bincount(tile, minlength=side * side + 1)[:-1] >= CROWDED * TILE * TILE):
        inside = tile == t
        cells = np.bincount(x[inside] % TILE * TILE + y[inside] % TILE)
        used = np.flatnonzero(cells)
        found.append((used // TILE + t // side * TILE, used % TILE + t % side * TILE, cells[used]))
        rest &= ~inside
    a, b = _ids(x[rest], first[rest]), _ids(y[rest], second[rest])
    _, at, counts = np.unique(phrase_key(first[rest], second[rest]), return_index=True, return_counts=True)
    found.append((a[at], b[at], counts))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """A bitmap of the keys of frequent phrases, built in parts of fixed size."""
    parts = 1 << (MAP_BITS - PART_BITS)

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        place = keys["key"].to_numpy().view(_U) >> _U(64 - MAP_BITS)
        bits = np.zeros(1 << PART_BITS, dtype=bool)
        bits[place & _U((1 << PART_BITS) - 1)] = True
        return pd.DataFrame({"part": [int(place[0]) >> PART_BITS], "bits": [np.packbits(bits).tobytes()]})

    part = F.shiftrightunsigned("key", 64 - MAP_BITS + PART_BITS)
    built = frequent.select("key").groupBy(part).applyInPandas(build, "part int, bits binary").collect()
    whole = np.zeros((parts, 1 << (PART_BITS - 3)), dtype=np.uint8)
    for row in built:
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return whole.reshape(-1)


def _top_ranks(frequent: DataFrame) -> Ranks:
    top = frequent.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toArrow()
    return Ranks(top["key"].to_numpy().view(_U))


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> _U(64 - MAP_BITS)
    return (bits[place >> _U(3)] >> (_U(7) - (place & _U(7))).astype(np.uint8)) & 1 == 1


def _by_language(batch: pd.DataFrame) -> Iterator[tuple[str, Words]]:
    for lang, rows in batch.groupby("lang"):
        for words in read_words(rows["text"].tolist(), lang):
            yield lang, words


def _with_keys(frequent: DataFrame, length: int) -> DataFrame:
    """Add the ``key`` of phrases of ``length`` words."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                found = np.concatenate([words.keys for words in read_words(rows["phrase"].tolist(), lang)])
                key, *more = found.reshape(-1, length).T
                for word in more:
                    key = phrase_key(key, word)
                yield rows.assign(key=key.view(np.int64))

    return frequent.mapInPandas(add, "lang string, phrase string, n long, key long")


def _with_ids(frequent: DataFrame, ranks: Broadcast, which: int) -> DataFrame:
    """Add the ``id`` under which tasks report an item that has a key."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(_U)
            yield batch[["lang", "phrase"]].assign(id=_ids(ranks.value[which].of(keys), keys))

    return frequent.select("lang", "phrase", "key").mapInPandas(add, "lang string, phrase string, id long")


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words in _by_language(batch):
                if len(words.keys):
                    phrase, counts = count_words(words)
                    yield pd.DataFrame({"lang": lang, "phrase": phrase, "n": counts})

    found = docs.mapInPandas(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _longer(docs: DataFrame, words: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words that occur at least ``least`` times, given those with a word less."""
    context = docs.sparkSession.sparkContext
    known = context.broadcast((_frequent_bits(shorter), _top_ranks(shorter), _top_ranks(words)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, firsts, seconds = known.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pd.DataFrame:
            a, b, n = count_pairs(*[np.concatenate(x) for x in zip(*waiting)], firsts, seconds)
            waiting.clear()
            return pd.DataFrame({"a": a, "b": b, "n": n})

        for batch in batches:
            for _, words in _by_language(batch):
                keys, within = words.keys, ~words.opens
                first, whole = keys, np.ones(len(keys), dtype=bool)
                for i in range(1, length - 1):
                    first = phrase_key(first[:-1], keys[i:])
                    whole = whole[:-1] & within[i:]
                frequent = whole & _is_set(bits, first)
                # Both the words without the last and those without the first must be frequent.
                pairs = frequent[:-1] & frequent[1:] & within[length - 1 :]
                waiting.append((first[:-1][pairs], keys[length - 1 :][pairs]))
                if sum(len(a) for a, _ in waiting) >= WORDS_AT_ONCE:
                    yield counted()
        if waiting:
            yield counted()

    pairs = docs.mapInPandas(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    last = _with_ids(words, known, 2).select(F.col("id").alias("b"), F.col("phrase").alias("last"))
    found = (
        pairs.where(F.col("n") >= least)
        .join(_with_ids(shorter, known, 1).withColumnRenamed("id", "a"), "a")
        .join(last, "b")
        .select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n")
    )
    return _with_keys(found, length)


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times, and the words per language.

    ``docs`` has ``text`` and ``lang``; NULL texts are empty and a NULL language
    is ``und``. Words are parted by spaces and tabs, have A-Z in lower case, and
    form a phrase only if no line end or any of ``.,;:!?`` stands between them.
    Returns ``lang``, ``phrase``, ``length`` and ``n``; and ``lang`` and
    ``total``, the number of all its words. Repeated rows count each time, and no
    documents give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    all_words = checkpointed(_word_counts(texts))
    words = checkpointed(_with_keys(all_words.where(F.col("n") >= least), 1))
    lengths = [words]
    for length in range(2, longest + 1):
        lengths.append(checkpointed(_longer(texts, words, lengths[-1], length, least)))
    found = [part.select("lang", "phrase", F.lit(i + 1).alias("length"), "n") for i, part in enumerate(lengths)]
    phrases = found[0]
    for part in found[1:]:
        phrases = phrases.unionByName(part)
    return phrases, all_words.groupBy("lang").agg(F.sum("n").alias("total"))


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase of ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    1000 times ``a * n / (l * r)``, rounded down, where ``n`` is the number of
    words of the language: how much more often the parts meet than by chance.
    The lowest-scoring cut counts, the earliest of several. A phrase that lies
    inside a longer one is left out if the longer one has at least ``absorbed``
    per cent of its occurrences.

    Reads ``docs`` as :func:`frequent_phrases` does. Returns ``lang``, ``rank``
    from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Ties go to the
    more frequent phrase, then to the first by its bytes.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    several = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))

    places = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("length") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: _part(F.col("words"), at, size)),
    ))
    inside = several.where("length > 2").select("lang", F.explode(places).alias("phrase"), F.col("n").alias("_longer"))
    absorbing = inside.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = several.join(absorbing, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < absorbed * F.col("n"))
    )

    cut = kept.select("lang", "phrase", "words", "length", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    halves = cut.select(
        "lang", "phrase", "a", "k",
        _part(F.col("words"), F.lit(1), F.col("k")).alias("_first"),
        _part(F.col("words"), F.col("k") + 1, F.col("length")).alias("_rest"),
    )
    firsts = phrases.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r"))

    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    # Products can pass 64 bits; the quotient does not.
    score = F.call_function("div", exact("a") * exact("total") * F.lit(1000).cast("decimal(4,0)"), exact("l") * exact("r"))
    scored = (
        halves.join(firsts, ["lang", "_first"]).join(rests, ["lang", "_rest"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
