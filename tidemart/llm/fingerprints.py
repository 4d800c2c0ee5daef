"""Document fingerprints from words of middling rarity (I-Match).

The lexicon holds the words whose document frequency lies in a band: rarer
words are mostly noise, commoner ones tell nothing. A text's distinct lexicon
words are sorted and hashed, not once but for many random subsets of the
lexicon, so that a small edit changes some of the hashes and leaves others.

A subset can survive an edit only if the text has few words in it. Subsets are
therefore drawn at shrinking sizes, each half the one before, and a text uses
the two sizes that leave it about half a word and a quarter of a word per
subset. Two texts are compared on the sizes that both use.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed
from tidemart.llm.words import mixed, word_hashes

#: Random subsets of the lexicon at each size.
SUBSETS = 32
#: Texts with fewer words in the lexicon are fingerprinted by all their words.
LEAST_WORDS = 4
_SEEDS = mixed(np.arange(1, SUBSETS + 1, dtype=np.uint64))
_EMPTY = "0"


def _counted(batches: Iterator[pd.DataFrame], keep: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Words with the number of texts they occur in, and the number of texts."""
    words, counts, texts = np.array([], dtype=np.uint64), np.array([], dtype=np.int64), 0
    for batch in batches:
        found = [np.unique(h) for h in word_hashes(batch["text"])]
        texts += len(found)
        new, times = np.unique(np.concatenate(found), return_counts=True)
        if keep is not None:
            known = np.isin(new, keep, assume_unique=True)
            new, times = new[known], times[known]
        words, at = np.unique(np.concatenate([words, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(words)).astype(np.int64)
    return words, counts, texts


def build_lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> np.ndarray:
    """Hashes of the words that occur in a share from ``least`` to ``most`` of all texts.

    Counts cover all documents, in two passes. In the first, a partition keeps
    back the words in less than the share ``least`` of its texts. Even if each
    partition kept back as many texts with a word as it may, the word must
    reach that share of all texts to be a candidate; the second pass counts
    just the candidates. Small partitions keep back nothing, so their rare
    words are ruled out before anything reaches the driver.
    """
    texts = docs.select("text")

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts, n = _counted(batches, None)
        kept_back = max(0, math.ceil(least * n) - 1)
        told = counts > kept_back
        yield pd.DataFrame({"word": words[told].view(np.int64), "beyond": counts[told] - kept_back})
        yield pd.DataFrame({"word": pd.array([None], dtype="Int64"), "beyond": [kept_back]})

    total = docs.count()
    # The row without a word adds up what all partitions may have kept back.
    sums = checkpointed(texts.mapInPandas(frequent, "word long, beyond long").groupBy("word").agg(F.sum("beyond").alias("beyond")))
    kept_back = sum(r["beyond"] for r in sums.where("word IS NULL").collect())
    found = sums.where(F.col("word").isNotNull() & (F.col("beyond") + kept_back >= least * total)).select("word").toPandas()["word"]
    candidates = np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts, _ = _counted(batches, shared.value)
        yield pd.DataFrame({"word": words.view(np.int64), "texts": counts})

    band = (
        texts.mapInPandas(counted, "word long, texts long")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts").between(least * total, most * total))
        .toPandas()["word"]
    )
    return np.sort(band.to_numpy(dtype=np.int64).view(np.uint64))


def fingerprint(words: np.ndarray, lexicon: np.ndarray) -> str:
    """The fingerprint of a text with these word hashes: its size step, then a hash per subset."""
    terms = np.unique(words)
    if not len(terms):
        return ""
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        kept = terms[lexicon[at] == terms]
        terms = kept if len(kept) >= LEAST_WORDS else terms
    step = len(terms).bit_length()
    ranks = mixed(terms[:, None] ^ _SEEDS)
    hashes = []
    for size in (step, step + 1):
        chosen = ranks < np.uint64(1 << (64 - size))
        hashes += [f"{zlib.crc32(terms[c].tobytes()):x}" if c.any() else _EMPTY for c in chosen.T]
    return " ".join([str(step), *hashes])


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str], lexicon: np.ndarray) -> DataFrame:
    """Add a fingerprint column for each text column: ``{new column: text column}``.

    The text columns are left out of the result, all others kept. Equal texts
    get equal fingerprints; a text without words, or NULL, gets an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in docs.schema.fields if f.name not in columns.values() and f.name not in columns]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[[f.name for f in others]].copy()
            for name, text in columns.items():
                out[name] = [fingerprint(words, shared.value) for words in word_hashes(batch[text])]
            yield out

    schema = docs.select(*[f.name for f in others]).schema
    for name in columns:
        schema = schema.add(name, "string")
    return docs.mapInPandas(add, schema)


def likeness(left: Column, right: Column) -> Column:
    """Share of subset hashes on which two fingerprints agree, from 0 to 1.

    Subsets in which neither text has a word do not count. Equal fingerprints
    have likeness 1; those of texts too different in length, or of a text
    without words and one with words, have 0.
    """
    a, b = F.split(left, " "), F.split(right, " ")
    # The fingerprint of a text without words has no size step.
    ahead = F.get(a, F.lit(0)).try_cast("int") - F.get(b, F.lit(0)).try_cast("int")
    first, second = (lambda x: F.slice(x, 2, SUBSETS)), (lambda x: F.slice(x, 2 + SUBSETS, SUBSETS))
    pairs = (
        F.when(ahead == 0, F.arrays_zip(F.slice(a, 2, 2 * SUBSETS).alias("a"), F.slice(b, 2, 2 * SUBSETS).alias("b")))
        .when(ahead == 1, F.arrays_zip(first(a).alias("a"), second(b).alias("b")))
        .when(ahead == -1, F.arrays_zip(second(a).alias("a"), first(b).alias("b")))
    )
    used = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    share = F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)
    return F.when(left == right, 1.0).otherwise(F.when(F.size(used) > 0, share).otherwise(0.0))
