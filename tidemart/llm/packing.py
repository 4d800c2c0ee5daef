"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of all pieces are counted in a histogram of narrow bins. Every way to
fill a sequence exactly with up to three bins is a candidate pattern, and
non-negative least squares finds how often to repeat each pattern so that the
patterns together use up the histogram. The repeat counts are rounded, and
what they leave over is packed greedily, largest bin first.

Only the histogram, a few hundred counts, is solved in one place. Each piece
then finds its sequence from its rank among the pieces of its bin.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemart.llm.common import checkpointed, with_running_totals

#: Width of a histogram bin is the sequence length divided by this.
BINS = 256
#: Words whose ids a worker remembers before it starts afresh, about 200 MB.
WORDS_KEPT = 1_000_000


class ByteLetters(dict):
    """How byte-level tokenizers write a character, by its code point."""

    def __missing__(self, code: int) -> str:
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokenizer(dict):
    """Token ids of words, as little-endian 32-bit bytes, each computed once.

    Holds for byte-level tokenizers that lower-case, drop white space and split
    letters from everything else, such as ``word_bpe_49k.json``: the ids of a
    text are those of its words in turn.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, ByteLetters()

    def __missing__(self, word: str) -> bytes:
        bare, lower = word.rstrip(".,!?;:"), word.lower()
        if bare != word and bare.isalpha() and is_normalized("NFC", bare) and len(bare.lower()) == len(bare):
            # Letters and the punctuation after them are separate tokens, unless
            # rewriting the letters leaves a mark at their end.
            ids = self[bare] + self[word[len(bare):]]
        elif word.isalpha() and is_normalized("NFC", word) and len(lower) == len(word) and "\u03a3" not in word:
            # Plain letters pass everything before the model unchanged. A capital
            # sigma is left out: its lower case depends on its place in the word.
            found = self.model.tokenize(lower.translate(self.letters))
            ids = np.array([token.id for token in found], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, length: int, end_id: int, with_ids: bool = False, stretch: Column | None = None
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut them every ``length`` ids.

    Returns per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (over
    little-endian unsigned 32-bit ids), ``doc_tokens``, ``_stretch`` (0 if not given) and, on request, ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Kept while the worker lives: later tasks meet the same words again.
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        words = _TOKENIZERS[tokenizer]
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["_stretch"]):
                ids = words.encode(text or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), tokens, part)
                    rows.append((*row, np.frombuffer(piece, "<u4").astype("i4")) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "_stretch"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, _stretch long" + ", ids array<int>" * with_ids
    part = (F.lit(0) if stretch is None else stretch).cast("long").alias("_stretch")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part).mapInPandas(cut, schema)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active.append(best)
        while active:
            solved = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[active] = solved
                break
            now = x[active]
            falling = solved <= 0
            step = (now[falling] / np.maximum(now[falling] - solved[falling], 1e-300)).min()
            x[active] = now + step * (solved - now)
            keep = [i for i, v, f in zip(active, x[active], falling) if not (f and v <= tolerance)]
            x[[i for i in active if i not in keep]] = 0
            if len(keep) == len(active):
                break
            active = keep
    return x


def plan_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces per bin) and how many sequences follow each.

    ``counts[i]`` pieces lie in bin ``i``, which needs ``i`` of the
    ``len(counts) - 1`` parts of a sequence. Every piece is used exactly once.
    """
    full = len(counts) - 1
    left = counts.astype(np.int64)
    shapes = [(a, b, full - a - b) for a in range(full + 1) for b in range(a, (full - a) // 2 + 1)]
    shapes = [s for s in ([x for x in shape if x] for shape in shapes) if all(counts[x] for x in s)]
    planned = []
    if shapes:
        a = np.zeros((full + 1, len(shapes)))
        for j, shape in enumerate(shapes):
            np.add.at(a[:, j], shape, 1)
        repeats = nonnegative_least_squares(a, counts.astype(float))
        for j in np.argsort(-repeats, kind="stable"):
            pattern = {x: shapes[j].count(x) for x in shapes[j]}
            times = min([round(repeats[j]), *(left[x] // n for x, n in pattern.items())])
            if times > 0:
                planned.append((pattern, int(times)))
                for x, n in pattern.items():
                    left[x] -= n * times
    while left.any():
        pattern, room = {}, full
        for x in np.flatnonzero(left)[::-1]:
            if n := min(room // x, left[x]):
                pattern[int(x)] = int(n)
                room -= n * x
        times = min(left[x] // n for x, n in pattern.items())
        planned.append((pattern, int(times)))
        for x, n in pattern.items():
            left[x] -= n * times
    return planned


def even_stride(total: int) -> int:
    """A step that visits ``total`` places once each and spreads every run of steps over all of them."""
    stride = max(1, round(total * 0.618034))
    while math.gcd(stride, total) > 1:
        stride += 1
    return stride


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    with_ids: bool = False,
    stretch: Column | None = None,
) -> DataFrame:
    """Place the tokens of all documents in sequences of at most ``length`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    the columns of :func:`tokenize_pieces` plus ``sequence_id`` (from 0) and
    ``offset``, where the piece starts in its sequence; the pieces of a
    sequence follow each other without a gap. A NULL or empty text is one
    piece holding only the end id, repeated rows are packed each on its own,
    and no documents give no rows.

    ``stretch`` numbers consecutive parts of an order to keep, a few dozen at
    most: each is packed on its own, its sequences come before those of the
    next, and inside it long and short pieces are spread evenly.
    """
    width = -(-length // BINS)
    bins = length // width + 1
    nth_bin = F.least(F.ceil(F.col("length") / width), F.lit(bins - 1))
    pieces = checkpointed(tokenize_pieces(docs, tokenizer, length, end_id, with_ids, stretch)).withColumn(
        "_bin", F.col("_stretch") * bins + nth_bin
    )
    histograms: dict[int, np.ndarray] = {}
    for row in pieces.groupBy("_bin").count().collect():
        part, x = divmod(row["_bin"], bins)
        histograms.setdefault(part, np.zeros(bins, dtype=np.int64))[x] = row["count"]
    slots, begin = [], 0
    for part, counts in sorted(histograms.items()):
        patterns, used, first = plan_patterns(counts), np.zeros_like(counts), 0
        total = sum(times for _, times in patterns)
        stride = 1 if stretch is None else even_stride(total)
        for pattern, times in patterns:
            slot = 0
            for x, n in pattern.items():
                ranks = int(used[x]), int(used[x]) + n * times
                slots.append((part * bins + x, *ranks, first, times, slot, begin, total, stride))
                used[x] += n * times
                slot += n
            first += times
        begin += total
    plan = docs.sparkSession.createDataFrame(
        slots,
        "_of long, _from long, _to long, _first long, _times long, _slot int, _begin long, _total long, _stride long",
    )
    rows, largest = sum(int(h.sum()) for h in histograms.values()), max((int(h.max()) for h in histograms.values()), default=0)
    ranked = with_running_totals(
        pieces,
        "_bin",
        ["doc_id", "start", "ids_crc32"],
        {"_rank": F.lit(1)},
        rows,
        bins * len(histograms),
        None if stretch is None else largest,
    )
    nth = F.col("_rank") - F.col("_from")
    earlier = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.join(
            F.broadcast(plan),
            (F.col("_bin") == F.col("_of")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
        )
        .withColumn("sequence_id", F.col("_begin") + (F.col("_first") + nth % F.col("_times")) * F.col("_stride") % F.col("_total"))
        .withColumn("_slot", F.col("_slot") + F.floor(nth / F.col("_times")))
        .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
        .select(*[c for c in pieces.columns if c not in ("_bin", "_stretch")], "sequence_id", "offset")
    )
