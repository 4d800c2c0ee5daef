"""Toxic spans and document scores by a linear-chain conditional random field.

Labels exist for documents only, so words are labelled first: word stems that
explain the toxic documents are picked one after the other, always the one
that occurs in most toxic documents not yet explained and hardly in others.
A word is labelled toxic if it has such a stem and its document is toxic.

The field tags each word as toxic or not, from its stem and from its
neighbours' tags. Only words with a stem differ from one another; a run of
other words acts as a power of one 2x2 matrix, so forward-backward visits the
stems alone and still gives exact marginals. A document's score is a logistic
function of how many toxic words to expect in it and of their density.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed
from tidemart.llm.labelled import labelled_sample

#: Labelled rows to learn from, at most (about).
SAMPLE_ROWS = 20_000
#: A stem must be so many times as frequent in toxic documents as in others.
CONTRAST = 6
#: Letters of the stems tried; whole words, marked by a dot, are tried too.
STEM_LETTERS = (4, 5, 6, 7, 8)
#: Words on either side of a stem that the field is trained on.
AROUND = 4
#: Windows of a text to train on, besides one for each of its stems.
WINDOWS = 8
_WORD = re.compile(r"[^\W\d_]+")


def lowered(text: str) -> str:
    """Lower case with every character kept in its place."""
    lower = text.lower()
    if len(lower) == len(text):
        return lower
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def stems_of(text: str) -> set[str]:
    words = set(_WORD.findall(lowered(text)))
    return {w[:n] for n in STEM_LETTERS for w in words if len(w) >= n} | {w + "." for w in words}


def pick_stems(documents: Sequence[set[str]], clean: dict[str, float], toxic_share: float) -> list[str]:
    """Stems that explain the toxic ``documents``, each of which may be explained twice.

    ``clean`` has the share of other documents that hold each stem, and
    ``toxic_share`` the least share of toxic documents a stem must explain.
    """
    needs = [2] * len(documents)
    holders: dict[str, list[int]] = {}
    for i, stems in enumerate(documents):
        for s in stems:
            holders.setdefault(s, []).append(i)
    left, picked = Counter({s: len(h) for s, h in holders.items()}), []
    while left:
        # Of stems in the same documents, the one rarest elsewhere, then the longest.
        best = max(left, key=lambda s: (left[s] * (1 - min(1, 20 * clean.get(s, 0))), len(s), s))
        if left[best] < max(2, toxic_share * len(documents)):
            break
        picked.append(best)
        for i in holders[best]:
            if needs[i] > 0:
                needs[i] -= 1
                if not needs[i]:
                    left.subtract(documents[i] & left.keys())
        # The second stem has to be another word's.
        for s in [s for s in left if s.startswith(best.rstrip(".")) or best.startswith(s.rstrip("."))]:
            del left[s]
    return picked


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with their weights, tag transitions and the document function."""

    stems: tuple[str, ...] = ()
    #: Log-odds of the toxic tag for other words, then for each stem.
    weights: np.ndarray = field(default_factory=lambda: np.array([-9.0]))
    #: Log-weights of one tag following another.
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, 0.0]))

    def hits(self, text: str) -> list[tuple[int, int, int]]:
        """Start, end and stem number of each word of lower-case ``text`` that has a stem."""
        found: dict[int, tuple[int, int, int]] = {}
        for number, stem in self.longest_first:
            letters = stem.rstrip(".")
            at = text.find(letters)
            while at >= 0:
                end = at + len(letters)
                if at not in found and not text[at - 1 : at].isalpha():
                    while text[end : end + 1].isalpha():
                        end += 1
                    if stem[-1] != "." or end == at + len(letters):
                        found[at] = (at, end, number)
                at = text.find(letters, end)
        return [found[at] for at in sorted(found)]

    @cached_property
    def longest_first(self) -> list[tuple[int, str]]:
        return sorted(enumerate(self.stems), key=lambda s: (-len(s[1]), s[1]))

    @cached_property
    def doublings(self) -> list[np.ndarray]:
        """The step over 1, 2, 4, ... words without a stem, each scaled to a sum of 1."""
        powers = [np.exp(self.moves) * np.exp([0.0, self.weights[0]])]
        for _ in range(40):
            powers.append(powers[-1] @ powers[-1] / (powers[-1] @ powers[-1]).sum())
        return powers

    def run(self, words: int) -> np.ndarray:
        """The scaled step over ``words`` words without a stem, however many."""
        result = np.eye(2)
        for power in self.doublings:
            if not words:
                break
            if words & 1:
                result = result @ power
                result = result / result.sum()
            words >>= 1
        return result

    def marginals(self, weights: Sequence[float], gaps: Sequence[int]) -> np.ndarray:
        """Chance of the toxic tag for each word with a stem.

        ``gaps`` counts the words before, between and after them. The first
        word follows one of unknown tag.
        """
        runs, move = [self.run(gap) for gap in gaps], np.exp(self.moves)
        own = [np.exp([0.0, w]) for w in weights]
        ahead, state = [], np.ones(2) @ runs[0]
        for w, run in zip(own, runs[1:]):
            state = (state @ move) * w
            state = state / state.sum()
            ahead.append(state)
            state = state @ run
        back, result = runs[-1] @ np.ones(2), np.zeros(len(own))
        for i in range(len(own) - 1, -1, -1):
            both = ahead[i] * back
            result[i] = both[1] / both.sum()
            back = runs[i] @ (move @ (own[i] * back))
            back = back / back.sum()
        return result

    def tag(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray, int]:
        """Offsets of the words with a stem, their marginals, and the number of words."""
        text = lowered(text)
        hits = self.hits(text)
        if not hits:
            return [], np.zeros(0), 0
        edges = [0, *[x for h in hits for x in h[:2]], len(text)]
        gaps = [len(text[a:b].split()) for a, b in zip(edges[::2], edges[1::2])]
        chances = self.marginals([self.weights[1 + h[2]] for h in hits], gaps)
        return [h[:2] for h in hits], chances, sum(gaps) + len(hits)

    def describe(self, chances: np.ndarray, words: int) -> list[float]:
        """What the document function looks at: expected toxic words, their density, and neither."""
        expected = float(chances.sum())
        return [1.0, float(expected > 0.5), np.log1p(expected), min(5.0, 100 * expected / max(words, 20))]

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        spans, chances, words = self.tag(text or "")
        value = float(np.dot(self.document, self.describe(chances, words)))
        return 1 / (1 + np.exp(-np.clip(value, -30, 30))), [s for s, c in zip(spans, chances) if c >= 0.5]


def fit_field(codes: np.ndarray, tags: np.ndarray, stems: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that maximise the likelihood of tagged windows of words.

    ``codes`` has a row per window: 0 for a word without a stem, else 1 plus
    the stem's number.
    """
    n, width = codes.shape
    theta = np.zeros(stems + 5)
    theta[0] = -3
    momentum, scale = np.zeros_like(theta), np.zeros_like(theta)
    seen = np.bincount(codes.ravel(), tags.ravel(), stems + 1)
    pairs = np.bincount((2 * tags[:, :-1] + tags[:, 1:]).ravel(), minlength=4)
    for i in range(1, rounds + 1):
        own = np.ones((n, width, 2))
        own[:, :, 1] = np.exp(theta[: stems + 1])[codes]
        move = np.exp(theta[stems + 1 :]).reshape(2, 2)
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, width):
            ahead[:, t] = (ahead[:, t - 1] @ move) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        both = ahead * back
        chance = both[:, :, 1] / both.sum(axis=2)
        expected = np.zeros(4)
        for t in range(1, width):
            joint = ahead[:, t - 1, :, None] * move * (own[:, t] * back[:, t])[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0).ravel()
        slope = np.concatenate([seen - np.bincount(codes.ravel(), chance.ravel(), stems + 1), pairs - expected])
        slope = slope / n - 1e-4 * theta
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta += 0.1 * (momentum / (1 - 0.9**i)) / (np.sqrt(scale / (1 - 0.99**i)) + 1e-8)
    return theta[: stems + 1], theta[stems + 1 :].reshape(2, 2)


def training_places(places: Sequence[int], codes: Sequence[int]) -> list[int]:
    """Which of the ``places`` in a text to train on: one for each stem there, and ``WINDOWS`` more.

    Places are taken in an order that scatters them over the whole text.
    """
    scattered = sorted(places, key=lambda i: (i + 1) * 0x9E3779B1 % 2**32)
    return sorted({*{codes[i]: i for i in reversed(scattered)}.values()} | set(scattered[:WINDOWS]))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents, at most about ``SAMPLE_ROWS`` of them.

    Repeated texts count once. Without toxic documents to learn from no stem
    is known, and without any labelled documents every text scores 0.5.
    """
    sample = checkpointed(labelled_sample(docs, labels, label, SAMPLE_ROWS).dropDuplicates(["text"]).where("text IS NOT NULL"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel(document=np.array([-5.0 if clean else 0.0, 0.0, 0.0, 0.0]))
    least = 0.005

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [Counter(), Counter()]
            for text, tag in zip(batch["text"], batch["label"]):
                counts[tag].update(stems_of(text))
            # Stems that only occur in clean documents explain nothing, but others' counts need all documents.
            stems = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"stem": stems, "clean": [counts[0][s] for s in stems], "toxic": [counts[1][s] for s in stems]})

    telling = (
        sample.mapInPandas(counted, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(2, least * toxic)) & (F.col("toxic") * max(clean, 1) > F.col("clean") * CONTRAST * toxic))
        .toPandas()
    )
    known = dict(zip(telling["stem"], telling["clean"] / max(clean, 1)))

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stems": [sorted(stems_of(t) & known.keys()) for t in batch["text"]]})

    toxic_stems = sample.where("label = 1").mapInPandas(held, "stems array<string>").toPandas()["stems"]
    stems = tuple(pick_stems([set(s) for s in toxic_stems], known, least))
    if not stems:
        return ToxicityModel(document=np.array([np.log(toxic / max(clean, 1)), 0.0, 0.0, 0.0]))
    draft = ToxicityModel(stems=stems, weights=np.zeros(len(stems) + 1))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, tag in zip(batch["text"], batch["label"]):
                text = lowered(text)
                code = {start: 1 + stem for start, _, stem in draft.hits(text)}
                codes = [code.get(word.start(), 0) for word in _WORD.finditer(text)]
                padded = [0] * AROUND + codes + [0] * AROUND
                at = [i for i, c in enumerate(codes) if c] or [len(codes) // 2]
                rows += [(padded[i : i + 2 * AROUND + 1], tag) for i in training_places(at, codes)]
            yield pd.DataFrame(rows, columns=["codes", "label"])

    seen = sample.mapInPandas(windows, "codes array<int>, label int").toPandas()
    codes = np.stack(seen["codes"])
    tags = (codes > 0) & (seen["label"].to_numpy()[:, None] == 1)
    weights, moves = fit_field(codes, tags.astype(int), len(stems))
    tagger = ToxicityModel(stems, weights, moves)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [tagger.describe(*tagger.tag(t)[1:]) for t in batch["text"]], "label": batch["label"]})

    judged = sample.mapInPandas(described, "x array<double>, label int").toPandas()
    return ToxicityModel(stems, weights, moves, fit_logistic(np.stack(judged["x"]), judged["label"].to_numpy()))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the offsets of toxic words.

    Offsets count characters, ends exclusive. NULL and empty texts have no
    spans and the score of a text without toxic words.
    """

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = [model.score(t) for t in texts]
        spans = [[{"start": a, "end": b} for a, b in s] for _, s in rows]
        return pd.DataFrame({"score": [r[0] for r in rows], "spans": spans})

    return judge(text)
