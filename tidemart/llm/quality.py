"""Quality scores: kernel ridge regression on document statistics, calibrated.

A text is described by a few statistics (letter case, symbols, word lengths,
repetition). Random Fourier features turn them into a space in which a linear
model acts like a Gaussian kernel machine. Each partition of the labelled
sample adds up its part of the normal equations; their sum is solved for the
ridge weights. Isotonic regression on rows kept out of that fit then turns the
raw output into a probability that never falls as the output rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed
from tidemart.llm.labelled import labelled_sample
from tidemart.llm.words import word_hashes

#: Labelled rows to learn from, at most (about).
SAMPLE_ROWS = 20_000
#: Random Fourier features, and partitions that sum normal equations.
FEATURES, SUMS = 384, 8

_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, 9), "line": (10, 13),
    "stop": b".,", "mark": b"!?;:'\"-()", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "accent": range(128, 256),
}


def text_statistics(texts: pd.Series) -> np.ndarray:
    """One row of statistics per text, over the whole text; zeros for NULL and empty ones."""
    classes = np.zeros((256, len(_CLASSES)))
    for i, members in enumerate(_CLASSES.values()):
        classes[list(members), i] = 1
    rows = np.zeros((len(texts), len(_CLASSES) + 7))
    for row, text, words in zip(rows, texts, word_hashes(texts)):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if not len(words):
            continue
        counts = np.bincount(data, minlength=256) / len(data)
        n, distinct = len(words), np.unique(words, return_counts=True)[1]
        used = counts[counts > 0]
        row[: len(_CLASSES)] = np.sqrt(counts @ classes)
        row[len(_CLASSES) :] = (
            np.log1p(n),
            np.log(len(data) / n),
            (words[1:] == words[:-1]).mean() if n > 1 else 0,
            len(distinct) / n,
            distinct.max() / n,
            -(used * np.log(used)).sum(),
            counts[32] * len(data) / n,
        )
    return rows


@dataclass(frozen=True)
class QualityModel:
    """Everything needed to score texts; a few hundred kilobytes at most."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, scaled, np.ones(len(scaled))])

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        return np.interp(self.output(text_statistics(texts)), self.outputs, self.probabilities)


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps that fit the labels best: mean output and smoothed share of ones of each."""
    order = np.argsort(outputs, kind="stable")
    steps: list[list[float]] = []
    for x, y in zip(outputs[order], labels[order]):
        steps.append([x, y, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    x, ones, n = np.array(steps).T
    return x / n, np.maximum.accumulate((ones + 0.5) / (n + 1))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", ridge: float = 1e-3) -> QualityModel:
    """Learn from the labelled documents, at most about ``SAMPLE_ROWS`` of them.

    With no labelled documents every text scores 0.5.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(text_statistics(batch["text"])), "label": batch["label"]})

    sample = checkpointed(
        labelled_sample(docs, labels, label, SAMPLE_ROWS).mapInPandas(measure, "x array<double>, label int")
    ).withColumn("kept_out", F.pmod(F.xxhash64("x"), F.lit(4)) == 0)
    width = len(_CLASSES) + 7
    moments = sample.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).sort("i")
    table = np.array([tuple(r)[1:] for r in moments.collect()] or [(0.0, 1.0)] * width)
    random = np.random.default_rng(7)
    start = QualityModel(
        table[:, 0],
        np.maximum(table[:, 1], 1e-6),
        random.normal(size=(width, FEATURES)) / np.sqrt(width),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + width + 1),
        np.array([0.0]),
        np.array([0.5]),
    )

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = FEATURES + width + 1
        total = np.zeros((n, n + 1))
        for batch in batches:
            if len(batch):
                z = start.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy() * 2.0 - 1])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = sample.where("NOT kept_out").coalesce(SUMS).mapInPandas(summed, "sums binary").toPandas()["sums"]
    total = sum(np.frombuffer(p).reshape(FEATURES + width + 1, -1) for p in parts)
    if not len(parts) or not total[-1, -2]:
        return start
    penalty = np.eye(len(total)) * ridge * total[-1, -2]
    penalty[-1, -1] = 1e-9
    fitted = replace(start, weights=np.linalg.solve(total[:, :-1] + penalty, total[:, -1]))
    check = sample.where("kept_out").select("x", "label").toPandas()
    if check.empty:
        return start
    outputs, probabilities = isotonic(fitted.output(np.stack(check["x"])), check["label"].to_numpy())
    return replace(fitted, outputs=outputs, probabilities=probabilities)


def quality_score(model: QualityModel, text: Column) -> Column:
    """How likely a text is of good quality, from 0 to 1; NULL texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
