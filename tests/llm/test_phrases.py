"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemart.llm import phrases
from tidemart.llm.phrases import collocations

COLUMNS = "doc_id long, text string, lang string, rank string, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows: list, longest: int, least: int, absorbed: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        several = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in several.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i : i + size]] = max(within[p[i : i + size]], a)
        scored = []
        for p, a in several.items():
            if 100 * within[p] < absorbed * a:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows() -> list[tuple]:
    made, rows = random.Random(4), []
    words = ["Alpha", "beta", "gamma", "delta", "é", "É", "x-1", "one two three four five", "on and on and on", "stop.", "so,", "tab\tbed", "two  gaps", "line\nend"]
    for i in range(400):
        text = " ".join(made.choices(words, range(len(words), 0, -1), k=made.randrange(60)))
        rows.append((i, text, made.choice(["en", "en", "de", None]), "x", "y"))
    return rows + [(400, None, "en", None, None), (401, "", None, None, None), (402, "again and " * 30_000, "en", "x", "y"), (402, "a b", "fr", "x", "y")]


@pytest.mark.parametrize("least,absorbed,top", [(5, 100, 2000), (20, 60, 7)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, least, absorbed, top):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, COLUMNS).repartition(3), 5, least, absorbed, top).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 5, least, absorbed, top)


def test_crowded_tiles_and_sorted_pairs_count_alike():
    made = random.Random(5)
    keys = phrases.mixed(phrases.np.arange(1, 3000, dtype=phrases.np.uint64))
    first = keys[[min(int(made.expovariate(0.01)), 2998) for _ in range(400_000)]]
    second = keys[[min(int(made.expovariate(0.01)), 2998) for _ in range(400_000)]]
    ranks, none = phrases.Ranks(keys), phrases.Ranks(keys[:0])
    ids = {int(k): (i, int(k | phrases.np.uint64(1 << 63)) - (1 << 64)) for i, k in enumerate(keys)}
    expected = Counter(zip(first.tolist(), second.tolist()))
    for known, which in ((ranks, 0), (none, 1)):
        found = list(zip(*[x.tolist() for x in phrases.count_pairs(first, second, known, known)]))
        assert sorted(found) == sorted((ids[a][which], ids[b][which], n) for (a, b), n in expected.items())


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, "", "")], COLUMNS)).collect() == []
