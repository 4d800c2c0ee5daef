"""The Merkle manifest against a plain one built in memory, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemart.llm.manifest import build_manifest, folded, leaf_digest, proof_digest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_top(nodes: list[str], siblings: list[list[str]]) -> str:
    """The top of a list of nodes; the siblings of each on its way are added to its list."""
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for at in runs:
            for i in range(at, min(at + 8, len(nodes))):
                for leaf in held[i]:
                    siblings[leaf] += [n for j, n in enumerate(nodes[at : at + 8], at) if j != i]
        held = [sum(held[at : at + 8], []) for at in runs]
        nodes = [digest(*nodes[at : at + 8]) for at in runs]
    return nodes[0]


def in_order(value) -> tuple:
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def plain_manifest(rows: list) -> dict:
    """Per leaf digest: the digest of its group, the root, and that of its siblings."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    paths, tops = {}, []
    for lang in sorted(groups, key=in_order):
        leaves = [leaf for _, leaf in sorted((in_order(r["doc_id"]), plain_leaf(r)) for r in groups[lang])]
        found = [[] for _ in leaves]
        tops.append(plain_top(leaves, found))
        paths[lang] = list(zip(leaves, found))
    over = [[] for _ in tops]
    root = plain_top(tops, over)
    return {
        leaf: (tops[i], root, digest(*found, *over[i]))
        for i, lang in enumerate(sorted(groups, key=in_order)) for leaf, found in paths[lang]
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 4700, "de": 513, "fr": 65, "é": 9, None: 2, "": 1, **{f"x{i}": 1 for i in range(70)}}])
def test_manifest_equals_a_plain_one(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7919 % 100_003, lang, None if i % 50 == 3 else f"text é {i}", "x") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, path string").repartition(5)
    leaves = docs.withColumn("leaf", leaf_digest(*[F.col(f) for f in FIELDS]))
    found = build_manifest(leaves, "lang", ["doc_id"]).select(
        "*", folded(F.col("leaf"), F.col("path")).alias("back"), proof_digest(F.col("path")).alias("proof")
    ).collect()
    expected = plain_manifest(docs.collect())
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.proof) == expected[r.leaf] and r.back == r.root and plain_leaf(r) == r.leaf


def test_repeated_rows_null_ids_and_changes(spark):
    rows = [(1, "en", "A"), (1, "en", "A"), (None, "en", None), (2, None, ""), (3, "en", "long " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaf = leaf_digest(*[F.col(f) for f in FIELDS])
    changed = leaf_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    found = build_manifest(docs.select("*", leaf.alias("leaf"), changed.alias("changed")), "lang", ["doc_id"]).collect
    result = found()
    assert len(result) == 5 and len({r.root for r in result}) == 1
    assert {r.text: r.leaf == r.changed for r in result if r.text != rows[4][2]} == {"A": False, None: True, "": True}
    assert build_manifest(docs.select("*", leaf.alias("leaf")).limit(0), "lang", ["doc_id"]).collect() == []
