"""Mixing, packing, sharding, archives and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemart.llm.archives import parse_arc, read_arc, read_warc, to_warc, write_warc
from tidemart.llm.mixing import UNITS, earliest_deadline_first, mix_sources, plan_schedule, shares_of_period, turns_before
from tidemart.llm.packing import WordTokenizer, nonnegative_least_squares, pack_documents, plan_patterns
from tidemart.llm.sharding import best_fit_decreasing, even_shards, shard_documents
from tidemart.llm.vectors import top_inner_products

DOCS = "doc_id long, text string, source string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (i * 37 % 900), f"s{min(i % 7, 3)}", "x") for i in range(300)]
    odd = [(300, None, None, None), (301, "", "s1", None), (302, "tail. " * 9000, "s2", None), (303, None, None, None)]
    return spark.createDataFrame(rows + odd + odd[:1], DOCS)


def plain_schedule(turns: dict) -> list:
    """Slot by slot, the released block with the earliest deadline."""
    length, done, order = sum(turns.values()), dict.fromkeys(turns, 0), []
    for slot in range(length):
        released = [s for s, k in done.items() if k < turns[s] and k * length // turns[s] <= slot]
        order.append(min(released, key=lambda s: -(-(done[s] + 1) * length // turns[s])))
        done[order[-1]] += 1
    return order


@pytest.mark.parametrize("seed", range(5))
def test_every_block_lies_between_its_release_and_its_deadline(seed):
    random = np.random.default_rng(seed)
    turns = {f"s{i}": int(n) for i, n in enumerate(random.pareto(0.7, 9) * 20)}
    order, length = earliest_deadline_first(turns), sum(turns.values())
    assert order == plain_schedule(turns)
    done = dict.fromkeys(turns, 0)
    for slot, s in enumerate(order):
        assert done[s] * length // turns[s] <= slot < -(-(done[s] + 1) * length // turns[s])
        done[s] += 1
    assert done == turns


def test_shares_hold_however_long_the_mix():
    weights = {"a": 0.61234567, "b": 0.2, "c": 0.18754433, "d": 0.0001, None: 0.00001}
    units = shares_of_period(weights, UNITS)
    schedule = plan_schedule(units, {"a": 10**9, "b": 5, "c": 1, "d": 1, None: 10})
    assert schedule.length * weights[None] >= 1 and schedule.turns["a"] == 10**9
    for number in (0, 1, schedule.stretches // 2):
        done = turns_before(number * schedule.length, units)
        for s, turn, slot in schedule.stretch(number):
            assert turn == done[s]
            done[s] += 1
            assert abs(done[s] - weights[s] * (slot + 1)) < 2
        assert done == turns_before((number + 1) * schedule.length, units) and sum(done.values()) == slot + 1


def test_a_short_mix_ends_when_all_sources_are_used():
    schedule = plan_schedule({"a": 70, "b": 30}, {"a": 7, "b": 2})
    assert schedule.stretches == 1 and schedule.turns["a"] == 7 and schedule.end <= 11
    assert plan_schedule({}, {}).end == 0


def test_small_sources_get_their_share_of_the_bytes(spark):
    sizes = [(i, "large", 999) for i in range(2000)] + [(5000 + i, "small", 99) for i in range(30)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, bytes long")
    rows = mix_sources(table, {"large": 0.7, "small": 0.3}, block_bytes=20_000, repeat=True).toPandas()
    done = (rows.assign(size=rows.bytes + 1).pivot_table("size", "slot", "source", "sum", 0)).cumsum()
    assert (done.small - 0.3 * 10_000 * (done.index + 1)).abs().max() < 20_000 + 1000
    assert (done.large - 0.7 * 10_000 * (done.index + 1)).abs().max() < 20_000 + 1000


@pytest.mark.parametrize("repeat", [False, True])
def test_mix_holds_every_document(docs, repeat):
    rows = mix_sources(docs, {"s0": 0.1, "s3": 0.5}, block_bytes=2000, repeat=repeat).collect()
    first = [r for r in rows if r["pass"] == 0]
    assert len(first) == docs.count() and {r.doc_id for r in first} == set(range(304))
    assert repeat == (len(rows) > len(first))
    owners = {}
    assert all(owners.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block) for r in rows)


def test_mix_holds_a_source_without_any_size(spark):
    sizes = spark.createDataFrame([(1, "a", 50), (2, "a", 70), (3, None, None)], "doc_id long, source string, bytes long")
    rows = mix_sources(sizes, flatten=0.7, repeat=True).where("pass = 0").collect()
    assert {r.doc_id: r.bytes for r in rows} == {1: 50, 2: 70, 3: 0}
    assert mix_sources(sizes.limit(0)).collect() == []


def test_words_are_tokenized_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["İKİ, üç ŉ. \u0958, \u0344! e\u0301;", "İstanbul ΟΔΟΣ été ﬁne <|endoftext|> it's I'LL 12ab _x ½ ẞ a\x1cb ǅ 漢字, …. a..b", "", "Á éa.\n\n B!"]
    plain, words = Tokenizer.from_file(path), WordTokenizer(path)
    for t in texts:
        assert np.frombuffer(words.encode(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids


def test_least_squares_and_patterns_use_every_piece_once():
    a = np.random.default_rng(1).random((6, 9))
    x = nonnegative_least_squares(a, a @ np.array([0, 2, 0, 0, 1, 0, 0, 3, 0.0]))
    assert np.allclose(a @ x, a @ [0, 2, 0, 0, 1, 0, 0, 3, 0]) and x.min() >= 0
    counts = np.array([0, 50, 0, 31, 7, 90, 2, 11, 6])
    used = np.zeros_like(counts)
    for pattern, times in plan_patterns(counts):
        assert sum(x * n for x, n in pattern.items()) <= 8
        for x, n in pattern.items():
            used[x] += n * times
    assert (used == counts).all()


@pytest.mark.parametrize("length", [2048, 101])
def test_packed_pieces_are_gapless_and_complete(docs, length):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, length).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= length
    tokens = Tokenizer.from_file(path).encode("tail. " * 9000, add_special_tokens=False).ids
    assert rows[rows.doc_id == 302]["length"].sum() == len(tokens) + 1
    assert rows["length"].sum() == rows[rows.start == 0]["doc_tokens"].sum() and (rows.start == 0).sum() == 305


def test_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STRETCH_SLOTS", 1)
    rows = [(i, "word " * (i * 37 % 900 + 2000 * (i % 5 > 0)), "small" if i % 5 == 0 else "large") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.interleave_sources(spark, table, "").checkpoint()
    share = mixed.groupBy("source").agg(F.sum(F.octet_length("text"))).toPandas().set_index("source").iloc[:, 0]
    sizes = table.groupBy("source").agg(F.sum(F.octet_length("text"))).toPandas().set_index("source").iloc[:, 0]
    assert share.small / share.large > 1.3 * sizes.small / sizes.large
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").toPandas()
    slots = mixed.groupBy("doc_id").agg(F.min("slot").alias("slot"), F.count("*").alias("uses")).toPandas()
    assert (packed.start == 0).sum() == slots.uses.sum()
    assert sorted(packed.sequence_id.unique()) == list(range(packed.sequence_id.max() + 1))
    once = packed.merge(slots[slots.uses == 1], on="doc_id")
    assert once.slot.nunique() > 3 and once.sequence_id.corr(once.slot) > 0.9


def test_best_fit_takes_the_tightest_shard():
    assert best_fit_decreasing([7, 5, 3, 2], 10) == [0, 1, 0, 1]
    assert sorted(np.bincount(even_shards([90, 10, 10, 10, 10], 3)).tolist()) == [1, 2, 2]


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = shard_documents(docs, shards=4).toPandas()
    assert len(rows) == docs.count() and (rows["size"].min(), rows.shard.nunique()) == (1, 4)
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert (rows.groupby("shard").slot.apply(sorted).map(lambda s: s == list(range(len(s))))).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.02 * sizes.sum()
    assert shard_documents(docs.limit(0), shards=4).count() == 0
    assert shard_documents(docs, capacity=200_000).groupBy("shard").agg(F.sum("size")).agg(F.max("sum(size)")).first()[0] <= 200_000


def archive(version: int, pages: list[tuple[str, bytes]]) -> bytes:
    more = " Result-code Checksum Location Offset Filename" if version == 2 else ""
    about = f"{version} 0 test\nURL IP-address Archive-date Content-type{more} Archive-length\n".encode()
    parts = [f"filedesc://a{version}.arc 0.0.0.0 19990101000000 text/plain {len(about)}\n".encode() + about]
    for i, (url, body) in enumerate(pages):
        extra = " 200 - - 0 a.arc" if version == 2 else ""
        parts.append(f"\n{url} 192.0.2.1 1999010100000{i} text/html{extra} {len(body)}\n".encode() + body)
    return b"".join(parts)


def test_archives_survive_conversion(spark, tmp_path):
    head, page = b"HTTP/1.1 200 OK\r\nContent-Length: 208\r\n\r\n", b"<p>\r\n\r\n\xff" * 26
    first = archive(1, [("http://a/x y", head + page), ("http://a/2", head + page), ("http://a/3", b"")])
    second = archive(2, [("http://b/1", head + page), ("ftp://b/2", b"\n\nplain\n" * 3)]) + b"\ndamaged line\nrest"
    rows = spark.createDataFrame([("a1", first), ("a2", second), ("a3", None)], "path string, content binary")
    write_warc(to_warc(read_arc(rows)), str(tmp_path / "warc"))
    found = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 6 and found[None].payload_bytes == len(b"damaged line\nrest")
    original = found["http://a/x y"]
    assert (original.record_type, original.payload_digest) == ("response", hashlib.sha256(page).hexdigest())
    for url in ("http://a/2", "http://b/1"):
        assert (found[url].record_type, found[url].refers_to) == ("revisit", original.record_id)
        assert (found[url].payload_bytes, found[url].payload_digest) == (208, original.payload_digest)
    assert found["ftp://b/2"].record_type == "resource" and original.date == "1999-01-01T00:00:00Z"
    assert list(parse_arc(b"")) == []
    # Descriptions that name no fields.
    for about in (b"1 0 test", b"1 0 test\n", b""):
        damaged = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(about) + about
        assert list(parse_arc(damaged)) == [(0, {}, damaged)]


def test_search_matches_a_full_comparison(spark):
    random = np.random.default_rng(2)
    vectors = np.round(random.normal(size=(400, 40)), 1)
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(400, None, "x"), (401, [None] * 40, "x"), (402, [float("nan")] * 40, "x"), (403, [], "x"), (450, [1.0], "x")]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, rank string")
    found = top_inner_products(table, F.col("vec_id") % 50 == 0).toPandas()
    whole = np.floor(vectors * 256).astype(int)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        mine = found[found.query_id == query].sort_values("rank")
        assert mine.vec_id.tolist() == best and mine.score.tolist() == scores[best].tolist()
    assert 450 not in set(found.query_id)
