"""Encoding by chunks against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemart.llm import encoding
from tidemart.llm.encoding import ChunkEncoder, cuts, decoded, round_trip, token_ids

#: Letters, marks, spaces and signs on which tokenizers split, join or rewrite texts.
SIGNS = [*"abcXYZ019.,'!?-_ \n\t\r", "  ", " '", "'s", "İ", "́", "̇", "ﬁ", "漢", "字", "😀", "‍", "\xa0", "\x85", "\x1c", "Σ", "<|endoftext|>"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_a_passage_is_cut_alike_wherever_it_stands():
    made = random.Random(1)
    passage = "".join(made.choice("abcdefgh éß漢") for _ in range(20_000)).encode()
    alone, later = cuts(passage), cuts(b"something else before " + passage)
    shared = {e + 22 for e in alone} & set(later)
    assert len(shared) >= len(alone) - 1 > 10
    assert all((passage + b" ")[e] & 0xC0 != 0x80 for e in alone) and alone[-1] == len(passage)
    assert cuts(b"") == []


def test_long_texts_are_cut_in_parts_without_a_trace(monkeypatch):
    data = np.random.default_rng(2).integers(32, 127, 50_000, dtype=np.uint8).tobytes()
    whole = cuts(data)
    monkeypatch.setattr(encoding, "CUT_AT_ONCE", 1000)
    assert cuts(data) == whole


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("bits", [2, 5, 9])
def test_ids_are_those_of_the_whole_text(monkeypatch, name, bits):
    # Short chunks put many joins into each text.
    monkeypatch.setattr(encoding, "CUT_BITS", bits)
    plain, encoder, made = Tokenizer.from_file(tokenizer_file(name)), ChunkEncoder(tokenizer_file(name)), random.Random(bits)
    for _ in range(600):
        text = "".join(made.choice(SIGNS) for _ in range(made.randrange(200)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)
        assert encoder.decode(encoder.encode(text)) == plain.decode(ids, skip_special_tokens=False)


def test_a_shared_passage_is_encoded_once(monkeypatch):
    encoder, calls = ChunkEncoder(tokenizer_file("word_bpe_49k.json")), []
    plain = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda text: calls.append(len(text)) or plain(text))
    made = random.Random(3)
    passage = " ".join(made.choice(["river", "stone", "cloud", "lamp", "quiet"]) for _ in range(5000))
    encoder.encode(passage)
    first = sum(calls)
    encoder.encode("another beginning, " + passage + " and another end")
    assert sum(calls) - first < 0.1 * first


def test_odd_texts_survive_the_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [None, "", " ", "a", "one  two\n\nthree\t", "漢字" * 40_000, "word " * 100_000, "x" * 3000, "a", "İKİ, üç"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = rows.select("doc_id", "text", "ids", token_ids(F.col("text"), path).alias("tokens")).select(
        "*", decoded(F.col("tokens"), path).alias("back"), round_trip(F.col("text"), path).alias("both")
    )
    result = sorted(found.collect())
    assert [r.back for r in result] == [t or "" for t in texts] and {r.ids for r in result} == {"kept"}
    assert all((r.both.ids, r.both.text) == (r.tokens, r.back) for r in result)
    assert len(result[0].tokens) == len(result[1].tokens) == 0 and result[3].tokens == result[8].tokens
    assert found.limit(0).count() == 0 and rows.limit(0).select(token_ids(F.col("text"), path)).collect() == []
