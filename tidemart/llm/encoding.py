"""Byte-pair encoding of whole texts that encodes shared passages once, and decoding.

A hash that rolls over the bytes cuts texts where the last few bytes look a
certain way, so a passage is cut alike wherever it stands. A worker encodes each
such chunk once and looks it up when it meets it again, in the same text or in
another one.

Tokens of a chunk hold wherever the chunk stands, except near its ends: there a
word may go on in the next chunk. At each join, what lies between the last seam
before it and the first seam after it is therefore encoded anew. A seam is a
white space that follows something else. Tokenizers that split texts into words
never put a token across one, so from seam to seam the tokens are those of the
whole text. Where a chunk has no seam, the repair grows over it. What lies between
two seams is encoded once as well, since most words of a new chunk are known.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column,
as training jobs map them: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bits of the rolling hash that are zero where a chunk ends: 512 bytes on average.
CUT_BITS = 9
#: Bytes that the rolling hash sees.
WINDOW = 32
#: Bytes of chunks and number of words that a worker remembers before it starts afresh.
BYTES_KEPT, WORDS_KEPT = 1 << 23, 400_000
#: Bytes cut at once.
CUT_AT_ONCE = 1 << 22

#: A number for each byte value, scattered by a multiplication.
_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
_SEAM = re.compile(r"(?<=\S)[ \n]")
_LAST_SEAM = re.compile(r"(?s).*(?<=\S)(?=[ \n])")
#: What lies between two seams: white space that does not open a seam goes with what is before it.
#: Plain letters are also kept apart from punctuation after them, which tokenizers never join.
_BETWEEN = re.compile(r"[ \n]?[A-Za-z]+(?=[ \n.,;:!?]|\Z)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")


def cuts(data: bytes) -> list[int]:
    """Where the chunks of UTF-8 text end, by the bytes just before; never inside a character."""
    found = []
    for begin in range(0, len(data), CUT_AT_ONCE):
        # The window of the first byte starts in the part before.
        ahead = min(begin, WINDOW)
        part = np.frombuffer(data, np.uint8, min(len(data), begin + CUT_AT_ONCE) - begin + ahead, begin - ahead)
        rolled, width = _GEAR[part], 1
        while width < WINDOW:
            # The hash of twice as many bytes, from the hashes of its halves.
            rolled[width:] += rolled[:-width] << np.uint32(width)
            width *= 2
        ends = np.flatnonzero(rolled[ahead:] >> np.uint32(32 - CUT_BITS) == 0) + begin + 1
        found.extend(ends.tolist())
    for i, end in enumerate(found):
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        found[i] = end
    return sorted({*found, len(data)} - {0})


class ChunkEncoder:
    """Encodes whole texts, each distinct chunk once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Per chunk: the text up to its first seam, the ids from there to its last seam, the text after it.
        self.chunks: dict[bytes, tuple[str, bytes, str] | None] = {}
        self.kept = 0
        self.words: dict[str, bytes] = {}
        #: How the tokenizer writes a blank before a word, and whether it keeps capital letters.
        seen = " B" if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(" B")
        written = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(seen))
        self.blank, self.capitals = written[:-1], written.endswith("B")

    def _encode_word(self, word: str) -> bytes:
        bare = word.removeprefix(" ")
        if bare.isascii() and bare.isalpha():
            # Nothing but case changes in plain letters before they reach the model.
            text = (self.blank if bare != word else "") + (bare if self.capitals else bare.lower())
            return np.array([token.id for token in self.model.tokenize(text)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, text: str) -> bytes:
        """The ids of text that begins and ends at a seam or at an end of the whole text."""
        found = _BETWEEN.findall(text)
        for word in found:
            if word not in self.words:
                self.words[word] = self._encode_word(word)
        return b"".join([self.words[word] for word in found])

    def _chunk(self, data: bytes) -> tuple[str, bytes, str] | None:
        """The parts of a chunk; None if it has no seam."""
        if data not in self.chunks:
            text = data.decode("utf-8", "surrogatepass")
            first = _SEAM.search(text)
            parts = None
            if first:
                start, end = first.start(), _LAST_SEAM.match(text).end()
                parts = text[:start], self._encode_words(text[start:end]), text[end:]
            self.chunks[data] = parts
            self.kept += len(data)
        return self.chunks[data]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, exactly those of the tokenizer."""
        if self.kept > BYTES_KEPT:
            self.chunks, self.kept = {}, 0
        if len(self.words) > WORDS_KEPT:
            self.words = {}
        data, start = text.encode("utf-8", "surrogatepass"), 0
        done, open_text = [], []
        for end in cuts(data):
            piece = data[start:end]
            parts = self._chunk(piece)
            if parts is None:
                open_text.append(piece.decode("utf-8", "surrogatepass"))
            else:
                head, ids, tail = parts
                done += [self._encode_words("".join([*open_text, head])), ids]
                open_text = [tail]
            start = end
        return b"".join([*done, self._encode_words("".join(open_text))])

    @cached_property
    def _tokens(self) -> list[str]:
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, exactly as the tokenizer decodes them."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            # Without a decoder, the text is the tokens with blanks between them.
            return " ".join([self._tokens[i] for i in numbers])
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


_ENCODERS: dict[str, ChunkEncoder] = {}


def _encoder(path: str) -> ChunkEncoder:
    # Kept while the worker lives: later tasks meet the same passages again.
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def token_ids(text: Column, tokenizer: str) -> Column:
    """The token ids of each text, without special tokens added, as a binary column.

    ``tokenizer`` is a ``tokenizers`` file of a byte-pair encoding that splits
    texts into words at white space. NULL and empty texts have no ids; texts
    are never cut short or padded.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizer makes of token ids, special tokens included; NULL counts as no ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer)
        for rows in batches:
            yield pd.Series([encoder.decode(ids or b"") for ids in rows], dtype=object)

    return decode(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """The token ids of each text and what they decode to, as a struct of ``ids`` and ``text``.

    Same as :func:`token_ids` and :func:`decoded`, with a single tokenizer in memory.
    """

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for texts in batches:
            ids = [encoder.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [encoder.decode(i) for i in ids]}, dtype=object)

    return both(text)
