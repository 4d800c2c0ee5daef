"""Fast 64-bit hashes of the words of many texts at once.

Words are runs of anything but white space (``\\x20`` and ``\\x09`` to
``\\x0D``), with A-Z lower-cased. Whole buffers of UTF-8 text are hashed with
array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at once; bounds the memory taken, not the length of a text.
CHUNK = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Each byte as a non-zero number, A-Z like a-z.
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers one to one, so that similar ones look unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _hash_buffer(data: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of each word in a buffer."""
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * powers[: len(data)], out=sums[1:])
    # A polynomial in the word's bytes, freed of the word's place in the buffer.
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


_TABLES: list[np.ndarray] = []


def hash_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every word of UTF-8 text of any length."""
    if not _TABLES:
        _TABLES.extend((_powers(_BASE, 2 * CHUNK), _powers(pow(_BASE, -1, 1 << 64), 2 * CHUNK)))
    buffer, hashes, starts, at = np.frombuffer(data, dtype=np.uint8), [], [], 0
    while at < len(buffer) or not hashes:
        end = at + CHUNK
        while end < len(buffer) and not _SPACE[buffer[end]]:
            # Chunks end at white space, so that no word is cut.
            after = np.flatnonzero(_SPACE[buffer[end : end + CHUNK]])
            end += int(after[0]) if len(after) else CHUNK
        part = buffer[at:end]
        long = len(part) > 2 * CHUNK
        tables = (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 1 << 64), len(part))) if long else _TABLES
        found, where = _hash_buffer(part, *tables)
        hashes.append(found)
        starts.append(where + at)
        at = end
    return (np.concatenate(hashes), np.concatenate(starts)) if len(hashes) > 1 else (hashes[0], starts[0])


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The hashes of the words of each text in turn; none for NULL and empty texts."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK:
            yield from _hash_group(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _hash_group(group)


def _hash_group(group: list[bytes]) -> Iterator[np.ndarray]:
    hashes, starts = hash_text(b"\n".join(group))
    ends = np.cumsum([len(data) + 1 for data in group])
    yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
