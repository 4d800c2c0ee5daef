"""64-bit FarmHash fingerprint of text, as a vectorised Spark column function.

The category dimension keys each normalized category name by the FarmHash
``Fingerprint64`` of its UTF-8 bytes, read as a signed 64-bit integer. That
value is stable across engines and releases, so ids built here equal those
built by any other system that uses the same public hash. Spark has no
built-in for it, so the hash runs in a pandas UDF over Arrow batches; the
column it is applied to (category names) has a fixed, small domain.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MASK = (1 << 64) - 1

# Multiplier constants of the published FarmHash "na" 64-bit family.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F


def _fetch64(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 8], "little")


def _fetch32(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 4], "little")


def _rot(v: int, shift: int) -> int:
    if shift == 0:
        return v
    return ((v >> shift) | (v << (64 - shift))) & _MASK


def _shift_mix(v: int) -> int:
    return v ^ (v >> 47)


def _mix16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & _MASK
    a ^= a >> 47
    b = ((v ^ a) * mul) & _MASK
    b ^= b >> 47
    return (b * mul) & _MASK


def _len_0_to_16(b: bytes) -> int:
    n = len(b)
    if n >= 8:
        mul = _K2 + n * 2
        a = (_fetch64(b, 0) + _K2) & _MASK
        c = _fetch64(b, n - 8)
        d = (_rot(c, 37) * mul + a) & _MASK
        e = ((_rot(a, 25) + c) * mul) & _MASK
        return _mix16(d, e, mul)
    if n >= 4:
        mul = _K2 + n * 2
        a = _fetch32(b, 0)
        return _mix16((n + (a << 3)) & _MASK, _fetch32(b, n - 4), mul)
    if n > 0:
        y = b[0] + (b[n >> 1] << 8)
        z = n + (b[n - 1] << 2)
        return (_shift_mix(((y * _K2) ^ (z * _K0)) & _MASK) * _K2) & _MASK
    return _K2


def _len_17_to_32(b: bytes) -> int:
    n = len(b)
    mul = _K2 + n * 2
    a = (_fetch64(b, 0) * _K1) & _MASK
    c = _fetch64(b, 8)
    d = (_fetch64(b, n - 8) * mul) & _MASK
    e = (_fetch64(b, n - 16) * _K2) & _MASK
    return _mix16(
        (_rot((a + c) & _MASK, 43) + _rot(d, 30) + e) & _MASK,
        (a + _rot((c + _K2) & _MASK, 18) + d) & _MASK,
        mul,
    )


def _len_33_to_64(b: bytes) -> int:
    n = len(b)
    mul = _K2 + n * 2
    a = (_fetch64(b, 0) * _K2) & _MASK
    c = _fetch64(b, 8)
    d = (_fetch64(b, n - 8) * mul) & _MASK
    e = (_fetch64(b, n - 16) * _K2) & _MASK
    y = (_rot((a + c) & _MASK, 43) + _rot(d, 30) + e) & _MASK
    z = _mix16(y, (a + _rot((c + _K2) & _MASK, 18) + d) & _MASK, mul)
    f = (_fetch64(b, 16) * mul) & _MASK
    g = _fetch64(b, 24)
    h = ((y + _fetch64(b, n - 32)) * mul) & _MASK
    i = ((z + _fetch64(b, n - 24)) * mul) & _MASK
    return _mix16(
        (_rot((f + g) & _MASK, 43) + _rot(h, 30) + i) & _MASK,
        (f + _rot((g + a) & _MASK, 18) + h) & _MASK,
        mul,
    )


def _weak32(b: bytes, i: int, a: int, c: int) -> tuple[int, int]:
    w, x, y, z = (_fetch64(b, i + k) for k in (0, 8, 16, 24))
    a = (a + w) & _MASK
    c = _rot((c + a + z) & _MASK, 21)
    first = a
    a = (a + x + y) & _MASK
    c = (c + _rot(a, 44)) & _MASK
    return (a + z) & _MASK, (c + first) & _MASK


def _long(b: bytes) -> int:
    n = len(b)
    seed = 81
    x = seed
    y = (seed * _K1 + 113) & _MASK
    z = (_shift_mix((y * _K2 + 113) & _MASK) * _K2) & _MASK
    v = (0, 0)
    w = (0, 0)
    x = (x * _K2 + _fetch64(b, 0)) & _MASK
    end = ((n - 1) // 64) * 64
    last = n - 64
    pos = 0
    while True:
        x = (_rot((x + y + v[0] + _fetch64(b, pos + 8)) & _MASK, 37) * _K1) & _MASK
        y = (_rot((y + v[1] + _fetch64(b, pos + 48)) & _MASK, 42) * _K1) & _MASK
        x ^= w[1]
        y = (y + v[0] + _fetch64(b, pos + 40)) & _MASK
        z = (_rot((z + w[0]) & _MASK, 33) * _K1) & _MASK
        v = _weak32(b, pos, (v[1] * _K1) & _MASK, (x + w[0]) & _MASK)
        w = _weak32(b, pos + 32, (z + w[1]) & _MASK, (y + _fetch64(b, pos + 16)) & _MASK)
        x, z = z, x
        pos += 64
        if pos == end:
            break
    mul = _K1 + ((z & 0xFF) << 1)
    pos = last
    w = ((w[0] + ((n - 1) & 63)) & _MASK, w[1])
    v = ((v[0] + w[0]) & _MASK, v[1])
    w = ((w[0] + v[0]) & _MASK, w[1])
    x = (_rot((x + y + v[0] + _fetch64(b, pos + 8)) & _MASK, 37) * mul) & _MASK
    y = (_rot((y + v[1] + _fetch64(b, pos + 48)) & _MASK, 42) * mul) & _MASK
    x ^= (w[1] * 9) & _MASK
    y = (y + v[0] * 9 + _fetch64(b, pos + 40)) & _MASK
    z = (_rot((z + w[0]) & _MASK, 33) * mul) & _MASK
    v = _weak32(b, pos, (v[1] * mul) & _MASK, (x + w[0]) & _MASK)
    w = _weak32(b, pos + 32, (z + w[1]) & _MASK, (y + _fetch64(b, pos + 16)) & _MASK)
    x, z = z, x
    return _mix16(
        (_mix16(v[0], w[0], mul) + _shift_mix(y) * _K0 + z) & _MASK,
        (_mix16(v[1], w[1], mul) + x) & _MASK,
        mul,
    )


def fingerprint64(text: str) -> int:
    """Signed 64-bit FarmHash ``Fingerprint64`` of ``text`` encoded as UTF-8."""
    b = text.encode("utf-8")
    n = len(b)
    if n <= 16:
        h = _len_0_to_16(b)
    elif n <= 32:
        h = _len_17_to_32(b)
    elif n <= 64:
        h = _len_33_to_64(b)
    else:
        h = _long(b)
    return h - (1 << 64) if h >= (1 << 63) else h


@F.pandas_udf(T.LongType())
def _fingerprint_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else fingerprint64(s), na_action="ignore").astype(
        "Int64"
    )


def farm_fingerprint(col: Column | str) -> Column:
    """Column of the signed FarmHash fingerprint of a string column; NULL stays NULL."""
    return _fingerprint_udf(F.col(col) if isinstance(col, str) else col)
