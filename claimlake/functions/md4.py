"""MD4 message digest (RFC 1320), vectorized over a batch of strings.

Neither Spark nor Python's ``hashlib`` ship MD4 everywhere, so the digest is computed here
with NumPy: every row is one lane of ``uint32`` arithmetic, and rows are grouped by their
number of 64-byte blocks so that ids of any length are handled in the same pass.  The
Spark entry point is :func:`md4_hex`, an Arrow-batched ``pandas_udf``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 1320 initial state (words A, B, C, D) and the additive constants of rounds 2 and 3.
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ROUND2 = np.uint32(0x5A827999)
_ROUND3 = np.uint32(0x6ED9EBA1)
# Per-round message word order and shift amounts, as listed in RFC 1320 section 3.4.
_ORDER1 = list(range(16))
_ORDER2 = [0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15]
_ORDER3 = [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15]
_SHIFT1 = [3, 7, 11, 19]
_SHIFT2 = [3, 5, 9, 13]
_SHIFT3 = [3, 9, 11, 15]


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << np.uint32(s)) | (x >> np.uint32(32 - s))


def _compress(state: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """One 64-byte block for every lane; ``x`` has shape (lanes, 16)."""
    a, b, c, d = state
    aa, bb, cc, dd = a, b, c, d
    for rnd, (order, shifts) in enumerate(
        ((_ORDER1, _SHIFT1), (_ORDER2, _SHIFT2), (_ORDER3, _SHIFT3))
    ):
        for i, k in enumerate(order):
            if rnd == 0:
                f = (b & c) | (~b & d)
                t = a + f + x[:, k]
            elif rnd == 1:
                f = (b & c) | (b & d) | (c & d)
                t = a + f + x[:, k] + _ROUND2
            else:
                f = b ^ c ^ d
                t = a + f + x[:, k] + _ROUND3
            a, b, c, d = d, _rotl(t, shifts[i % 4]), b, c
    return [a + aa, b + bb, c + cc, d + dd]


def md4_digests(messages: list[bytes]) -> list[str]:
    """Lower-case hex MD4 digests of byte strings."""
    n = len(messages)
    if n == 0:
        return []
    lengths = np.fromiter((len(m) for m in messages), dtype=np.int64, count=n)
    blocks = (lengths + 8) // 64 + 1
    out = np.empty((n, 4), dtype=np.uint32)
    for nb in np.unique(blocks):
        rows = np.nonzero(blocks == nb)[0]
        width = int(nb) * 64
        buf = np.zeros((len(rows), width), dtype=np.uint8)
        lens = lengths[rows]
        data = b"".join(messages[i] for i in rows)
        if data:
            flat = np.frombuffer(data, dtype=np.uint8)
            starts = np.concatenate(([0], np.cumsum(lens)[:-1]))
            row_of = np.repeat(np.arange(len(rows)), lens)
            col_of = np.arange(flat.size) - np.repeat(starts, lens)
            buf[row_of, col_of] = flat
        buf[np.arange(len(rows)), lens] = 0x80
        bit_len = (lens.astype(np.uint64) * np.uint64(8)).astype("<u8")
        buf[:, width - 8:] = bit_len.view(np.uint8).reshape(len(rows), 8)
        words = buf.view("<u4").reshape(len(rows), int(nb), 16).astype(np.uint32)
        state = [np.full(len(rows), v, dtype=np.uint32) for v in _INIT]
        for j in range(int(nb)):
            state = _compress(state, words[:, j, :])
        out[rows] = np.stack(state, axis=1)
    hexed = out.astype("<u4").tobytes().hex()
    return [hexed[i * 32:(i + 1) * 32] for i in range(n)]


def md4_series(values: pd.Series) -> pd.Series:
    """MD4 of each string's UTF-8 bytes; NULL stays NULL."""
    mask = values.notna().to_numpy()
    result = np.full(len(values), None, dtype=object)
    if mask.any():
        present = [v.encode("utf-8") for v in values[mask]]
        result[mask] = md4_digests(present)
    return pd.Series(result, index=values.index, dtype=object)


@F.pandas_udf(T.StringType())
def _md4_udf(values: pd.Series) -> pd.Series:
    return md4_series(values)


def md4_hex(c: Column | str) -> Column:
    """Column of lower-case hex MD4 digests of a string column's UTF-8 bytes."""
    return _md4_udf(F.col(c) if isinstance(c, str) else c)
