"""Sets of hashes in a fixed number of bits, to leave rows out before they are shuffled.

A set never forgets a hash that it was given.  It may take others for its own, the more so the
more it holds, so rows that pass must still be joined with what they are looked up in.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB, in at most 2048 rows of 4 KB.
BITS = 1 << 26
_ROW_BITS = 1 << 15


def _place(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BITS - 1))


def bit_set(hashes: DataFrame) -> DataFrame:
    """The 64-bit hashes of a one-column table as rows of bits: ``_row`` and ``_bits``."""
    place = _place(F.col(hashes.columns[0]))
    rows = hashes.groupBy(F.floor(place / _ROW_BITS).cast("int").alias("_row"))
    return rows.agg(F.bitmap_construct_agg(place % _ROW_BITS).alias("_bits"))


def split_by_set(df: DataFrame, hashed: Column, bits: DataFrame) -> DataFrame:
    """``df`` with ``_held``, whether ``bits`` may hold a row's hash; nothing is shuffled."""
    place = _place(hashed)
    joined = df.withColumn("_row", F.coalesce(F.floor(place / _ROW_BITS).cast("int"), F.lit(-1)))
    joined = joined.join(F.broadcast(bits), "_row", "left")
    at = (place % _ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False))
    return joined.withColumn("_held", held).drop("_row", "_bits")


def as_array(bits: DataFrame) -> np.ndarray:
    """The set as an array of bytes for :func:`held`."""
    out = np.zeros((BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in bits.collect():
        out[row["_row"]] = np.frombuffer(row["_bits"], np.uint8)
    return out.ravel()


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` the set may hold."""
    place = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
