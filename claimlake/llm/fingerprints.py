"""Fingerprints that tell how two versions of a document differ, without keeping either.

A text is cut into passages: a passage ends at a line break and after about every fourth
word, chosen by the word itself, so an edit changes the passages around it and no others.
Without such a word it ends after 16 words.  The first eight words of a text stand alone, so
that short texts have passages to share too.
The fingerprint is an invertible Bloom lookup table of the passages' digests.  Each digest is
added to three of its cells, and a cell holds a count, a sum of digests and a sum of checks.

Subtracting one table from another cancels what the versions share.  Cells left with a single
digest give it away; taking it out of its other cells frees further ones, until every digest
that only one version has is known.  A table that is too small for the difference gets stuck;
the comparison is then made again with four times the cells, until it succeeds.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimlake.llm.words import mix, words_of

#: Cells of a stored fingerprint; it tells up to about 18 differing passages apart by itself.
CELLS = 24
#: One word in so many ends a passage.
WORDS = 4
#: No passage has more words than this.
LONGEST = 16
#: So many words at the start of a text are passages of their own.
ALONE = 8
#: Digests compared in one step; a longer pair of documents is a step of its own.
STEP_DIGESTS = 1 << 17

_TABLES = 3
_GROWTH = 4
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)


def passage_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct passages of each text, as (row, digest) pairs ordered by row."""
    rows, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for words in words_of(texts):
        if not len(words.starts):
            continue
        hashes = words.hashes()
        breaks = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
        begins = np.ones(len(hashes), bool)
        begins[1:] = (hashes[:-1] % np.uint64(WORDS) == 0) | (breaks[1:] != breaks[:-1])
        begins |= _since(words.offsets[:-1][words.counts() > 0], len(hashes)) < ALONE
        begins |= _since(np.flatnonzero(begins), len(hashes)) % LONGEST == 0
        at = np.flatnonzero(begins)
        place = _since(at, len(hashes))
        digest = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _STEP), at))
        row = words.first + np.searchsorted(words.offsets, at, side="right") - 1
        _, once = np.unique(digest ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)
        once.sort()
        rows.append(row[once])
        digests.append(digest[once])
    return np.concatenate(rows), np.concatenate(digests)


def _since(starts: np.ndarray, n: int) -> np.ndarray:
    """How far each of ``n`` places is from the last of ``starts``, the first of which is 0."""
    return np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))


class Tables:
    """Lookup tables of many documents, one after another, each with a size of its own."""

    def __init__(self, sizes: np.ndarray):
        self.thirds = sizes // _TABLES
        self.starts = np.r_[0, np.cumsum(self.thirds * _TABLES)]
        self.count = np.zeros(self.starts[-1], np.int64)
        self.digests = np.zeros(self.starts[-1], np.uint64)
        self.checks = np.zeros(self.starts[-1], np.uint32)

    def places(self, rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The cells of each digest, one line for each third of its table."""
        thirds = self.thirds[rows]
        spread = (mix(digests + _SEEDS[:, None]) >> np.uint64(32)) * thirds.astype(np.uint64) >> np.uint64(32)
        return self.starts[rows] + np.arange(_TABLES)[:, None] * thirds + spread.astype(np.int64)

    def add(self, rows: np.ndarray, digests: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Add each digest ``times`` (1 or -1) over; returns the cells that changed."""
        places = self.places(rows, digests)
        values, checks = digests * times.astype(np.uint64), _check(digests) * times.astype(np.uint32)
        for line in places:
            np.add.at(self.count, line, times)
            np.add.at(self.digests, line, values)
            np.add.at(self.checks, line, checks)
        return places.ravel()

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The digests that can be told apart: rows, digests and signs; and which rows are
        told apart completely."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        cells = np.flatnonzero(self.count)
        while len(cells):
            sign = self.count[cells]
            cells, sign = cells[np.abs(sign) == 1], sign[np.abs(sign) == 1]
            digest = self.digests[cells] * sign.astype(np.uint64)
            alone = self.checks[cells] == _check(digest) * sign.astype(np.uint32)
            cells, sign, digest = cells[alone], sign[alone], digest[alone]
            row = np.searchsorted(self.starts, cells, side="right") - 1
            _, once = np.unique(digest ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)
            row, digest, sign = row[once], digest[once], sign[once]
            found.append((row, digest, sign))
            cells = self.add(row, digest, -sign)
        left = np.flatnonzero((self.count != 0) | (self.digests != 0) | (self.checks != 0))
        done = np.ones(len(self.thirds), bool)
        done[np.searchsorted(self.starts, left, side="right") - 1] = False
        return *(np.concatenate(x) for x in zip(*found)), done


def _check(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ _STEP) >> np.uint64(32)).astype(np.uint32)


def write_fingerprints(rows: np.ndarray, digests: np.ndarray, n: int, cells: int = CELLS) -> list[str]:
    """The fingerprint of each of ``n`` documents as text (Base64 of its cells)."""
    tables = Tables(np.full(n, cells))
    tables.add(rows, digests, np.ones(len(rows), np.int64))
    out = np.zeros(len(tables.count), _CELL)
    out["count"], out["digests"], out["checks"] = tables.count, tables.digests, tables.checks
    raw, width = out.tobytes(), cells // _TABLES * _TABLES * _CELL.itemsize
    return [base64.b64encode(raw[i * width : (i + 1) * width]).decode() for i in range(n)]


def compare_fingerprints(one: str, other: str) -> tuple[list[int], list[int]] | None:
    """The digests that only ``one`` and only ``other`` has; None where the fingerprints are
    too small to tell."""
    a, b = (np.frombuffer(base64.b64decode(x), _CELL) for x in (one, other))
    tables = Tables(np.array([len(a)]))
    tables.count[:] = a["count"].astype(np.int64) - b["count"]
    tables.digests[:] = a["digests"] - b["digests"]
    tables.checks[:] = a["checks"] - b["checks"]
    _, digests, signs, done = tables.peel()
    return (sorted(digests[signs > 0].tolist()), sorted(digests[signs < 0].tolist())) if done[0] else None


def _differences(one, other, n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, digests and signs (1: only in ``one``, -1: only in ``other``) of what differs."""
    out = []
    bounds = [np.searchsorted(rows, np.arange(n + 1)) for rows, _ in (one, other)]
    sizes = bounds[0] + bounds[1]
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + STEP_DIGESTS, side="right")) - 1)
        (r1, d1), (r2, d2) = ((rows[b[first] : b[last]], digests[b[first] : b[last]]) for (rows, digests), b in zip((one, other), bounds))
        rows, digests = np.r_[r1, r2] - first, np.r_[d1, d2]
        signs = np.repeat(np.array([1, -1]), [len(r1), len(r2)])
        waiting, size = np.arange(last - first), cells
        while len(waiting):
            place = np.full(last - first, -1)
            place[waiting] = np.arange(len(waiting))
            here = place[rows] >= 0
            rows, digests, signs = rows[here], digests[here], signs[here]
            tables = Tables(np.full(len(waiting), size))
            tables.add(place[rows], digests, signs)
            r, d, s, done = tables.peel()
            told = done[r]
            out.append((waiting[r[told]] + first, d[told], s[told]))
            waiting, size = waiting[~done], size * _GROWTH
        first = last
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _lists(rows: np.ndarray, digests: np.ndarray, n: int) -> pa.Array:
    order = np.lexsort((digests, rows))
    offsets = np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, digests[order].view(np.int64))


def compare_versions(
    documents: DataFrame, text: str, others: Sequence[str] = (), cells: int = CELLS, digests: bool = False
) -> DataFrame:
    """``documents`` with fingerprints of the column ``text`` and of each column in ``others``,
    and how alike ``text`` and each other one are.

    New columns are ``<column>_fingerprint`` for every column and ``<other>_likeness``: the
    passages in both divided by those in either, 1 where neither has any.  With ``digests``,
    ``<other>_removed`` and ``<other>_added`` list the digests of the passages that only
    ``text`` or only the other one has.  Columns of these names are replaced.

    NULL counts as an empty text, whose fingerprint has empty cells only.  Equal texts have
    equal fingerprints.  Each row is treated by itself, so repeated rows, ties and extra
    columns stay as they are, and an empty table gives an empty one.
    """
    columns = [text, *others]
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns]
    for c in others:
        added.append(T.StructField(f"{c}_likeness", T.DoubleType()))
        if digests:
            added += [T.StructField(f"{c}_{k}", T.ArrayType(T.LongType())) for k in ("removed", "added")]
    taken = {f.name.lower() for f in added}
    kept = [f for f in documents.schema.fields if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            found = [passage_digests(batch.column(c)) for c in columns]
            values = [pa.array(write_fingerprints(*x, n, cells), pa.string()) for x in found]
            sizes = [np.bincount(rows, minlength=n) for rows, _ in found]
            for other, size in zip(found[1:], sizes[1:]):
                rows, digest, signs = _differences(found[0], other, n, cells)
                gone = np.bincount(rows[signs > 0], minlength=n)
                either = gone + size
                values.append(pa.array(np.where(either > 0, (sizes[0] - gone) / np.maximum(either, 1), 1.0)))
                if digests:
                    values += [_lists(rows[signs == s], digest[signs == s], n) for s in (1, -1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + values, names=[f.name for f in kept + added]
            )

    return documents.mapInArrow(run, T.StructType(kept + added))
