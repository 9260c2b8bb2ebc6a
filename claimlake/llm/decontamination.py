"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: words are stripped of punctuation and lower-cased, and numbers,
names and units become typed placeholders, the template's slots.  Windows of template words
are joined by hash with the benchmark's.  A document holds an item when it has most of the
item's windows and fills the item's slots consistently, one value for each value of the
item: "7 apples ... 7 apples" may become "9 apples ... 9 apples".

Copies are also looked up by their words alone, whatever kinds of words they have.  A
document holds an item when it has a long run of the item's words, and other places where it
resembles the item don't contradict it, or when it has most of the item.

The benchmark is read in blocks of bounded size, each of which is sent to the tasks that
scan the documents, so documents are never moved and a benchmark of any size can be used.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.words import Words, hash_spans, mix, window_hashes, words_of

WINDOW = 8
#: Share of an item's windows that a document must have.
COVERAGE = 0.5
#: Share of an item's slots that must be filled consistently.
CONSISTENCY = 0.8
#: A run of so many words of an item is a copy, also where the rest of the item is missing.
COPIED_WORDS = 13
#: Templates of windows with fewer plain words than this share say too little.
PLAIN_SHARE = 0.5
#: Items of fewer words can't be told from ordinary language and are left out.
LEAST_WORDS = 4
BLOCK_CHARS = 16_000_000

UNITS = """
mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg gram grams lb lbs
pound pounds oz ounce ounces ml l liter liters litre litres gallon gallons s sec second
seconds min minute minutes h hour hours day days week weeks month months year years
dollar dollars euro euros cent cents usd eur percent degrees meter meters metre metres
kilometers kilometres kilograms mph kmh
""".split()

PLAIN, NUMBER, NAME, UNIT = range(4)
_SLOTS = mix(np.array([0, 11, 12, 13], np.uint64))
_OF = lambda chars: np.isin(np.arange(256), list(chars.encode()))
_PUNCTUATION, _DIGIT, _CAPITAL = _OF(string.punctuation), _OF(string.digits), _OF(string.ascii_uppercase)
_SENTENCE_END = _OF(".!?:;|\"'()[]-*#%&$")
_LINE_BREAK = _OF("\n\v\f\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _unit_hashes() -> np.ndarray:
    words = next(words_of(pa.array([" ".join(UNITS)])))
    return np.sort(words.hashes())


def templates(words: Words, lines: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its template hash, its kind, and the hash of what it says.

    A capital begins a sentence or a name.  After a line break it may be either; ``lines``
    says that it begins a sentence.
    """
    starts, ends = words.starts.copy(), words.ends.copy()
    while True:  # punctuation at the end, then at the start; a word of nothing else keeps one sign
        more = (ends - starts > 1) & _PUNCTUATION[words.data[ends - 1]]
        if not more.any():
            break
        ends -= more
    while True:
        more = (ends - starts > 1) & _PUNCTUATION[words.data[starts]]
        if not more.any():
            break
        starts += more
    values = hash_spans(_LOWER[words.data], starts, ends)
    kind = np.zeros(len(starts), np.int8)
    if not len(starts):
        return values, kind, values
    first = np.zeros(len(starts), bool)
    first[words.offsets[:-1][words.counts() > 0]] = True
    begins = np.r_[True, _SENTENCE_END[words.data[words.ends[:-1] - 1]]] | first
    if lines:
        breaks = np.r_[0, np.cumsum(_LINE_BREAK[words.data])]
        begins[1:] |= breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    kind[_CAPITAL[words.data[starts]] & ~begins] = NAME
    kind[_DIGIT[words.data[starts]]] = NUMBER
    after_number = np.r_[False, kind[:-1] == NUMBER] & ~first
    units = _unit_hashes()
    kind[after_number & (units[np.searchsorted(units, values) % len(units)] == values)] = UNIT
    return np.where(kind == PLAIN, values, _SLOTS[kind]), kind, values


def _telling(kind: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words have enough plain words."""
    plain = np.r_[0, np.cumsum(kind == PLAIN)]
    return plain[size:] - plain[:-size] >= PLAIN_SHARE * size


@dataclass
class _Items:
    """A block of benchmark items, ready to look windows up in."""

    ids: list
    kinds: list[np.ndarray]
    values: list[np.ndarray]
    totals: list[tuple[int, int]]  # windows of each item's template and of its words alone
    #: By whether windows are of words alone, and their size.
    windows: dict[tuple[bool, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list, window: int, coverage: float) -> _Items:
        ids, kinds, values, totals = [], [], [], []
        found = defaultdict(list)
        for item_id, text in rows:
            for words in words_of(pa.array([text], pa.string())):
                if len(words.starts) < LEAST_WORDS:
                    continue
                tokens, kind, value = templates(words)
                size = min(window, len(tokens))
                telling = _telling(kind, size)
                at = np.flatnonzero(telling)
                item = len(ids)
                hashes, others = (window_hashes(t, size)[at] for t in (tokens, templates(words, lines=True)[0]))
                found[False, size].append((hashes, np.full(len(at), item), at))
                differ = np.flatnonzero(hashes != others)
                found[False, size].append((others[differ], np.full(len(differ), item), at[differ]))
                # The words that the required share of the windows spans.
                run = min(max(size, COPIED_WORDS), size - 1 + max(1, ceil(coverage * len(telling))))
                copied = window_hashes(value, run)
                found[True, run].append((copied, np.full(len(copied), item), np.arange(len(copied))))
                ids.append(item_id)
                kinds.append(kind)
                values.append(value)
                totals.append((len(at), len(copied)))
        windows = {}
        for key, parts in found.items():
            hashes, items, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            near = np.zeros(1 << 16, bool)  # most windows are ruled out by 16 of their bits
            near[hashes >> np.uint64(48)] = True
            windows[key] = hashes[order], items[order], at[order], near
        return cls(ids, kinds, values, totals, windows)


def _matches(items: _Items, words: Words, values: np.ndarray, readings: list[np.ndarray]) -> np.ndarray:
    """A row for each window that a document shares with an item: the item, the window's first
    word in the documents and in the item, its size, and whether it is of words alone."""
    ends = words.document_ends()
    rows = [np.zeros((0, 5), np.int64)]
    for (copied, size), (known, of_item, at_item, near) in items.windows.items():
        before = None
        for tokens in [values] if copied else readings:
            hashes = window_hashes(tokens, size)
            maybe = near[hashes >> np.uint64(48)]
            if before is not None:
                maybe &= hashes != before
            before = hashes
            at = np.flatnonzero(maybe)
            at = at[at + size <= ends[at]]
            lo, hi = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], side="right")
            counts = hi - lo
            at = np.repeat(at, counts)
            which = np.repeat(lo, counts) + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            same = np.ones(len(at), np.int64)
            rows.append(np.stack([of_item[which], at, at_item[which], same * size, same * copied], axis=1))
    return np.concatenate(rows)


def _slots(items: _Items, item: int, matches: np.ndarray, values: np.ndarray) -> tuple[int, int, int]:
    """How many slots the windows fill, how many of them consistently, and how many with
    another value than the item's."""
    pairs = [
        (matches[matches[:, 3] == size][:, None, 1:3] + np.arange(size)[None, :, None]).reshape(-1, 2)
        for size in np.unique(matches[:, 3])
    ]
    near = np.unique(np.concatenate(pairs), axis=0)
    near = near[items.kinds[item][near[:, 1]] != PLAIN]
    said, meant = values[near[:, 0]], items.values[item][near[:, 1]]
    agreeing = 0
    for value in np.unique(meant):
        agreeing += np.unique(said[meant == value], return_counts=True)[1].max()
    return len(near), int(agreeing), int(np.count_nonzero(said != meant))


def _held(
    items: _Items, item: int, matches: np.ndarray, values: np.ndarray, coverage: float, consistency: float
) -> tuple[float, int, int] | None:
    """The share of the item that a document has, the slots it fills and those it changes;
    None if it doesn't hold the item."""
    copies = matches[matches[:, 4] == 1]
    alike = len(np.unique(matches[matches[:, 4] == 0][:, 2])) / max(1, items.totals[item][0])
    copied = len(np.unique(copies[:, 2])) / items.totals[item][1]
    if alike < coverage and not copied:
        return None
    if copied < 1:
        slots, agreeing, changed = _slots(items, item, matches, values)
        if agreeing >= consistency * slots:
            return max(alike, copied), slots, changed
        if copied < coverage:
            return None
    slots, _, changed = _slots(items, item, copies, values)
    return copied, slots, changed


def _scan(shared, coverage: float, consistency: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: _Items = shared.value
        for batch in batches:
            rows = []
            for words in words_of(batch.column(1)):
                tokens, _, values = templates(words)
                matches = _matches(items, words, values, [tokens, templates(words, lines=True)[0]])
                if not len(matches):
                    continue
                document = np.searchsorted(words.offsets, matches[:, 1], side="right") - 1
                order = np.lexsort((matches[:, 0], document))
                matches, document = matches[order], document[order]
                cuts = np.flatnonzero(np.diff(document) | np.diff(matches[:, 0])) + 1
                for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(matches)]):
                    item = matches[lo, 0]
                    held = _held(items, item, matches[lo:hi], values, coverage, consistency)
                    if held:
                        rows.append((batch.column(0)[words.first + document[lo]].as_py(), items.ids[item], *held))
            names = ["doc_id", "item_id", "coverage", "n_slots", "n_changed_slots"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    coverage: float = COVERAGE,
    consistency: float = CONSISTENCY,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """A row for each document and benchmark item that it holds: ``doc_id``, ``item_id``,
    ``coverage`` (the share of the item's windows found), ``n_slots`` filled and
    ``n_changed_slots`` among them, 0 where the item is there word for word.

    ``documents`` needs a long ``doc_id`` and a string ``text``, ``benchmark`` a long
    ``item_id`` and a string ``text``; other columns are ignored.  NULL and empty texts hold
    nothing, on either side.  Items shorter than a window are looked up whole; items under
    four words are left out.  Repeated rows give repeated results, and ids may be NULL.  Where
    either table is empty, so is the result.
    """
    documents = documents.select("doc_id", "text")
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(_Items.of([tuple(r) for r in rows], window, coverage))
        found.append(
            documents.mapInArrow(
                _scan(shared, coverage, consistency),
                "doc_id long, item_id long, coverage double, n_slots int, n_changed_slots int",
            )
        )
    return reduce(DataFrame.unionByName, found)
