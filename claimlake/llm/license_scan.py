"""Finding license notices and texts by patience alignment.

A license may be rewrapped and slightly changed, so its words are aligned with the
document's.  Words that occur once in both are anchors; the longest increasing run of
anchors keeps their order, and the gaps between them are aligned the same way.  Only places
with enough of a license's words within its length are aligned, which loses nothing: a
sufficient alignment can't lie elsewhere.

Licenses differ in few words, such as a version or "NC".  These must stand in the place as
they do in the license, and of licenses found at one place the one with most words counts.

A name such as "MIT" makes a notice only where a work is put under it: after "licensed under" or
the like, with nothing but names and linking words between, or with "license" after it.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlake.llm.license_texts import GRANTS, LICENSE_WORDS, LICENSES, LINKS, NAMES, TELLING
from claimlake.llm.words import hash_spans, words_of

#: Share of a license's words that must align, in order, within ``SPREAD`` times its length.
COVERAGE = 0.8
SPREAD = 1.25

#: Words that may stand between "under" and a license's name, as in "under the terms of the".
ROOM = 12
#: Words before "under" among which one says that a work is put under something.
LEAD = 4

_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def longest_increasing(values: Sequence[int]) -> list[int]:
    """The places of a longest strictly increasing subsequence."""
    tails: list[int] = []
    places: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        before[i] = places[at - 1] if at else -1
        tails[at : at + 1] = [value]
        places[at : at + 1] = [i]
    run = []
    i = places[-1] if places else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def patience_align(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` agree, increasing in both."""
    found = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_low, a_high, b_low, b_high = gaps.pop()
        while a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            found.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while a_low < a_high and b_low < b_high and a[a_high - 1] == b[b_high - 1]:
            a_high, b_high = a_high - 1, b_high - 1
            found.append((a_high, b_high))
        times = Counter(a[a_low:a_high]), Counter(b[b_low:b_high])
        in_b = {w: i for i, w in enumerate(b[b_low:b_high], b_low) if times[1][w] == 1}
        anchors = [(i, in_b[w]) for i, w in enumerate(a[a_low:a_high], a_low) if times[0][w] == 1 and w in in_b]
        anchors = [anchors[k] for k in longest_increasing([j for _, j in anchors])]
        if anchors:
            found.extend(anchors)
            edges = [(a_low - 1, b_low - 1), *anchors, (a_high, b_high)]
            gaps.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m)
    return sorted(found)


def _plain_hashes(words) -> np.ndarray:
    """Hashes of words without the punctuation around them."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for edge, side, step in ((ends, -1, -1), (starts, 0, 1)):
        while True:
            at = edge + side
            more = (ends - starts > 1) & _PUNCTUATION[words.data[at]]
            if not more.any():
                break
            edge += step * more
    return hash_spans(words.data, starts, ends)


@dataclass
class _Template:
    name: str
    words: list[int]
    telling: list[list[int]]  # words that must stand in the place in a row
    needed: int
    span: int
    is_name: bool
    after_under: bool  # a name that must be what a work is put under
    has: np.ndarray  # for each word of the vocabulary, whether it is in the license; False for others


def _hashes_of(text: str) -> list[int]:
    return [h for w in words_of(pa.array([text]), lower=True) for h in _plain_hashes(w).tolist()]


def _templates(licenses: Mapping[str, str] | None, coverage: float) -> tuple[np.ndarray, list[_Template]]:
    """The words of all licenses, sorted, and the licenses."""
    found = []
    for name, text in (licenses or LICENSES).items():
        words = _hashes_of(text)
        telling = [_hashes_of(t) for t in TELLING.get(name, ())] if not licenses else []
        is_name = not licenses and name.endswith(" notice")
        found.append((name, words, telling, int(np.ceil(coverage * len(words))), max(1, int(len(words) * SPREAD)), is_name, False))
    for name, spellings in NAMES.items() if not licenses else ():
        for spelling in spellings:
            telling = _hashes_of(spelling)
            for before in ("under", "SPDX-License-Identifier:"):
                words = _hashes_of(before) + telling
                found.append((f"{name} notice", words, [telling], len(words), len(words) + ROOM, True, before == "under"))
    vocabulary = np.unique(np.array([w for f in found for w in f[1]], np.uint64))
    return vocabulary, [_Template(*f, np.r_[np.isin(vocabulary, np.array(f[1], np.uint64)), False]) for f in found]


def _in_a_row(text: list[int], phrase: list[int]) -> int | None:
    """Where ``phrase`` last stands in ``text``."""
    return next((i for i in range(len(text) - len(phrase), -1, -1) if text[i : i + len(phrase)] == phrase), None)


@cache
def _notice_words() -> tuple[frozenset[int], frozenset[int], frozenset[int]]:
    names = [spelling for spellings in NAMES.values() for spelling in spellings]
    return tuple(frozenset(_hashes_of(" ".join(words))) for words in (GRANTS + LICENSE_WORDS, LICENSE_WORDS, LINKS + LICENSE_WORDS + names))


def _puts_under(text: np.ndarray, under: int, name: int, end: int) -> bool:
    """Whether "under" at one place puts a work under the name that stands from another to its end."""
    grants, license_words, links = _notice_words()
    called = not license_words.isdisjoint(text[end - 1 : end + 1].tolist())
    return called or (not grants.isdisjoint(text[max(0, under - LEAD) : under].tolist()) and links.issuperset(text[under + 1 : name].tolist()))


def _find(text: np.ndarray, license: _Template, known: np.ndarray) -> Iterator[tuple[int, float, int, int, int, int]]:
    """Words aligned, coverage, first word and length of each place with the license, and
    from which word to which it takes the place of others."""
    if np.count_nonzero(known) < license.needed:
        return
    total = np.r_[0, np.cumsum(known)]
    ends = np.minimum(np.arange(len(text)) + license.span, len(text))
    within = np.where(known, total[ends] - total[:-1], 0)  # words of the license from here on
    at = 0
    candidates = np.flatnonzero(within >= license.needed)
    while True:
        candidates = candidates[np.searchsorted(candidates, at) :]
        if not len(candidates):
            return
        first = int(candidates[0])
        pairs = patience_align(text[first : first + license.span].tolist(), license.words)
        at = first + 1
        if len(pairs) < license.needed:
            continue
        begin, end = first + pairs[0][0], first + pairs[-1][0] + 1
        place = text[begin:end].tolist()
        told = [_in_a_row(place, t) for t in license.telling]
        if None in told:
            continue
        if license.after_under and not _puts_under(text, begin, begin + told[0], begin + told[0] + len(license.telling[0])):
            continue
        own = (begin + told[0], begin + told[0] + len(license.telling[0])) if license.is_name and told else (begin, end)
        yield len(pairs), len(pairs) / len(license.words), begin, end - begin, *own
        at = end


def _best(found: list[tuple]) -> list[tuple]:
    """Of the places that overlap, those with most words aligned, in the order of the text."""
    kept: list[tuple] = []
    for place in sorted(found, key=lambda f: (-f[1], -f[2])):
        if all(place[6] <= k[5] or k[6] <= place[5] for k in kept):
            kept.append(place)
    return sorted(kept, key=lambda f: f[5])


def scan_licenses(
    documents: DataFrame, licenses: Mapping[str, str] | None = None, coverage: float = COVERAGE
) -> DataFrame:
    """A row for each license found: ``doc_id``, ``license``, ``coverage`` (the share of its
    words that align), ``first_word`` and ``n_words`` of the place.

    ``documents`` needs a long ``doc_id`` and a string ``text``; other columns are ignored.
    Words are compared with A-Z lower-cased and without punctuation around them.  Every
    occurrence is listed, once: a license that holds the words of another, as the BSD
    licenses do, is listed alone.  NULL and empty texts have no license, repeated rows are
    listed again, and an empty table gives an empty result.
    """
    vocabulary, templates = _templates(licenses, coverage)
    # Most documents lack the words that tell licenses apart and are looked through for the others only.
    number = {int(w): i for i, w in enumerate(vocabulary)}
    needs = [frozenset(number[w] for phrase in t.telling for w in phrase) for t in templates]
    begins = np.zeros(len(vocabulary) + 1, bool)
    begins[[number[t.telling[0][0]] for t in templates if t.telling]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in words_of(batch.column(1), lower=True):
                hashes = _plain_hashes(words)
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                place[vocabulary[place] != hashes] = len(vocabulary)
                possible = []
                for t, need in zip(templates, needs):
                    if not need:
                        counts = np.r_[0, np.cumsum(t.has[place])][words.offsets]
                        possible.extend((i, t) for i in np.flatnonzero(np.diff(counts) >= t.needed).tolist())
                marked = np.searchsorted(words.offsets, np.flatnonzero(begins[place]), side="right") - 1
                for i in np.unique(marked).tolist():
                    own = set(np.unique(place[words.offsets[i] : words.offsets[i + 1]]).tolist())
                    possible.extend((i, t) for t, need in zip(templates, needs) if need and need <= own)
                found: dict[int, list[tuple]] = defaultdict(list)
                for i, t in possible:
                    lo, hi = words.offsets[i], words.offsets[i + 1]
                    found[i].extend((t.name, *f) for f in _find(hashes[lo:hi], t, t.has[place[lo:hi]]))
                for i, places in sorted(found.items()):
                    doc_id = batch.column(0)[words.first + i].as_py()
                    rows.extend((doc_id, name, share, at, n) for name, _, share, at, n, *_ in _best(places))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "first_word", "n_words"]
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double, first_word long, n_words long"
    )
