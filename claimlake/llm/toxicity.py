"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one of ordinary language, one
of the same language and what is special about toxic documents.  A window of a text that
the second compresses better holds something toxic.  A document's score comes from how many
of its windows do so, and by how many bytes, on a scale calibrated on held-back documents.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from claimlake.llm.compression import compressor, labelled_sample, learned, score_documents

WINDOW_WORDS = 8
_PUNCTUATION = string.punctuation.encode()
#: Every window ends with this text, which both dictionaries have: the cost of a first match
#: is then the same for both, and a difference is due to the window's words.
_COMMON = bytes(range(192, 256))
_LEVEL, _MIN_MATCH = 5, 6
_STEPS = np.arange(2, 9)


def _words(text: str) -> list[bytes]:
    return [w for w in (w.strip(_PUNCTUATION) for w in text.lower().encode().split()) if w]


def _matchable(word: bytes) -> bytes:
    """The word, filled up to the shortest match if it is shorter with the spaces around it."""
    return word.ljust(_MIN_MATCH - 2, b"\0")


def _beginnings(words: list[bytes]) -> set[bytes]:
    """Whole words, beginnings of words, which cover inflected and compound forms, and pairs
    of words, which may say what neither does alone."""
    found = {b" %b %b " % pair for pair in zip(words, words[1:]) if len(b"".join(pair)) >= _MIN_MATCH - 3}
    for word in set(words):
        spaced = f" {_matchable(word).decode(errors='ignore')} "
        found.update(spaced[:n].encode() for n in range(6, min(len(spaced), 14) + 1))
    return found


def telling_phrases(texts: Sequence[str], labels: np.ndarray, most: int = 200, least: float = 1.2) -> list[bytes]:
    """What toxic documents have and others don't, the most telling first.

    After each choice the documents that have it count half, so that the next one explains
    others.
    """
    toxic = [_beginnings(_words(t)) for t, y in zip(texts, labels) if y]
    others = max(1, len(texts) - len(toxic))
    times = Counter(x for f in toxic for x in f)
    where = defaultdict(list)
    for i, f in enumerate(toxic):
        for phrase in f:
            if times[phrase] >= 3:
                where[phrase].append(i)
    ordinary = Counter(x for t, y in zip(texts, labels) if not y for x in _beginnings(_words(t)) & where.keys())
    where = {p: np.array(w) for p, w in where.items() if len(w) / len(toxic) > 10 * (ordinary[p] + 0.3) / others}
    # Phrases in the same documents hardly differ in what they tell; the common ones suffice.
    where = dict(sorted(where.items(), key=lambda x: (-len(x[1]), x[0]))[:3000])
    weight, chosen = np.ones(len(toxic)), []
    while where and len(chosen) < most:
        total = weight.sum()

        def gain(item: tuple[bytes, np.ndarray]) -> tuple[float, int, bytes]:
            phrase, documents = item
            seen, expected = weight[documents].sum(), ordinary[phrase] / others * total
            return (seen - expected) / np.sqrt(seen + expected + 1), len(phrase), phrase

        best, _, phrase = max(map(gain, where.items()))
        if best < least:
            break
        chosen.append(phrase)
        weight[where[phrase]] *= 0.5
        stem = phrase.rstrip()
        where = {p: w for p, w in where.items() if not (p.startswith(stem) or stem.startswith(p.rstrip()))}
    return chosen


def _learn(texts: Sequence[str], labels: np.ndarray):
    """A function from a text to its features."""
    common = Counter(w for t, y in zip(texts, labels) if not y for w in set(_words(t)))
    language = b" " + b" ".join(sorted(w for w, _ in common.most_common(60))) + b" " + _COMMON
    phrases = telling_phrases(texts, labels)
    special = b"".join(reversed(phrases))
    short = {p.strip(b" \0") for p in phrases if b"\0" in p}
    models: list = []

    def measure(text: str) -> list[float]:
        if not models:  # compressors can't be sent to tasks, what they know can
            models.extend(compressor(c, _LEVEL, _MIN_MATCH) for c in (language, special + language))
        ordinary, toxic = models
        words = [_matchable(w) if w in short else w for w in _words(text)]
        gains = np.zeros(max(1, -(-len(words) // WINDOW_WORDS)), np.int64)
        for i in range(0, len(words), WINDOW_WORDS):
            window = b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b"  " + _COMMON
            gains[i // WINDOW_WORDS] = len(ordinary.compress(window)) - len(toxic.compress(window))
        above = (gains[:, None] >= _STEPS).sum(axis=0)
        return [*np.log1p(above), *(above / len(gains) * 10), gains.max(), np.log1p(len(gains))]

    return measure


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """``documents`` with ``score``, the probability that each is toxic; a column of that name
    is replaced.

    ``documents`` needs a long ``doc_id`` and a string ``text``; ``labels`` a ``doc_id`` and
    ``toxic``, 1 or 0.  At most ``per_class`` labelled documents of each kind are learned
    from; every document is scored by its whole text.  NULL and empty texts are scored like
    texts in which nothing is found.  With too few labels to learn from, every score is the
    share of toxic labels, or 0.5 without any.
    """
    measure, calibration, otherwise = learned(labelled_sample(documents, labels, "toxic", per_class), _learn)
    return score_documents(documents, measure, calibration, otherwise)
