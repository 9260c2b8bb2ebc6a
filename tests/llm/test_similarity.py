"""Similarity links against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

import numpy as np
from claimlake.llm.similarity import _signatures, _size_classes, link_similar

SCHEMA = "doc_id long, text string, leader string"


def shingle_set(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_documents(seed):
    """Random texts with copies, drifting edits of copies, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"W{n}" for n in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([2, 9, 12, 30, 60, 300]))) for _ in range(60)]
    for _ in range(200):
        words = rng.choice(texts[-80:]).split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(vocabulary)]
        texts.append(" ".join(words))
    texts += [None, "", " \n", "a", "A", "a b", "a\tb", " ".join(["same"] * 40), " ".join(["same"] * 90)]
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2_000_000), (5, 80, 300), (1, 60, 2_000_000)])
def test_equals_brute_force(spark, size, percent, block):
    rows = made_up_documents(size)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    result = link_similar(frame, size, percent, block_shingles=block).collect()
    want = brute_force(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == want
    assert len(result) == len(rows)
    assert len({c for _, c in want.values()}) < len(rows) * 0.8


def test_odd_tables(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", None), (4, "a b c", None), (4, "a b c", None), (2, "A b C", None), (9, None, None)]
    got = link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("2", 2), ("4", 2), ("4", 2), ("9", 9), ("None", None)]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_of_every_size_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    lows = _size_classes(percent, 1 << 40)
    for size in range(2, 400):
        shingles = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        other_size = size * 100 // percent
        added = rng.integers(0, 1 << 63, other_size - size, dtype=np.uint64)
        swapped = size * (100 - percent) // (100 + percent)
        changed = np.r_[shingles[swapped:], rng.integers(0, 1 << 63, swapped, dtype=np.uint64)]
        own = _signatures(np.sort(shingles), percent, lows)
        for other, differs in ((np.r_[shingles, added], len(added)), (changed, swapped)):
            assert not differs or len(np.intersect1d(own, _signatures(np.sort(other), percent, lows)))
