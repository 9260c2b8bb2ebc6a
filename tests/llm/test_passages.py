"""Repeated passages against a brute-force comparison of all windows."""

from __future__ import annotations

import random

import pytest

from claimlake.llm import passages
from claimlake.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, words int"


def brute_force(rows, window=13):
    """Kept words by document id; every window is looked up in every document."""
    first = {}
    words = {i: (t or "").split() for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept[i] = [w for k, w in enumerate(ws) if k not in gone]
    return kept


def made_up_documents(seed=3):
    """Random words with exact copies, edited copies, shared passages, loops and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(60)]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [fresh(rng.choice([12, 13, 14, 40])) for _ in range(6)]
    texts = []
    for _ in range(120):
        kind = rng.random()
        if kind < 0.3 and texts:
            words = (rng.choice(texts) or "").split()
            for _ in range(rng.randrange(3)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = fresh(rng.randrange(80))
            if kind < 0.7:
                at = rng.randrange(len(words) + 1)
                words[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", "   ", "one", " ".join(["loop"] * 50), " ".join(["loop"] * 30), "\x85é " * 20]
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("shard_words", [1, 300, 200_000])
def test_equals_brute_force(spark, shard_words):
    rows = made_up_documents()
    frame = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(frame, shard_words=shard_words).collect()}
    want = brute_force(rows)
    assert len(got) == len(rows)
    texts = dict(rows)
    for i, words in want.items():
        assert (got[i].kept_text or "").split() == words, i
        assert got[i].n_words == len((texts[i] or "").split())
        assert got[i].n_removed == got[i].n_words - len(words)
        if not got[i].n_removed:
            assert got[i].kept_text == texts[i]
    assert sum(r.n_removed for r in got.values()) > 500


def test_no_task_gets_all_surroundings_of_a_common_phrase(spark, monkeypatch):
    rng = random.Random(4)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    notice = fresh(14)
    rows = [(i, " ".join([*fresh(15), "posted", "by", "someone", "on", *(notice if i % 50 == 0 else fresh(15))])) for i in range(400)]
    kept = {}

    def stored(df, purpose):
        kept[purpose] = df.checkpoint()
        return kept[purpose]

    monkeypatch.setattr(passages, "stored", stored)
    frame = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA)
    got = {r.doc_id: r.kept_text.split() for r in remove_repeated_passages(frame, shard_words=1000).collect()}
    assert got == brute_force(rows)
    crowded = kept["crowded-parts"]
    together = kept["distinct-passages"].join(crowded, ["leader", "part"], "left_anti").groupBy("leader", "part").sum("length")
    assert crowded.count() and all(r[2] <= 1000 for r in together.collect())


def test_odd_tables(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{n}" for n in range(20))
    rows = [(None, text, 1), (5, text, 1), (5, text, 1), (9, text, 1)]
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("5", 0), ("5", 0), ("9", 20), ("None", 0)]
