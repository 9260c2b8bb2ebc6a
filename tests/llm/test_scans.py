"""Benchmark items, licenses, URLs and classifiers on rows made up for the tests."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from claimlake.llm.decontamination import find_benchmark_items
from claimlake.llm.license_scan import LICENSES, longest_increasing, patience_align, scan_licenses
from claimlake.llm.license_texts import NAMES
from claimlake.llm.quality_classifier import score_quality
from claimlake.llm.toxicity import score_toxicity
from claimlake.llm.url_filter import judge_urls

DOCUMENTS = "doc_id long, text string, score string"
FILLER = "the weather was mild and nobody in the street had any reason to hurry home that day . " * 4
QUESTION = (
    "On a farm Alice has 12 apples and gives 5 apples to Bob before walking 3 km to the market "
    "where she sells the rest of her 12 apples in the morning"
)


def test_finds_benchmark_items_also_with_other_slots(spark):
    other = QUESTION.replace("Alice", "Maria").replace("12", "40").replace("Bob", "Peter").replace("3 km", "7 miles")
    inconsistent = QUESTION.replace("12", "40", 1).replace("5", "6").replace("12", "41")
    rows = [
        (1, FILLER + QUESTION + " " + FILLER),
        (2, FILLER + other + " " + FILLER),
        (3, FILLER),
        (4, " ".join(QUESTION.split()[:12])),
        (5, None),
        (6, ""),
        (7, FILLER * 2000 + QUESTION.upper().lower()),
        (None, "what is it"),
    ]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCUMENTS)
    items = [(10, QUESTION), (11, "what is it"), (12, None), (13, ""), (14, "why do cats purr so loudly")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16_000_000, 20):
        got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(documents, benchmark, block_chars=block).collect()}
        assert {(1, 10), (2, 10)} <= set(got) and {d for d, _ in got} <= {1, 2, 7}
        assert got[1, 10].coverage == 1.0 and got[1, 10].n_changed_slots == 0
        assert got[2, 10].n_changed_slots == 6
    strict = find_benchmark_items(spark.createDataFrame([(1, inconsistent, "")], DOCUMENTS), benchmark, consistency=1.0)
    assert strict.count() == 0
    assert find_benchmark_items(documents.limit(0), benchmark).count() == 0
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_finds_every_copy_of_benchmark_items(spark):
    long = " ".join(f"{w}{i}" for i in range(12) for w in ("alpha", "beta", "gamma", "delta", "omega"))
    items = {
        "short": "What is the capital of France?",
        "numbers": "2 3 5 7 11 13 17 19 23 29 31",
        "titles": "Which Famous Painter From Spain Made The Picture Called Guernica In Paris?",
        "long": long,
        "lines": "Read the text about the old town\nMaria walked to the river and sat there for hours",
    }
    texts = {
        "short": f"Exercise 3\n{items['short']}\n{FILLER}",
        "numbers": f"{FILLER}\nContinue {items['numbers']} and so on",
        "titles": f"{FILLER} See {items['titles']}",
        "long": f"{FILLER} {' '.join(long.split()[:28])} {FILLER}",
        "lines": f"{FILLER} {items['lines'].replace('Maria', 'Peter')} {FILLER}",
    }
    names = list(items)
    documents = spark.createDataFrame([(i, texts[n], "") for i, n in enumerate(names)] + [(99, FILLER, "")], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, items[n]) for i, n in enumerate(names)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.n_changed_slots) for r in find_benchmark_items(documents, benchmark).collect())
    assert got == [(i, i, int(n == "lines")) for i, n in enumerate(names)]


def test_alignment_keeps_order_and_anchors():
    rng = random.Random(5)
    for _ in range(300):
        a = [rng.randrange(12) for _ in range(rng.randrange(14))]
        b = [x for x in a if rng.random() < 0.8] + [rng.randrange(12) for _ in range(rng.randrange(4))]
        pairs = patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        run = longest_increasing(a)
        assert [a[i] for i in run] == sorted({a[i] for i in run})
        best = [0] * len(a)
        for i, x in enumerate(a):
            best[i] = 1 + max((best[k] for k in range(i) if a[k] < x), default=0)
        assert len(run) == max(best, default=0)
    text = list("abcdefgh")
    assert len(patience_align(text, text[:3] + ["x"] + text[4:])) == 7
    assert SequenceMatcher(None, text, text).ratio() == 1


def test_finds_every_license(spark):
    names = list(LICENSES)
    rows = [(i, f"{FILLER}\n# {LICENSES[n]}\n{FILLER}", "") for i, n in enumerate(names)]
    changed = LICENSES["MIT"].replace("charge", "any charge").replace("merge, ", "").upper()
    rows += [(100, changed, ""), (101, FILLER, ""), (102, None, ""), (103, "", ""), (104, (LICENSES["MIT notice"] + " ") * 3, "")]
    got = [(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, DOCUMENTS)).collect()]
    assert [g for g in got if g[0] < 100] == list(enumerate(names))
    assert (100, "MIT") in got and got.count((104, "MIT notice")) == 3
    assert not {101, 102, 103} & {d for d, _ in got}
    assert scan_licenses(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_tells_licenses_and_versions_apart(spark):
    expected = {f"Released under {spelling}.": [f"{name} notice"] for name, all in NAMES.items() for spelling in all}
    expected |= {
        "Released under the BSD License": ["BSD notice"],
        "Licensed under the terms of the 3-Clause BSD License": ["BSD-3-Clause notice"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0 notice"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": ["CC-BY-SA-4.0 notice"],
        "Licensed under the Apache License, Version 2.0 or the MIT License": ["Apache-2.0 notice", "MIT notice"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0 notice"],
        "Licensed under the Example License, Version 2.0.": [],
        "She studied at MIT and holds a license to fly.": [],
        "He studied under the best teachers at MIT for years": [],
        "A paper published under the name of Smith tells of work at MIT": [],
        "She worked under Smith. Released under MIT.": ["MIT notice"],
        "You may use it under the very short ISC license": ["ISC notice"],
        "Available under the terms of the Eclipse Public License v2.0": ["EPL-2.0 notice"],
        "Distributed under either the Apache License 2.0 or MIT": ["Apache-2.0 notice", "MIT notice"],
    }
    texts = list(expected)
    found = {t: [] for t in texts}
    for r in scan_licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCUMENTS)).collect():
        found[texts[r.doc_id]].append(r.license)
    assert found == expected


def test_judges_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    cases = {
        "https://A.Example.ORG/es/1?x=/en": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.example.org/en#es/": ("casino.example.org", "/en", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://shop.com/de": ("shop.com", "/de", None, "allow"),
        "http://big-casino.net": ("big-casino.net", "", None, "block"),
        "http://essex.net/free": ("essex.net", "/free", None, "allow"),
        "http://free.net/free/free": ("free.net", "/free/free", None, "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, rules).collect()}
    assert got == cases


@pytest.mark.parametrize("insult", ["zyx", "qq", "stone lemon"])
def test_toxicity_by_short_words_and_phrases(spark, insult):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = ["".join(rng.choices(["ba", "de", "fi", "go", "hu", "ka", "le"], k=rng.randint(1, 4))) for _ in range(60)]
        for at, word in zip((5, 20, 35, 50), ["lemon", "stone"] * 2 if i % 4 else [insult] * 4):
            text[at] = word
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], DOCUMENTS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(documents, labels).collect()}
    held = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(held) / len(held) > 0.95


@pytest.mark.parametrize(("score", "label"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_classifiers_tell_held_out_documents(spark, score, label):
    rng = random.Random(2)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = lambda n: ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    rows = []
    for i in range(500):
        text = words(rng.randint(20, 150))
        marked = i % 4 == 0
        if label == "toxic" and marked:
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["grumbling", "blockhead", "nincompoop"])
        if label == "quality" and not marked:
            text = [w + rng.choice(["###", "%%%"]) for w in text]
        rows.append((i, " ".join(text), int(marked)))
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], DOCUMENTS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], f"doc_id long, {label} int")
    got = {r.doc_id: r.score for r in score(documents, labels).collect()}
    assert len(got) == 502 and all(0 <= s <= 1 for s in got.values())
    held = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(held) / len(held) > 0.95
    assert {r.score for r in score(documents, labels.limit(0)).collect()} == {0.5}
