"""The rule ledger against plain Python measurements."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from claimlake.llm.quality_rules import POLICIES, ablations, ledger, passes

SCHEMA = "doc_id long, text string, failures string"


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        len(lines) - len(set(lines)), len(repeated),
    )


def made_up_texts():
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a b c", "a a a", "a a a a", "a b c a b c", "x\r\nx\n\nx", "é😀 |<>\x0b#\x85 b"]
    for size in (5, 20, 60, 200):
        for letters in ("ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz|é#"):
            texts.append("".join(rng.choice(letters) + rng.choice([" ", "\n", ""]) for _ in range(size)))
    texts.append(" ".join(f"word{i}" for i in range(80)))
    return texts


def test_measures_like_plain_python(spark):
    texts = made_up_texts()
    rows = ledger(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words)
        assert got == measured(texts[r.doc_id]), repr(texts[r.doc_id])


def test_policies_and_ablations_read_the_bits(spark):
    rows = ledger(spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")).cache()
    kept = rows.where(passes("v1"))
    assert [r.doc_id for r in kept.collect()] == [len(made_up_texts()) - 1]
    told = {r.rule: r for r in ablations(rows, "v1").collect()}
    assert set(told) == set(POLICIES["v1"])
    assert told["few_words"].fails == rows.where("n_words < 50").count()
    alone = rows.where(F.col("failures") == 1).count()
    assert told["few_words"].fails_alone == alone > 0


def test_empty_table(spark):
    assert ledger(spark.createDataFrame([], SCHEMA)).count() == 0
