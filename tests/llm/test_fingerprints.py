"""Fingerprints of documents, compared with plain sets of passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm.fingerprints import compare_fingerprints, compare_versions, passage_digests, write_fingerprints

# Invented texts.
WORDS = [f"w{i}" for i in range(3000)]
LONG = " ".join(WORDS)


def _passages(texts):
    rows, digests = passage_digests(pa.array(texts, pa.string()))
    assert (np.diff(rows) >= 0).all()
    return [set(digests[rows == i].tolist()) for i in range(len(texts))]


def test_an_edit_changes_only_the_passages_around_it():
    before, after = _passages([LONG, LONG.replace("w1500", "other")])
    assert 1 <= len(before - after) <= 2 and 1 <= len(after - before) <= 2
    assert len(before) > 500


def test_repeated_words_are_cut_too():
    a, b = _passages(["same " * 400 + "end", "same " * 400 + "other"])
    assert a & b


@pytest.mark.parametrize("changed", [0, 1, 5, 40, 900])
def test_every_differing_digest_is_recovered(spark, changed):
    """Small differences fit the first table; large ones need larger tables."""
    words = list(WORDS)
    for i in range(changed):
        words[i * 3] = f"x{i}"
    other = " ".join(words)
    a, b = _passages([LONG, other])
    df = spark.createDataFrame([(LONG, other)], "text string, other string")
    row = compare_versions(df, "text", ["other"], digests=True).first()
    unsigned = lambda values: {v % (1 << 64) for v in values}
    assert unsigned(row.other_removed) == a - b and unsigned(row.other_added) == b - a
    assert row.other_likeness == pytest.approx(len(a & b) / len(a | b))
    alone = compare_fingerprints(row.text_fingerprint, row.other_fingerprint)
    if changed <= 1:
        assert [set(x) for x in alone] == [a - b, b - a]
    if changed == 900:
        assert alone is None


def test_stored_fingerprints_have_one_size():
    texts = ["", "one", LONG]
    found = write_fingerprints(*passage_digests(pa.array(texts)), len(texts))
    assert len({len(x) for x in found}) == 1 and len(set(found)) == 3


def test_odd_rows(spark):
    rows = [
        (1, None, None, "kept"),
        (1, None, None, "kept"),
        (None, "", "one line", None),
        (2, "a b c", "a b c", "x"),
        (3, "\n \t", None, "x"),
        (4, "long " * 200_000, "long " * 200_000 + "end", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, other_likeness string")
    out = compare_versions(df, "text", ["other"])
    assert out.columns == ["doc_id", "text", "other", "text_fingerprint", "other_fingerprint", "other_likeness"]
    got = out.collect()
    assert len(got) == len(rows)
    likeness = [r.other_likeness for r in got]
    assert likeness[:5] == [1.0, 1.0, 0.0, 1.0, 1.0] and 0 < likeness[5] < 1
    assert got[0].text_fingerprint == got[0].other_fingerprint == got[4].text_fingerprint
    empty = compare_versions(df.where("false"), "text", ["other"])
    assert empty.collect() == [] and empty.columns == out.columns
