"""Mixing: targets against an iterative recomputation, and what is taken against the targets."""

from __future__ import annotations

import pytest

import corpus_pipeline
from claimlake.llm.mixing import mix_sources, source_targets
from claimlake.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string, quality double, target string"


def resharing(sizes, weights=(5, 2, 1), total=1.5, most=2.0):
    """Targets by giving the excess of stopped sources to the others until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped = {}
    while True:
        left = total * sum(sizes.values()) - sum(stopped.values())
        free = [s for s in names if s not in stopped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return {**stopped, **share}
        stopped.update({s: most * sizes[s] for s in above})


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100, "é": 5, "Z": 1000, None: 40},
        {"a": 10, "b": 0, "c": 90000},
        {"a": 7},
        {"a": 1, "b": 1, "c": 1, "d": 1},
    ],
)
def test_targets_equal_repeated_resharing(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(resharing(sizes))


@pytest.mark.parametrize("slices", [1, 64])
def test_takes_the_targets_and_prefers_quality(spark, slices):
    rows = [
        (i, " ".join(["w"] * (i % 37)), "abcde"[i % 5] if i % 7 else None, 8.0 if i % 2 else 0.5, "x") for i in range(3000)
    ]
    rows += [(9000, None, "a", None, None), (9001, "", "q", 1.0, ""), (1, "w w", "a", 1.0, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    result = mix_sources(frame.repartition(3), quality="quality", slices=slices).collect()
    again = mix_sources(frame.repartition(7), quality="quality", slices=slices).collect()
    assert sorted(map(tuple, result)) == sorted(map(tuple, again))
    assert len(result) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in result)
    taken = {}
    for r in result:
        taken.setdefault((r.target, r.source_size), [0])[0] += r.taken
    assert all(abs(total - target) <= 1 for (target, _), (total,) in taken.items())
    odd = [r for r in result if 0 < r.doc_id < 3000 and r.size]
    share = lambda rest: sum(r.taken for r in odd if r.doc_id % 2 == rest) / sum(r.size for r in odd if r.doc_id % 2 == rest)
    assert share(1) > share(0) * 1.1


def test_mixes_of_tables_prefer_good_text(spark, tmp_folder):
    text = lambda i: " ".join(f"word{i * k % 97}" + ("" if i % 2 else "###") for k in range(1, 60))
    documents = [(i, text(i), "abc"[i % 3]) for i in range(600)]
    spark.createDataFrame(documents, "doc_id long, text string, source string").write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    stage = corpus_pipeline.mix(spark, spark.read.parquet(f"{tmp_folder}/documents.parquet"), tmp_folder)
    for result in (source_mix(spark, tmp_folder), stage):
        taken = [0, 0]
        for r in result.collect():
            taken[r.doc_id % 2] += r.taken
        assert taken[1] > 1.2 * taken[0]  # 1.25 when every good document is drawn before any other


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
