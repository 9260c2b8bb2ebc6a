"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_documents_without_id(spark, tmp_folder):
    question = "why do cats purr so loudly when somebody strokes them in the evening"
    story = " ".join(f"word{i}" for i in range(80))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    rows = [(None, f"{question} and so on"), (None, story), (None, story), (3, story), (4, question), (5, "something else"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda rows: sorted(map(tuple, rows), key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, tmp_folder)
    assert clean.columns == docs.columns
    assert order(clean.collect()) == order([r for r in rows if question not in (r[1] or "")])
    single = corpus_pipeline.drop_near_duplicates(spark, docs, tmp_folder).collect()
    assert [r.doc_id for r in single if r.text == story] == [3]
    assert len(single) == len(rows) - 2


SCHEMA = "doc_id long, text string, score string, kept_text string, carried string"
# Invented sentences.
WORDS = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, WORDS, "own", "a", "b"),
    (1, WORDS, "own", "a", "b"),
    (2, WORDS + " end", "own", None, None),
    (3, "Something else was said " + " ".join(f"other{i}" for i in range(40)), None, None, None),
    (4, None, "own", None, None),
    (5, "", "own", None, None),
    (None, "no number here", "own", None, None),
]


def test_stages_keep_odd_rows_and_columns(spark, tiny):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        counts[name] = sorted(str(r.doc_id) for r in rows)
        by_id = {r.doc_id: r for r in rows}
        assert by_id[4].text is None and by_id[5].text == "" and by_id[4].score == "own", name
        if 1 in by_id:
            assert (by_id[1].score, by_id[1].kept_text, by_id[1].carried) == ("own", "a", "b"), name
        assert stage(spark, docs.where("false"), tiny).collect() == [], name
    assert counts["near duplicates"] == ["1", "3", "4", "5", "None"]
    assert counts["repeated passages"] == ["1", "1", "2", "3", "4", "5", "None"]
    assert counts["benchmark leaks"] == ["1", "1", "2", "3", "4", "5", "None"]
