"""A training corpus from raw documents, in stages that each write a table.

Documents are screened for toxicity, reduced to one of each group of near duplicates,
relieved of passages that others have, cleared of benchmark questions and mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.bitsets import bit_set, split_by_set
from claimlake.llm.decontamination import find_benchmark_items
from claimlake.llm.mixing import mix_sources
from claimlake.llm.passages import remove_repeated_passages
from claimlake.llm.quality_classifier import score_quality
from claimlake.llm.queries import held_out
from claimlake.llm.similarity import link_similar
from claimlake.llm.tables import stored
from claimlake.llm.toxicity import score_toxicity

TOXIC_SCORE = 0.5


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely not toxic.

    Empty and NULL texts are scored like any other, repeated rows alike.  All columns come back
    as they were, whatever their names; an empty table stays empty.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    rest = F.struct(*_others(docs)) if _others(docs) else F.lit(None)
    scored = score_toxicity(docs.select("doc_id", "text", rest.alias("_rest")), labels).where(F.col("score") < TOXIC_SCORE)
    return scored.select(*(F.col(c if c in ("doc_id", "text") else f"_rest.`{c}`").alias(c) for c in docs.columns))


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the ``doc_id``, or a number of its own for each row without one."""
    number = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 63) - 1))
    unnamed = stored(docs.where("doc_id is null").withColumn("_key", number), "documents-without-id")
    return docs.where("doc_id is not null").withColumn("_key", F.col("doc_id")).unionByName(unnamed)


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``_key`` is listed; only those that may be are moved."""
    keys, number = stored(keys.select("_key"), "dropped-documents"), F.xxhash64("_key")
    split = split_by_set(docs, number, bit_set(keys.select(number)))
    left = split.where("_held").join(keys, "_key", "left_anti")
    return split.where("not _held").unionByName(left.select(split.columns)).drop("_held", "_key")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One of all rows that share both ``doc_id`` and text."""
    number = F.xxhash64("doc_id")
    repeated = docs.groupBy(number.alias("number")).count().where("count > 1").select("number")
    split = split_by_set(docs, number, bit_set(repeated))
    once = split.where("_held").dropDuplicates(["doc_id", "text"])
    return split.where("not _held").unionByName(once).drop("_held")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles are 80 % alike.

    Rows that share ``doc_id`` and text count once.  Documents without words are like no other
    and stay, as do columns of any name but ``_key`` and ``_held``; an empty table stays empty.
    """
    docs = _with_keys(_without_repeats(docs))
    linked = link_similar(docs.select(F.col("_key").alias("doc_id"), "text"), shingle=5, percent=80)
    return _without(docs, linked.where("component_id <> doc_id").select(F.col("doc_id").alias("_key")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    Rows with one ``doc_id`` count as one document and each come back once.  NULL and empty
    texts stay.  ``n_chars``, where there is one, follows the text; other columns are kept.
    """
    cut = remove_repeated_passages(docs, carry=_others(docs))
    changed = F.col("n_removed") > 0
    columns = {c: F.col(f"carried.`{c}`") for c in _others(docs)} | {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.where(~changed | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")).select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    NULL and empty texts hold none, and repeated rows go or stay together.
    """
    docs = _with_keys(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_benchmark_items(docs.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    return _without(docs, leaks.select(F.col("doc_id").alias("_key")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How much of each document the corpus takes, with each source near its share and good
    text more likely."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return mix_sources(score_quality(docs, labels), quality="score")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
