"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import quality_rules
from claimlake.llm.decontamination import find_benchmark_items
from claimlake.llm.html_text import extract_text
from claimlake.llm.license_scan import scan_licenses
from claimlake.llm.mixing import mix_sources
from claimlake.llm.passages import remove_repeated_passages
from claimlake.llm.quality_classifier import score_quality
from claimlake.llm.similarity import link_similar
from claimlake.llm.tables import stored
from claimlake.llm.toxicity import score_toxicity
from claimlake.llm.url_filter import judge_urls
from claimlake.llm.whitening import fit, identity_error, whiten

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out():
    """Whether a row's ``doc_id`` belongs to the fifth that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that aren't held out."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    return _scored(score_toxicity(_table(spark, source_dir, "documents"), labels), 0.5)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's component of documents that share 90 % of their three-word shingles."""
    return link_similar(_table(spark, source_dir, "documents"), shingle=3, percent=90)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_text(_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each web page's URL is allowed, by host and path rules and then by its words."""
    judged = judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    return quality_rules.ledger(_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failures",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good text, learned from the labels that aren't held out."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    return _scored(score_quality(_table(spark, source_dir, "documents"), labels), 0.3)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, good text more likely."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    return mix_sources(score_quality(_table(spark, source_dir, "documents"), labels), quality="score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have, as a digest."""
    cut = remove_repeated_passages(_table(spark, source_dir, "documents"))
    kept = F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice or text in the documents."""
    return scan_licenses(_table(spark, source_dir, "documents"))


#: Embeddings are whitened as whole numbers: so many steps to one, counted from this offset.
EMBEDDING_STEPS = 1024
EMBEDDING_OFFSET = 100_000
#: Entries beyond this size count as this large.
EMBEDDING_LIMIT = 1e9


def whitened_embeddings(spark: SparkSession, source_dir: str, components: int = 8) -> DataFrame:
    """Each embedding in every one of the ``components`` along which all embeddings vary most.

    Entries are first turned into whole numbers, so ``deviation``, the squared distance from
    the mean times the squared number of vectors, is exact (NULL beyond a long).  Embeddings
    that are NULL or hold NULL or non-finite entries are left out.
    """
    value = lambda c: F.greatest(F.lit(-EMBEDDING_LIMIT), F.least(F.lit(EMBEDDING_LIMIT), c.cast("double")))
    unusable = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(value(c) * EMBEDDING_STEPS) + EMBEDDING_OFFSET)
    table = _table(spark, source_dir, "embeddings").where(F.col("embedding").isNotNull() & ~unusable)
    vectors = stored(table.select("vec_id", whole.alias("x")), "embeddings")
    found = fit(vectors, "x", components)
    sums = F.array(*(F.lit(int(s)) for s in found.sums)).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.coalesce(x, F.lit(0)) * found.n - s)
    square = lambda total, d: F.try_add(total, F.try_multiply(d, d))
    explained = F.array(*(F.lit(float(e / found.total_variance)) for e in found.variances)).cast("array<double>")
    rows = whiten(vectors.withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), square)), "x", found)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, "x", found)).alias("identity_error"),
    )
