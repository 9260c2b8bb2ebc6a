"""Approximate answers in bounded memory, and stratified audit samples.

Sketches are Spark's mergeable aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so partial sketches are built
per task and merged, whatever the skew.  Frequent contracts are found with the bounded
frequent-items summary and then counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.plans.transactions import (
    contract_feed_typed,
    map_transactions,
    transactions_from_feeds,
    typed_claims,
)
from claimlake.plans.reports import materialized
from claimlake.sources import feeds


def distinct_claims_estimate(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL claim keys per transaction type (relative SD ``rsd``)."""
    return tx.groupBy("TRANSACTION_TYPE").agg(
        F.approx_count_distinct("NSE_ID", rsd).cast("double").alias("ESTIMATE")
    )


def approx_distinct_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct claims per transaction type."""
    return distinct_claims_estimate(transactions_from_feeds(spark, source_dir))


def value_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of value per transaction type.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx(
        F.col("CONFORMED_VALUE").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        tx.where(F.col("CONFORMED_VALUE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(q.alias("_q"))
        .select(
            "TRANSACTION_TYPE",
            F.col("_q")[0].alias("P50"),
            F.col("_q")[1].alias("P90"),
            F.col("_q")[2].alias("P99"),
        )
    )


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate value quantiles per transaction type."""
    return value_quantiles(transactions_from_feeds(spark, source_dir))


def heavy_contracts(tx: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Contracts holding at least ``share`` of all rows, with their row counts.

    Pass one keeps a frequent-items summary of at most ``1 / (share * slack)`` counters per
    task; it returns every contract above ``share * slack`` (and maybe a few others).
    Pass two counts just those candidates and all rows, in one aggregation, and keeps the
    candidates at or above ``share``.
    """
    cid = "CONTRACT_SOURCE_SYSTEM_ID"
    summary = tx.where(F.col(cid).isNotNull()).select(cid).stat.freqItems([cid], share * slack)
    candidates = [v for v in summary.collect()[0][0] if v is not None]
    bucket = (
        F.when(F.col(cid).isin(candidates), F.col(cid)) if candidates else F.lit(None).cast("long")
    )
    counts = tx.groupBy(bucket.alias(cid)).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    # The grouped result holds at most len(candidates) + 1 rows, so the global window is tiny.
    return (
        counts.select(cid, "_n", total.alias("_total"))
        .where(F.col(cid).isNotNull() & (F.col("_n") >= F.col("_total") * share))
        .select(cid, F.col("_n").cast("double").alias("EST_ROWS"))
    )


def approx_heavy_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts carrying at least one percent of all transaction rows."""
    tx = transactions_from_feeds(spark, source_dir).select("CONTRACT_SOURCE_SYSTEM_ID")
    return heavy_contracts(materialized(tx))


def stratified_sample(
    rows: DataFrame,
    strata: list[str],
    per_stratum: int,
    seed: int,
    token_cols: list[str],
) -> DataFrame:
    """Exactly ``min(per_stratum, n)`` rows per stratum, uniform without replacement.

    Each row gets a seeded pseudo-random key from ``token_cols`` (which must tell every
    row apart, copies included).  The sample is the ``per_stratum`` smallest keys of each
    stratum.  Rather than ranking whole strata, a per-stratum cut-off on the key is chosen
    from the stratum sizes so that a little more than ``per_stratum`` rows fall below it;
    only those candidates are ranked.  A stratum that falls short gets a wider cut-off on
    the next round, in the end the whole stratum, so the size is always exact.
    """
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in token_cols]).cast("double") + 2.0**63) / 2.0**64
    keyed = rows.withColumn("_u", u)
    sizes = {
        tuple(r[s] for s in strata): r["_n"]
        for r in keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n")).collect()
    }
    k = per_stratum
    margin = 10 * math.sqrt(k) + 10
    cut = {key: min(1.0, (k + margin) / n) if n else 1.0 for key, n in sizes.items()}
    while True:
        cut_rows = [(*key, float(c)) for key, c in cut.items()]
        cuts = rows.sparkSession.createDataFrame(
            cut_rows, [*[f"_s{i}" for i in range(len(strata))], "_cut"]
        )
        match = None
        for i, s in enumerate(strata):
            cond = keyed[s].eqNullSafe(cuts[f"_s{i}"])
            match = cond if match is None else match & cond
        # The cut-off table has one row per stratum (a handful), so it is broadcast.
        candidates = keyed.join(F.broadcast(cuts), match, "inner").where(F.col("_u") < F.col("_cut"))
        counted = {
            tuple(r[s] for s in strata): r["_n"]
            for r in candidates.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n")).collect()
        }
        short = [
            key for key, n in sizes.items()
            if counted.get(key, 0) < min(k, n) and cut[key] < 1.0
        ]
        if not short:
            break
        for key in short:
            cut[key] = min(1.0, cut[key] * 4)
    w = Window.partitionBy(*strata).orderBy("_u", *token_cols)
    ranked = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.select(*rows.columns)


def claim_feed_typed_with_token(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed claims with ``_ROW_TOKEN``: a hash of the row and, for equal rows, their number.

    However the files are read, the same rows have the same tokens."""
    raw = feeds.claim_feed(spark, source_dir)
    equal_rows = Window.partitionBy(*raw.columns).orderBy(F.lit(1))
    raw = raw.withColumn("_ROW_TOKEN", F.xxhash64(*raw.columns, F.row_number().over(equal_rows)))
    return typed_claims(raw, keep=["_ROW_TOKEN"])


def sampled_claim_audit(spark: SparkSession, source_dir: str, per_stratum: int = 50,
                        seed: int = 20240101) -> DataFrame:
    """Stratified audit sample of transactions: ``per_stratum`` per type and direction."""
    claims = claim_feed_typed_with_token(spark, source_dir)
    contracts = contract_feed_typed(spark, source_dir)
    tx = materialized(map_transactions(claims, contracts, keep=["_ROW_TOKEN"], copy_index=True))
    sample = stratified_sample(
        tx, ["TRANSACTION_TYPE", "TRANSACTION_DIRECTION"], per_stratum, seed, ["_ROW_TOKEN", "_COPY"]
    )
    return sample.drop("_ROW_TOKEN", "_COPY")
