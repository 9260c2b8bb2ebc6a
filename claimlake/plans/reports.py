"""Business reports over transactions, claims and contracts.

Every report is an aggregation-first plan.  Where a report needs per-contract order (running
totals, top claims, z-scores), it is split so that no single task ever holds all rows of
one contract: totals are computed by partial aggregation, windows run over bounded
sub-groups, and results are joined back with :func:`claimlake.operators.joins.skew_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.typing import parse_decimal
from claimlake.operators.joins import default_buckets, skew_join
from claimlake.plans.transactions import (
    claim_feed_typed,
    contract_feed_typed,
    transactions_from_feeds,
)
from claimlake.sources import feeds
from claimlake.sources.store import work_root
from claimlake.specs import SUM_MONEY


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder.

    Used where a plan is read more than once (a frequent-key pass and then the join), so
    the transactions are computed once and the lineage is cut; callers project to the
    columns they need first, since a checkpoint stores every column it is given.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_MONEY)


def utc_date(ts: F.Column | str) -> F.Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


# --- totals -----------------------------------------------------------------------------


def control_totals(tx: DataFrame) -> DataFrame:
    """Row, NULL-value and orphan counts and value sum per type and direction."""
    return tx.groupBy("TRANSACTION_TYPE", "TRANSACTION_DIRECTION").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("CONFORMED_VALUE").isNull()).alias("NULL_VALUES"),
        F.count_if(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNull()).alias("ORPHANS"),
        _money_sum("CONFORMED_VALUE").alias("VALUE_SUM"),
    )


def transaction_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of all transactions by type and direction."""
    return control_totals(transactions_from_feeds(spark, source_dir))


def contract_summary(tx: DataFrame) -> DataFrame:
    """Rows, distinct claims, total value and loss-date range per matched contract."""
    return (
        tx.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull())
        .groupBy("CONTRACT_SOURCE_SYSTEM_ID")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct("NSE_ID").alias("DISTINCT_CLAIMS"),
            _money_sum("CONFORMED_VALUE").alias("TOTAL_VALUE"),
            F.min("BUSINESS_DATE").alias("FIRST_LOSS"),
            F.max("BUSINESS_DATE").alias("LAST_LOSS"),
        )
    )


def contract_claim_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-contract claim summary of all transactions."""
    return contract_summary(transactions_from_feeds(spark, source_dir))


def top_contracts(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` contracts with the largest total value, ranked 1..k (ties: smaller id)."""
    totals = (
        tx.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull())
        .groupBy("CONTRACT_SOURCE_SYSTEM_ID")
        .agg(_money_sum("CONFORMED_VALUE").alias("TOTAL_VALUE"))
        .where(F.col("TOTAL_VALUE").isNotNull())
    )
    order = [F.col("TOTAL_VALUE").desc(), F.col("CONTRACT_SOURCE_SYSTEM_ID").asc()]
    # limit after a sort plans as a per-partition top-k merged on one task: k rows at most.
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("RANK"),
        "CONTRACT_SOURCE_SYSTEM_ID",
        "TOTAL_VALUE",
    )


def top_contracts_by_value(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` contracts by total conformed claim value."""
    return top_contracts(transactions_from_feeds(spark, source_dir), k)


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Monthly counts and value sums per type, with a running sum over months."""
    monthly = (
        tx.where(F.col("BUSINESS_DATE").isNotNull())
        .groupBy(F.trunc("BUSINESS_DATE", "month").alias("LOSS_MONTH"), "TRANSACTION_TYPE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.coalesce(F.sum("CONFORMED_VALUE"), F.lit(0)).cast(SUM_MONEY).alias("VALUE_SUM"),
        )
    )
    # One window row per month and type: the window input is bounded by the calendar.
    w = Window.partitionBy("TRANSACTION_TYPE").orderBy("LOSS_MONTH").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "LOSS_MONTH",
        "TRANSACTION_TYPE",
        "ROWS",
        "VALUE_SUM",
        F.sum("VALUE_SUM").over(w).cast(SUM_MONEY).alias("RUNNING_SUM"),
    )


def monthly_loss_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly loss trend of all transactions."""
    return monthly_trend(transactions_from_feeds(spark, source_dir))


def yearly_pivot(tx: DataFrame) -> DataFrame:
    """Value sums by loss year, one column per transaction type."""
    labels = {"Private": "PRIVATE", "Corporate": "CORPORATE", "Unknown": "UNKNOWN"}
    pivoted = (
        tx.where(F.col("BUSINESS_DATE").isNotNull())
        .groupBy(F.year("BUSINESS_DATE").cast("int").alias("LOSS_YEAR"))
        .pivot("TRANSACTION_TYPE", list(labels))
        .agg(F.sum("CONFORMED_VALUE"))
    )
    return pivoted.select(
        "LOSS_YEAR", *[F.col(k).cast(SUM_MONEY).alias(v) for k, v in labels.items()]
    )


def yearly_type_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly value pivot of all transactions by type."""
    return yearly_pivot(transactions_from_feeds(spark, source_dir))


def rollup_by_direction(tx: DataFrame) -> DataFrame:
    """Counts and sums per (direction, type), per direction, and in total."""
    rolled = tx.rollup("TRANSACTION_DIRECTION", "TRANSACTION_TYPE").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("ROWS"),
        _money_sum("CONFORMED_VALUE").alias("VALUE_SUM"),
    )
    level = (
        F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "direction").otherwise("total")
    )
    return rolled.select(
        level.alias("LEVEL"), "TRANSACTION_DIRECTION", "TRANSACTION_TYPE", "ROWS", "VALUE_SUM"
    )


def direction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction/type roll-up of all transactions."""
    return rollup_by_direction(transactions_from_feeds(spark, source_dir))


def lag_stats(tx: DataFrame) -> DataFrame:
    """Days from loss to creation per type: count, min, max, mean and exact median."""
    lag = F.datediff(utc_date("CREATION_DATE"), F.col("BUSINESS_DATE"))
    lags = tx.select("TRANSACTION_TYPE", lag.alias("LAG")).where(F.col("LAG").isNotNull())
    # The exact median keeps one counter per distinct lag value, and lags are bounded by
    # the calendar, so its state stays small however many rows a type has.
    return lags.groupBy("TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min("LAG").cast("int").alias("MIN_LAG"),
        F.max("LAG").cast("int").alias("MAX_LAG"),
        F.avg("LAG").cast("double").alias("AVG_LAG"),
        F.percentile("LAG", 0.5).cast("double").alias("MEDIAN_LAG"),
    )


def reporting_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss-to-creation delay statistics of all transactions."""
    return lag_stats(transactions_from_feeds(spark, source_dir))


# --- per-contract order -----------------------------------------------------------------


def running_totals(tx: DataFrame) -> DataFrame:
    """Running value per contract in (loss date, claim key) order, peers sharing a value.

    Computed without a window over a whole contract: rows are collapsed per
    (contract, date, key), bucketed by date and the key's first two hex digits (an order-
    preserving split), bucket totals are prefix-summed per contract over a bounded number
    of buckets, and each collapsed key adds the running sum inside its bucket.  The
    result is joined back to every input row with a skew-aware join.
    """
    rows = tx.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull()).select(
        "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "BUSINESS_DATE", "CONFORMED_VALUE"
    )
    cid, nse, day = "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "BUSINESS_DATE"
    keyed = rows.groupBy(cid, day, nse).agg(F.sum("CONFORMED_VALUE").alias("_ksum"))
    keyed = keyed.withColumn("_bucket", F.substring(nse, 1, 2))
    buckets = keyed.groupBy(cid, day, "_bucket").agg(F.sum("_ksum").alias("_bsum"))
    before = Window.partitionBy(cid).orderBy(
        F.col(day).asc_nulls_first(), F.col("_bucket").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(cid, day, "_bucket", F.sum("_bsum").over(before).alias("_prev"))
    within = Window.partitionBy(cid, day, "_bucket").orderBy(
        F.col(nse).asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = keyed.select(cid, day, nse, "_bucket", F.sum("_ksum").over(within).alias("_within"))
    b = buckets.alias("b")
    k = keyed.alias("k")
    cond = (
        (F.col(f"k.{cid}") == F.col(f"b.{cid}"))
        & F.col(f"k.{day}").eqNullSafe(F.col(f"b.{day}"))
        & F.col("k._bucket").eqNullSafe(F.col("b._bucket"))
    )
    running = k.join(b, cond, "inner").select(
        F.col(f"k.{cid}").alias("_cid"),
        F.col(f"k.{day}").alias("_day"),
        F.col(f"k.{nse}").alias("_nse"),
        F.when(
            F.col("b._prev").isNull() & F.col("k._within").isNull(), F.lit(None)
        ).otherwise(
            F.coalesce(F.col("b._prev"), F.lit(0)) + F.coalesce(F.col("k._within"), F.lit(0))
        ).cast(SUM_MONEY).alias("RUNNING_VALUE"),
    )
    joined = skew_join(
        rows, running, [cid, day, nse], ["_cid", "_day", "_nse"], "inner", null_safe=True
    )
    return joined.select(cid, nse, day, "CONFORMED_VALUE", "RUNNING_VALUE")


def running_contract_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running contract value in loss-date order for every matched transaction."""
    tx = transactions_from_feeds(spark, source_dir).select(
        "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "BUSINESS_DATE", "CONFORMED_VALUE"
    )
    return running_totals(materialized(tx))


def top_claims_per_contract(tx: DataFrame, n: int = 3) -> DataFrame:
    """Claims holding one of each contract's ``n`` largest distinct values (dense rank).

    Two-phase top-n: values are split by a hash salt, each (contract, salt) keeps its own
    top ``n`` distinct values, and the contract's top ``n`` is taken from those few
    candidates, so no window sees a whole contract.
    """
    cid, nse, val = "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "CONFORMED_VALUE"
    triples = (
        tx.where(F.col(cid).isNotNull() & F.col(nse).isNotNull() & F.col(val).isNotNull())
        .select(cid, nse, val)
        .distinct()
    )
    buckets = default_buckets(tx)
    values = triples.select(cid, val).distinct().withColumn(
        "_salt", F.pmod(F.xxhash64(val), F.lit(buckets))
    )
    local = Window.partitionBy(cid, "_salt").orderBy(F.col(val).desc())
    candidates = values.withColumn("_r", F.dense_rank().over(local)).where(F.col("_r") <= n)
    overall = Window.partitionBy(cid).orderBy(F.col(val).desc())
    top = candidates.select(
        F.col(cid).alias("_cid"),
        F.col(val).alias("_val"),
        F.dense_rank().over(overall).cast("int").alias("VALUE_RANK"),
    ).where(F.col("VALUE_RANK") <= n)
    joined = skew_join(triples, top, [cid, val], ["_cid", "_val"], "inner")
    return joined.select(cid, nse, val, "VALUE_RANK")


def claim_rank_in_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contract's three largest claims by conformed value."""
    tx = transactions_from_feeds(spark, source_dir).select(
        "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "CONFORMED_VALUE"
    )
    return top_claims_per_contract(materialized(tx), 3)


def outliers(tx: DataFrame, threshold: float = 3.0, min_rows: int = 5) -> DataFrame:
    """Rows whose value lies more than ``threshold`` population deviations from the
    contract mean; contracts with fewer than ``min_rows`` values or no spread are skipped."""
    cid, val = "CONTRACT_SOURCE_SYSTEM_ID", "CONFORMED_VALUE"
    rows = tx.where(F.col(cid).isNotNull() & F.col(val).isNotNull()).select(cid, "NSE_ID", val)
    x = F.col(val).cast("double")
    stats = (
        rows.groupBy(cid)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(x).alias("_mean"),
            F.stddev_pop(x).alias("_sd"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
        .select(F.col(cid).alias("_cid"), "_mean", "_sd")
    )
    joined = skew_join(rows, stats, [cid], ["_cid"], "inner")
    z = (F.col(val).cast("double") - F.col("_mean")) / F.col("_sd")
    return joined.select(cid, "NSE_ID", val, z.alias("Z_SCORE")).where(
        F.abs(F.col("Z_SCORE")) > threshold
    )


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims more than three standard deviations from their contract's mean value."""
    tx = transactions_from_feeds(spark, source_dir).select(
        "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "CONFORMED_VALUE"
    )
    return outliers(materialized(tx))


# --- claims against contracts -----------------------------------------------------------


def type_exposure(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Matched pairs and claim value per delivered contract type.

    Both sides are collapsed per contract id first (claims: rows, value sum, valued rows;
    contracts: rows per type), so the join is between two aggregates and the fleet
    contract costs one row on each side.
    """
    c = claims.where(F.col("CONTRACT_ID").isNotNull()).groupBy(
        F.col("CONTRACT_ID").alias("_id")
    ).agg(
        F.count(F.lit(1)).alias("_claims"),
        F.sum("AMOUNT").alias("_sum"),
    )
    k = contracts.where(F.col("CONTRACT_ID").isNotNull()).groupBy(
        F.col("CONTRACT_ID").alias("_kid"), "CONTRACT_TYPE"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = c.join(k, F.col("_id") == F.col("_kid"), "inner")
    return pairs.groupBy("CONTRACT_TYPE").agg(
        F.sum(F.col("_claims") * F.col("_rows")).cast("long").alias("PAIRS"),
        F.sum(F.col("_sum") * F.col("_rows")).cast(SUM_MONEY).alias("VALUE_SUM"),
    )


def contract_type_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched claim value by the matched contract's delivered type."""
    claims = claim_feed_typed(spark, source_dir)
    contracts = contract_feed_typed(spark, source_dir)
    return type_exposure(claims, contracts)


def system_matrix(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claim rows per (claims system, named contract system) and how many match."""
    per = claims.groupBy("SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ids = contracts.where(F.col("CONTRACT_ID").isNotNull()).select(
        F.col("CONTRACT_ID").alias("_kid")
    ).distinct().withColumn("_hit", F.lit(1))
    flagged = per.join(ids, per["CONTRACT_ID"] == ids["_kid"], "left")
    return flagged.groupBy("SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM").agg(
        F.sum("_n").cast("long").alias("ROWS"),
        F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("MATCHED"),
    )


def source_system_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tab of claims by claims system and named contract system."""
    return system_matrix(claim_feed_typed(spark, source_dir), contract_feed_typed(spark, source_dir))


def layer_totals(claims_raw: DataFrame, tx: DataFrame) -> DataFrame:
    """Row counts, missing amounts and amount sums in the raw, clean and serving layers."""
    typed_amount = claims_raw.select(
        F.col("AMOUNT").alias("_raw"),
        parse_decimal("AMOUNT").alias("_typed"),
    )
    first = typed_amount.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_raw").isNull()).alias("_raw_nulls"),
        F.count_if(F.col("_typed").isNull()).alias("_typed_nulls"),
        F.sum("_typed").cast(SUM_MONEY).alias("_typed_sum"),
    )
    raw = first.select(
        F.lit("raw").alias("LAYER"),
        F.col("_rows").alias("ROWS"),
        F.col("_raw_nulls").alias("NULL_AMOUNTS"),
        F.lit(None).cast(SUM_MONEY).alias("AMOUNT_SUM"),
    )
    clean = first.select(
        F.lit("clean").alias("LAYER"),
        F.col("_rows").alias("ROWS"),
        F.col("_typed_nulls").alias("NULL_AMOUNTS"),
        F.col("_typed_sum").alias("AMOUNT_SUM"),
    )
    serving = tx.agg(
        F.lit("serving").alias("LAYER"),
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("CONFORMED_VALUE").isNull()).alias("NULL_AMOUNTS"),
        _money_sum("CONFORMED_VALUE").alias("AMOUNT_SUM"),
    )
    return raw.unionByName(clean).unionByName(serving)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile claim counts and amounts across raw, clean and serving layers."""
    claims_raw = feeds.claim_feed(spark, source_dir)
    return layer_totals(claims_raw, transactions_from_feeds(spark, source_dir))

