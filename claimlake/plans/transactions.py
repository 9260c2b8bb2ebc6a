"""Typed claims and contracts, and their mapping to serving transactions.

The mapping is one lazy plan: scan -> type -> skew-aware left join -> project, with the
claim key digest as the plan's single Python step at the end.
Contracts are first reduced to one row per matchable key with its row count, so the join
is many-to-one; a claim that matches a key held by several contract rows is then repeated
once per row, which is what joining to the raw rows would give.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.mapping import (
    load_timestamp,
    source_system_id,
    source_system_tag,
    transaction_direction,
    transaction_type,
)
from claimlake.functions.md4 import md4_hex
from claimlake.operators.conform import cast_to_schema, repair_column_names
from claimlake.operators.joins import skew_join
from claimlake.sources import feeds
from claimlake.specs import (
    CLAIM_RENAMES,
    CLEAN_CLAIMS,
    CLEAN_CONTRACTS,
    CONTRACT_RENAMES,
    TRANSACTIONS,
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]


def typed_claims(claims: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Claims renamed and converted to the clean claim schema (plus ``keep`` columns)."""
    return cast_to_schema(repair_column_names(claims, CLAIM_RENAMES), CLEAN_CLAIMS, keep)


def typed_contracts(contracts: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Contracts renamed and converted to the clean contract schema (plus ``keep``)."""
    return cast_to_schema(
        repair_column_names(contracts, CONTRACT_RENAMES), CLEAN_CONTRACTS, keep
    )


def claim_feed_typed(spark: SparkSession, source_dir: str, keep: list[str] = ()) -> DataFrame:
    return typed_claims(feeds.claim_feed(spark, source_dir), keep)


def contract_feed_typed(spark: SparkSession, source_dir: str, keep: list[str] = ()) -> DataFrame:
    return typed_contracts(feeds.contract_feed(spark, source_dir), keep)


def contract_key_counts(contracts: DataFrame, system_aware: bool = False) -> DataFrame:
    """One row per matchable contract key with the number of contract rows holding it.

    Columns ``MATCH_ID`` (and ``MATCH_SYSTEM`` when ``system_aware``) and ``MATCH_ROWS``.
    Keys holding NULL can never match and are dropped here.
    """
    cols = [F.col("CONTRACT_ID").alias("MATCH_ID")]
    if system_aware:
        cols.append(F.col("SOURCE_SYSTEM").alias("MATCH_SYSTEM"))
    keyed = contracts.select(*cols)
    names = [c for c in keyed.columns]
    for n in names:
        keyed = keyed.where(F.col(n).isNotNull())
    return keyed.groupBy(*names).agg(F.count(F.lit(1)).cast("int").alias("MATCH_ROWS"))


def claim_side(claims: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Typed claims with the columns that a transaction is made of, apart from the contracts' names."""
    return claims.select(
        F.col("CLAIM_ID").alias("_CLAIM_ID"),
        F.col("CONTRACT_ID").alias("_CONTRACT_ID"),
        F.col("CONTRACT_SOURCE_SYSTEM").alias("_CONTRACT_SYSTEM"),
        F.col("CLAIM_TYPE").alias("_CLAIM_TYPE"),
        F.col("DATE_OF_LOSS").alias("_DATE_OF_LOSS"),
        F.col("AMOUNT").alias("_AMOUNT"),
        F.col("CREATION_DATE").alias("_CREATION_DATE"),
        *[F.col(c) for c in keep],
    )


def map_transactions(
    claims: DataFrame,
    contracts: DataFrame,
    run_ts: _dt.datetime | None = None,
    *,
    system_aware: bool = False,
    keep: list[str] = (),
    hot_fraction: float = 0.01,
    copy_index: bool = False,
    detect_hot: bool = True,
) -> DataFrame:
    """Map typed claims to transactions, left-joined to typed contracts.

    A claim matches every contract row with an equal ``CONTRACT_ID`` (and, when
    ``system_aware``, whose ``SOURCE_SYSTEM`` equals the claim's
    ``CONTRACT_SOURCE_SYSTEM``); NULL matches nothing; an unmatched claim gives one row
    with a NULL contract id.  Columns named in ``keep`` are carried from the claim;
    ``copy_index`` adds ``_COPY``, the position of a row among a claim's repeated matches.
    """
    left = claim_side(claims, keep)
    right = contract_key_counts(contracts, system_aware)
    left_on = ["_CONTRACT_ID"] + (["_CONTRACT_SYSTEM"] if system_aware else [])
    right_on = ["MATCH_ID"] + (["MATCH_SYSTEM"] if system_aware else [])
    joined = skew_join(left, right, left_on, right_on, "left", hot_fraction=hot_fraction,
                       detect=detect_hot)
    return matched_transactions(joined, run_ts, keep, copy_index)


def matched_transactions(joined: DataFrame, run_ts: _dt.datetime | None = None, keep: list[str] = (),
                         copy_index: bool = False) -> DataFrame:
    """Transactions of typed claims (columns as in :func:`map_transactions`, named ``_...``) that
    stand beside the contract id they match (``MATCH_ID``) and its number of rows (``MATCH_ROWS``)."""
    copies = F.posexplode(F.array_repeat(F.lit(1), F.coalesce(F.col("MATCH_ROWS"), F.lit(1))))
    repeated = joined.select("*", copies.alias("_COPY", "_one"))
    return repeated.select(
        source_system_tag().alias("CONTRACT_SOURCE_SYSTEM"),
        F.col("MATCH_ID").cast("long").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        source_system_id("_CLAIM_ID").alias("SOURCE_SYSTEM_ID"),
        transaction_type("_CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        transaction_direction("_CLAIM_ID").alias("TRANSACTION_DIRECTION"),
        F.col("_AMOUNT").alias("CONFORMED_VALUE"),
        F.col("_DATE_OF_LOSS").alias("BUSINESS_DATE"),
        F.col("_CREATION_DATE").alias("CREATION_DATE"),
        load_timestamp(run_ts).alias("SYSTEM_TIMESTAMP"),
        md4_hex("_CLAIM_ID").alias("NSE_ID"),
        *[F.col(c) for c in keep],
        *([F.col("_COPY")] if copy_index else []),
    )


def transactions_from_feeds(
    spark: SparkSession,
    source_dir: str,
    run_ts: _dt.datetime | None = None,
    system_aware: bool = False,
) -> DataFrame:
    """Transactions of every landed claim row against every landed contract row."""
    claims = claim_feed_typed(spark, source_dir)
    contracts = contract_feed_typed(spark, source_dir)
    return map_transactions(claims, contracts, run_ts, system_aware=system_aware)


def claim_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed claim as a typed transaction, tied to its contract where one exists.

    Nothing is written: the result is a lazy plan over the landed feeds.  Contract systems
    play no part in the match, so a claim naming the other system still finds its contract.
    """
    return transactions_from_feeds(spark, source_dir)


def system_aware_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose contract match also requires equal contract system text."""
    return transactions_from_feeds(spark, source_dir, system_aware=True)


def claim_digest_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate key (hex MD4 of the UTF-8 bytes) of every distinct landed claim id.

    Ids are deduplicated before hashing, so each digest is computed once per id.
    """
    ids = feeds.claim_feed(spark, source_dir).select("CLAIM_ID").where(F.col("CLAIM_ID").isNotNull())
    distinct_ids = ids.distinct()
    return distinct_ids.select("CLAIM_ID", md4_hex("CLAIM_ID").alias("NSE_ID"))
