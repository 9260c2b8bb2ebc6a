"""Receipts for delivered claim lines: what became of each, and which of its values were lost.

A sender can match the receipts with the file it sent, since they name file and line.  The
outcome is that of a refresh from the same files.  It needs the number of transactions that
share a serving key, which is added up from counts, without building a transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.joins import skew_join
from claimlake.plans.jobs import TYPED_CLAIM_COLUMNS
from claimlake.plans.layers import clean_table, parse_raw
from claimlake.plans.transactions import contract_key_counts, typed_claims
from claimlake.sources import csv_lines, feeds
from claimlake.specs import (
    CLEAN_CONTRACTS_TABLE,
    RAW_CLAIM_HEADER_ALIASES,
    RAW_CLAIMS,
    RAW_CONTRACT_HEADER_ALIASES,
    RAW_CONTRACTS_TABLE,
)

RECEIPT = ["FILE_NAME", "LINE_NO", "OUTCOME", "LOST_VALUES"]


def _skipped(claim_lines: DataFrame) -> DataFrame:
    """Headers, blank lines and repeated headers."""
    text = csv_lines.clean_line("LINE")
    outcome = (
        F.when(F.col("LINE_NO") == F.col("_header_no"), "HEADER")
        .when(text == "", "BLANK")
        .when(text == F.col("_header"), "REPEATED_HEADER")
    )
    found = csv_lines.lines_beside_header(claim_lines).withColumn("OUTCOME", outcome).where("OUTCOME is not null")
    return found.select("FILE_NAME", "LINE_NO", "OUTCOME", F.lit(None).cast("string").alias("LOST_VALUES"))


def _lost_values() -> Column:
    """Raw columns whose text did not convert, of claims typed with their raw texts (``_raw_*``)."""
    typed = {"CONTRAT_ID": "CONTRACT_ID"}
    return F.concat_ws(",", *[
        F.when(F.col(f"_raw_{c}").isNotNull() & F.col(typed.get(c, c)).isNull(), c) for c in TYPED_CLAIM_COLUMNS
    ])


def line_receipts(claim_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """One receipt for each delivered claim line.

    ``OUTCOME`` is the first that applies: HEADER, BLANK, REPEATED_HEADER, FILE_REJECTED (the
    file lacks a column), ID_MISSING, KEY_REPEATED (several transactions share the serving key),
    ORPHAN (served without a contract) or SERVED.  ``LOST_VALUES`` lists what did not convert;
    it is NULL for lines that were never typed.
    """
    bound = csv_lines.bind_by_header(claim_lines, RAW_CLAIMS.names, RAW_CLAIM_HEADER_ALIASES)
    rejected = bound.where(F.size("_missing") > 0).select(
        "FILE_NAME", "LINE_NO", F.lit("FILE_REJECTED").alias("OUTCOME"), F.lit(None).cast("string").alias("LOST_VALUES")
    )
    raw = bound.where(F.size("_missing") == 0).select("*", *[F.col(c).alias(f"_raw_{c}") for c in TYPED_CLAIM_COLUMNS])
    claims = typed_claims(raw, keep=["FILE_NAME", "LINE_NO", *[f"_raw_{c}" for c in TYPED_CLAIM_COLUMNS]]).select(
        "FILE_NAME", "LINE_NO", "CLAIM_ID", F.col("CONTRACT_ID").alias("_named"), _lost_values().alias("LOST_VALUES")
    )
    contracts = clean_table(parse_raw(contract_lines, RAW_CONTRACTS_TABLE, RAW_CONTRACT_HEADER_ALIASES)[0], CLEAN_CONTRACTS_TABLE)
    matched = skew_join(claims, contract_key_counts(contracts), ["_named"], ["MATCH_ID"], "left")

    # The serving key is the contract and the digest of the claim id, so equal ids share it.
    with_id = matched.where("CLAIM_ID is not null")
    sharing = with_id.groupBy(F.col("CLAIM_ID").alias("_id"), F.col("MATCH_ID").alias("_held")).agg(
        F.sum(F.coalesce("MATCH_ROWS", F.lit(1))).alias("_sharing")
    )
    served = skew_join(with_id, sharing, ["CLAIM_ID", "MATCH_ID"], ["_id", "_held"], "inner", null_safe=True).withColumn(
        "OUTCOME", F.when(F.col("_sharing") > 1, "KEY_REPEATED").when(F.col("MATCH_ID").isNull(), "ORPHAN").otherwise("SERVED")
    )
    no_id = matched.where("CLAIM_ID is null").withColumn("OUTCOME", F.lit("ID_MISSING"))
    return _skipped(claim_lines).unionByName(rejected).unionByName(no_id.select(RECEIPT)).unionByName(served.select(RECEIPT))


def delivery_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every delivered claim line."""
    return line_receipts(feeds.claim_lines(spark, source_dir), feeds.contract_lines(spark, source_dir))
