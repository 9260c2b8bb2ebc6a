"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed tables, writes its layer
tables into a fresh folder under the session's shared work root (the checkpoint folder),
and returns what it stored, read back through Spark.  The building blocks live in
:mod:`claimlake.plans.layers`; these functions fix the inputs and the store.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.conform import conform_schema
from claimlake.operators.joins import skew_join
from claimlake.operators.quality import check_report, raise_for_report
from claimlake.plans import layers
from claimlake.plans.transactions import map_transactions, typed_claims, typed_contracts
from claimlake.sources import csv_files, feeds
from claimlake.sources.store import CatalogStore, PathStore, fresh_folder, work_root, write_sidecar
from claimlake.specs import (
    CLEAN_CLAIMS_TABLE,
    CLEAN_CONTRACTS_TABLE,
    CLEAN_LAYER,
    RAW_CLAIM_HEADER_ALIASES,
    RAW_CLAIMS_TABLE,
    RAW_CONTRACT_HEADER_ALIASES,
    RAW_CONTRACTS_TABLE,
    RAW_LAYER,
    SERVING_LAYER,
    TRANSACTIONS_TABLE,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine_CLAIM"
TRANSACTIONS_QUARANTINE = "quarantine_TRANSACTIONS"
REFRESH_CHECKS = "refresh_checks"


def _warn(report: dict) -> None:
    if not report["PASSED"]:
        log.warning(
            "check of %s on %s failed: %s rows, %s distinct keys, %s rows with NULL required",
            report.get("TABLE_NAME"), report.get("KEYS"), report["ROWS"], report["DISTINCT_KEYS"], report["NULL_REQUIRED"],
        )


# --- raw ------------------------------------------------------------------------------------


def land_raw_claims(spark: SparkSession, source_dir: str, store=None,
                    raise_on_failure: bool = False) -> DataFrame:
    """Land the delivered claim CSV files as the raw claims table and check its key.

    Files whose header lacks a raw claim column are rejected whole and listed in the
    ``rejected_CLAIM`` table.  The table is written before the check, as the layer rules
    require.
    """
    store = store or PathStore(fresh_folder(spark, "land-claims"))
    outcome = layers.land_raw(spark, feeds.claim_lines(spark, source_dir), RAW_CLAIMS_TABLE,
                              RAW_CLAIM_HEADER_ALIASES, store)
    _finish(outcome.report, raise_on_failure)
    return store.read(spark, RAW_LAYER, RAW_CLAIMS_TABLE.name)


def land_raw_contracts(spark: SparkSession, source_dir: str, store=None,
                       raise_on_failure: bool = False) -> DataFrame:
    """Land the delivered contract CSV files as the raw contracts table and check its key."""
    store = store or PathStore(fresh_folder(spark, "land-contracts"))
    outcome = layers.land_raw(spark, feeds.contract_lines(spark, source_dir), RAW_CONTRACTS_TABLE,
                              RAW_CONTRACT_HEADER_ALIASES, store)
    _finish(outcome.report, raise_on_failure)
    return store.read(spark, RAW_LAYER, RAW_CONTRACTS_TABLE.name)


def _finish(report: dict, raise_on_failure: bool) -> None:
    _warn(report)
    if raise_on_failure:
        raise_for_report(report)


# --- clean ----------------------------------------------------------------------------------


def clean_claims(spark: SparkSession, source_dir: str, store=None,
                 raise_on_failure: bool = False) -> DataFrame:
    """Type the landed claim feed into the clean claims table, write it, check its key."""
    store = store or PathStore(fresh_folder(spark, "clean-claims"))
    raw = feeds.claim_feed(spark, source_dir).drop("FEED_FILE", "RECEIVED_AT")
    spec = CLEAN_CLAIMS_TABLE
    store.write(layers.clean_table(raw, spec), CLEAN_LAYER, spec.name)
    stored = store.read(spark, CLEAN_LAYER, spec.name)
    _finish(check_report(stored, spec.keys, spec.required, spec.name), raise_on_failure)
    return stored


def clean_contracts(spark: SparkSession, source_dir: str, store=None,
                    raise_on_failure: bool = False) -> DataFrame:
    """Type the landed contract feed into the clean contracts table, write, check its key."""
    store = store or PathStore(fresh_folder(spark, "clean-contracts"))
    raw = feeds.contract_feed(spark, source_dir).drop("FEED_FILE", "RECEIVED_AT")
    spec = CLEAN_CONTRACTS_TABLE
    store.write(layers.clean_table(raw, spec), CLEAN_LAYER, spec.name)
    stored = store.read(spark, CLEAN_LAYER, spec.name)
    _finish(check_report(stored, spec.keys, spec.required, spec.name), raise_on_failure)
    return stored


# --- serving --------------------------------------------------------------------------------


def serving_transactions(spark: SparkSession, source_dir: str, store=None,
                         raise_on_failure: bool = False,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Map the typed feeds to transactions, check, and only then replace the stored table.

    On a failed check nothing is written (the stored table and sidecar stay as they
    were); with ``raise_on_failure`` the job then raises with the key and counts.  The
    rows returned are those the job writes when its checks pass.
    """
    store = store or PathStore(fresh_folder(spark, "serving"))
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    claims = typed_claims(feeds.claim_feed(spark, source_dir))
    contracts = typed_contracts(feeds.contract_feed(spark, source_dir))
    tx = layers.serving_table(claims, contracts, run_ts)
    outcome = layers.publish_serving(spark, tx, store)
    _finish(outcome.report, raise_on_failure)
    if outcome.report["PASSED"]:
        return store.read(spark, SERVING_LAYER, TRANSACTIONS_TABLE.name)
    return outcome.rows


# --- full refresh ---------------------------------------------------------------------------


def full_refresh(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Rebuild all five layer tables from the delivered CSV files; return the check report."""
    store = store or PathStore(fresh_folder(spark, "refresh"))
    result = layers.run_refresh(
        spark, feeds.claim_lines(spark, source_dir), feeds.contract_lines(spark, source_dir), store
    )
    return result.report(spark)


def full_refresh_catalog(spark: SparkSession, source_dir: str, catalog: str | None = None) -> DataFrame:
    """The full refresh into managed tables of the layer namespaces of ``catalog``."""
    root = fresh_folder(spark, "catalog")
    store = CatalogStore(catalog, location=f"{root}/warehouse", sidecar_base=f"{root}/sidecars")
    return full_refresh(spark, source_dir, store)


# --- quarantine -----------------------------------------------------------------------------


TYPED_CLAIM_COLUMNS = ["CONTRAT_ID", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE"]


def split_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed claims, quarantined raw rows with ``REASONS``).

    A row is quarantined when CLAIM_ID is NULL or a typed column had text that did not
    convert; reasons list the failing raw columns, CLAIM_ID first.
    """
    raw_names = [f"_raw_{c}" for c in TYPED_CLAIM_COLUMNS]
    with_raw = raw.select("*", *[F.col(c).alias(n) for c, n in zip(TYPED_CLAIM_COLUMNS, raw_names)])
    both = typed_claims(with_raw, keep=["FEED_FILE", "RECEIVED_AT", *raw_names])
    target = {"CONTRAT_ID": "CONTRACT_ID"}
    failures = [F.when(F.col("CLAIM_ID").isNull(), F.lit("CLAIM_ID"))] + [
        F.when(F.col(f"_raw_{c}").isNotNull() & F.col(target.get(c, c)).isNull(), F.lit(c))
        for c in TYPED_CLAIM_COLUMNS
    ]
    reasons = F.concat_ws(",", *failures)
    flagged = both.withColumn("REASONS", reasons)
    bad = flagged.where(F.col("REASONS") != "")
    good = flagged.where(F.col("REASONS") == "")
    quarantined = bad.select(
        "SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM",
        F.col("_raw_CONTRAT_ID").alias("CONTRAT_ID"), "CLAIM_TYPE",
        F.col("_raw_DATE_OF_LOSS").alias("DATE_OF_LOSS"), F.col("_raw_AMOUNT").alias("AMOUNT"),
        F.col("_raw_CREATION_DATE").alias("CREATION_DATE"), "FEED_FILE", "RECEIVED_AT", "REASONS",
    )
    clean = good.select(*[f.name for f in CLEAN_CLAIMS_TABLE.schema.fields])
    return clean, quarantined


def quarantine_bad_claims(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Write typable claims to the clean table and set the rest aside with reasons."""
    store = store or PathStore(fresh_folder(spark, "quarantine"))
    clean, quarantined = split_claims(feeds.claim_feed(spark, source_dir))
    store.write(conform_schema(clean, CLEAN_CLAIMS_TABLE.schema), CLEAN_LAYER, CLEAN_CLAIMS_TABLE.name)
    store.write(quarantined, CLEAN_LAYER, QUARANTINE_TABLE)
    return store.read(spark, CLEAN_LAYER, QUARANTINE_TABLE)


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per delivered file and failing column (a row counts once per reason)."""
    reasons = quarantined.select("FEED_FILE", F.explode(F.split("REASONS", ",")).alias("REASON"))
    return reasons.groupBy("FEED_FILE", "REASON").agg(F.count(F.lit(1)).cast("long").alias("ROWS"))


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many landed claim rows each delivered file sends to quarantine, per failing column,
    so typing failures can be traced back to the sending system."""
    _, quarantined = split_claims(feeds.claim_feed(spark, source_dir))
    return reason_counts(quarantined)


def split_transactions(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows that pass the serving check, quarantined rows with ``REASON``).

    Rows with NULL NSE_ID or TRANSACTION_TYPE are set aside, and so are all rows of a
    serving key (NULL equal to NULL) held by more than one row.  Key counts come from an
    aggregation and are joined back with a skew-aware, NULL-safe join.
    """
    keys = TRANSACTIONS_TABLE.keys
    counts = tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], "_n"
    )
    joined = skew_join(tx, counts, keys, [f"_k_{k}" for k in keys], "inner", null_safe=True)
    missing = [F.when(F.col(c).isNull(), F.lit(f"NULL {c}")) for c in TRANSACTIONS_TABLE.required]
    reason = F.concat_ws(",", *missing, F.when(F.col("_n") > 1, F.lit("DUPLICATE KEY")))
    flagged = joined.withColumn("REASON", reason)
    cols = [f.name for f in TRANSACTIONS_TABLE.schema.fields]
    kept = flagged.where(F.col("REASON") == "").select(*cols)
    quarantined = flagged.where(F.col("REASON") != "").select(*cols, "REASON")
    return kept, quarantined


def quarantine_refresh(spark: SparkSession, source_dir: str, store=None,
                       run_ts: _dt.datetime | None = None) -> DataFrame:
    """Refresh the serving table, setting aside rows that break its key or required
    columns; returns the kept rows as stored."""
    store = store or PathStore(fresh_folder(spark, "quarantine-refresh"))
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    claims = typed_claims(feeds.claim_feed(spark, source_dir))
    contracts = typed_contracts(feeds.contract_feed(spark, source_dir))
    return publish_kept(spark, map_transactions(claims, contracts, run_ts), store)


def publish_kept(spark: SparkSession, tx: DataFrame, store) -> DataFrame:
    """Store the transactions that pass the serving check and, apart, those that don't with
    their reason; returns the kept rows as stored.  The transactions are built once."""
    work_root(spark)
    kept, quarantined = split_transactions(tx.checkpoint(eager=True))
    store.write(quarantined, SERVING_LAYER, TRANSACTIONS_QUARANTINE)
    stored_q = store.read(spark, SERVING_LAYER, TRANSACTIONS_QUARANTINE)
    kept_table = conform_schema(kept, TRANSACTIONS_TABLE.schema)
    store.write(kept_table, SERVING_LAYER, TRANSACTIONS_TABLE.name)
    write_sidecar(spark, TRANSACTIONS_TABLE.schema,
                  store.sidecar_location(SERVING_LAYER, TRANSACTIONS_TABLE.name))
    stored = store.read(spark, SERVING_LAYER, TRANSACTIONS_TABLE.name)
    counts = {"kept": stored.count(), "quarantined": stored_q.count()}
    log.info("quarantine refresh: %(kept)s kept, %(quarantined)s quarantined", counts)
    return stored


# --- delivered folders ----------------------------------------------------------------------


def refresh_from_folders(spark: SparkSession, claim_folder: str, contract_folder: str, store,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Build all layer tables from two folders of delivered CSV files; returns the stored
    serving table.

    Every file is bound by its own header, and files that lack a column are listed, as in
    :func:`layers.land_raw`.  A failed key check on a raw or clean table is reported and
    doesn't stop the run; all four reports are stored as ``refresh_checks``.  Transactions that
    break the serving key or lack a required column go to quarantine.
    """
    store.prepare(spark, layers.LAYERS)
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    result = layers.RefreshResult([
        layers.land_raw(spark, csv_files.read_lines(spark, claim_folder), RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES, store),
        layers.land_raw(spark, csv_files.read_lines(spark, contract_folder), RAW_CONTRACTS_TABLE, RAW_CONTRACT_HEADER_ALIASES, store),
        layers.clean_stage(spark, RAW_CLAIMS_TABLE, CLEAN_CLAIMS_TABLE, store),
        layers.clean_stage(spark, RAW_CONTRACTS_TABLE, CLEAN_CONTRACTS_TABLE, store),
    ])
    for stage in result.stages:
        _warn(stage.report)
    store.write(result.report(spark), SERVING_LAYER, REFRESH_CHECKS)
    claims = store.read(spark, CLEAN_LAYER, CLEAN_CLAIMS_TABLE.name)
    contracts = store.read(spark, CLEAN_LAYER, CLEAN_CONTRACTS_TABLE.name)
    return publish_kept(spark, map_transactions(claims, contracts, run_ts), store)
