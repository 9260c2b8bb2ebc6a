"""Layer stores, the refresh and its restart, the serving publish rule and the exports."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from claimlake.operators.conform import SchemaMismatchError, conform_schema
from claimlake.plans import jobs, layers
from claimlake.plans.transactions import TRANSACTION_COLUMNS, transactions_from_feeds
from claimlake.sources import feeds
from claimlake.sources.store import CatalogStore, PathStore, read_sidecar
from claimlake.specs import RAW_CLAIMS, SERVING_LAYER, TRANSACTIONS, TRANSACTIONS_TABLE

REPORT_TABLES = ["raw_claims", "raw_contracts", "clean_claims", "clean_contracts", "transactions"]


def test_conform_orders_drops_and_requires(spark):
    df = spark.createDataFrame([("x", "a", "b")], "EXTRA string, CLAIM_ID string, SOURCE_SYSTEM string")
    with pytest.raises(SchemaMismatchError):
        conform_schema(df, RAW_CLAIMS)
    full = spark.createDataFrame([tuple(f"v{i}" for i in range(9))],
                                 ", ".join(["EXTRA string"] + [f"{f.name} string" for f in reversed(RAW_CLAIMS.fields)]))
    out = conform_schema(full, RAW_CLAIMS)
    assert out.columns == [f.name for f in RAW_CLAIMS.fields]
    assert out.schema["CLAIM_ID"].metadata == {"primary_key": True}


def test_full_refresh_report_and_tables(spark, data_root, tmp_folder):
    source = os.path.join(data_root, "sf0.001")
    store = PathStore(tmp_folder)
    report = jobs.full_refresh(spark, source, store).collect()
    names = [r.TABLE_NAME for r in report]
    assert names == REPORT_TABLES[: len(names)]
    assert all(r.PASSED for r in report[:-1])
    if report[-1].PASSED and names[-1] == "transactions":
        sidecar = read_sidecar(spark, store.sidecar_location(SERVING_LAYER, TRANSACTIONS_TABLE.name))
        assert [(f.name, f.nullable) for f in sidecar.fields] == [(f.name, f.nullable) for f in TRANSACTIONS.fields]
        assert [f.name for f in sidecar.fields if f.metadata.get("primary_key")] == TRANSACTIONS_TABLE.keys
    raw = store.read(spark, "10_raw", "raw_CLAIM")
    assert raw.schema["CONTRAT_ID"].metadata == {"primary_key": True}


def test_resume_reuses_finished_stages(spark, data_root, tmp_folder):
    source = os.path.join(data_root, "sf0.001")
    store = PathStore(tmp_folder)
    log = layers.StageLog(spark, store.base)
    claim_lines, contract_lines = feeds.claim_lines(spark, source), feeds.contract_lines(spark, source)
    with pytest.raises(layers.RefreshStopped):
        layers.run_refresh(spark, claim_lines, contract_lines, store, log=log, stop_after="clean_claims")
    resumed = layers.run_refresh(spark, claim_lines, contract_lines, store, log=log, resume=True)
    assert [s.reused for s in resumed.stages][:3] == [True, True, True]
    fresh = jobs.full_refresh(spark, source, PathStore(tmp_folder + "-fresh")).collect()
    assert [tuple(r) for r in resumed.report(spark).collect()] == [tuple(r) for r in fresh]


def test_failed_serving_check_keeps_the_old_table(spark, tmp_folder):
    store = PathStore(tmp_folder)
    good = spark.createDataFrame(
        [("Europe 3", 1, 1, "Private", None, None, None, None, None, "k1")], TRANSACTIONS)
    assert layers.publish_serving(spark, good, store).report["PASSED"]
    bad = spark.createDataFrame(
        [("Europe 3", 2, 1, "Private", None, None, None, None, None, "k2"),
         ("Europe 3", 2, 1, "Private", None, None, None, None, None, "k2")], TRANSACTIONS)
    outcome = layers.publish_serving(spark, bad, store)
    assert not outcome.report["PASSED"]
    assert (outcome.report["ROWS"], outcome.report["DISTINCT_KEYS"]) == (2, 1)
    assert [r.NSE_ID for r in store.read(spark, SERVING_LAYER, "TRANSACTIONS").collect()] == ["k1"]


def test_catalog_store_round_trip(spark, tmp_folder):
    store = CatalogStore(location=f"{tmp_folder}/wh", sidecar_base=f"{tmp_folder}/sc")
    store.prepare(spark, ["10_raw"])
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    store.write(df, "10_raw", "probe_table")
    store.write(df.union(df), "10_raw", "probe_table")
    assert store.read(spark, "10_raw", "probe_table").count() == 2


def test_store_modes(tmp_folder):
    from claimlake.sources.store import make_store

    assert isinstance(make_store(" Local ", base=tmp_folder), PathStore)
    assert isinstance(make_store("CATALOG", base=tmp_folder), CatalogStore)
    with pytest.raises(ValueError):
        make_store("elsewhere")


def test_serving_rows_equal_claim_transactions(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    served = jobs.serving_transactions(spark, source)
    cols = [c for c in TRANSACTION_COLUMNS if c != "SYSTEM_TIMESTAMP"]
    tx = transactions_from_feeds(spark, source)
    assert sorted(map(tuple, served.select(*cols).collect()), key=str) == sorted(
        map(tuple, tx.select(*cols).collect()), key=str)


def test_catalog_refresh_reports_and_stores_the_same_rows(spark, data_root, tmp_folder):
    source = os.path.join(data_root, "sf0.001")
    folders = PathStore(tmp_folder + "-path")
    catalog = CatalogStore(location=f"{tmp_folder}/wh", sidecar_base=f"{tmp_folder}/sc")
    by_path = [tuple(r) for r in jobs.full_refresh(spark, source, folders).collect()]
    by_catalog = [tuple(r) for r in jobs.full_refresh(spark, source, catalog).collect()]
    assert by_path == by_catalog
    for layer, table in (("10_raw", "raw_CLAIM"), ("20_clean", "clean_CONTRACT")):
        a = sorted(map(tuple, folders.read(spark, layer, table).collect()), key=str)
        b = sorted(map(tuple, catalog.read(spark, layer, table).collect()), key=str)
        assert a == b
