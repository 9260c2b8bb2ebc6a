"""Serving-key violations, the quarantine they lead to, and claim digests, counted in Python."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from claimlake.functions.md4 import md4_digests
from claimlake.plans import checks, jobs, transactions
from claimlake.sources import feeds
from claimlake.sources.store import PathStore
from claimlake.specs import SERVING_LAYER, TRANSACTIONS_TABLE

KEYS = TRANSACTIONS_TABLE.keys


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def built(spark, source):
    return [r.asDict() for r in transactions.claim_transactions(spark, source).drop("SYSTEM_TIMESTAMP").collect()]


def key(row):
    return tuple(row[k] for k in KEYS)


def test_violations_are_the_repeated_and_incomplete_keys(spark, source, built):
    counts = Counter(map(key, built))
    want = {k: n for k, n in counts.items() if n > 1 or k[-1] is None}
    got = {key(r): r.N_ROWS for r in checks.serving_key_violations(spark, source).collect()}
    assert got == want and want


def test_quarantine_splits_all_transactions(spark, source, built, tmp_folder):
    store = PathStore(tmp_folder)
    kept = jobs.quarantine_refresh(spark, source, store).drop("SYSTEM_TIMESTAMP")
    apart = store.read(spark, SERVING_LAYER, jobs.TRANSACTIONS_QUARANTINE)
    counts = Counter(map(key, built))
    good = [r for r in built if counts[key(r)] == 1 and r["NSE_ID"] is not None]
    order = lambda rows: sorted((tuple(r[c] for c in kept.columns) for r in rows), key=str)
    assert order(kept.collect()) == order(good)
    assert order(kept.collect() + apart.collect()) == order(built)
    for r in apart.collect():
        assert ("DUPLICATE KEY" in r.REASON) == (counts[key(r)] > 1) and ("NULL NSE_ID" in r.REASON) == (r.NSE_ID is None)


def test_digests_of_all_distinct_claim_ids(spark, source):
    ids = sorted({r.CLAIM_ID for r in feeds.claim_feed(spark, source).select("CLAIM_ID").collect()} - {None})
    got = {r.CLAIM_ID: r.NSE_ID for r in transactions.claim_digest_keys(spark, source).collect()}
    assert got == dict(zip(ids, md4_digests([i.encode() for i in ids])))
