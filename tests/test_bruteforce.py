"""Per-contract queries against straightforward single-machine recomputations."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from claimlake.functions.md4 import md4_digests
from claimlake.plans import reports, transactions


@pytest.fixture(scope="module")
def tx_rows(spark, data_root):
    source = os.path.join(data_root, "odd")
    return source, transactions.claim_transactions(spark, source).collect()


def test_claim_transactions_against_a_row_by_row_mapping(spark, tx_rows):
    source, rows = tx_rows
    claims = transactions.claim_feed_typed(spark, source).collect()
    counts = defaultdict(int)
    for k in transactions.contract_feed_typed(spark, source).collect():
        if k.CONTRACT_ID is not None:
            counts[k.CONTRACT_ID] += 1
    ids = sorted({c.CLAIM_ID for c in claims if c.CLAIM_ID is not None})
    digests = dict(zip(ids, md4_digests([i.encode("utf-8") for i in ids])))
    expected = []
    for c in claims:
        n = counts.get(c.CONTRACT_ID, 0) if c.CONTRACT_ID is not None else 0
        digest = digests.get(c.CLAIM_ID)
        for _ in range(max(n, 1)):
            expected.append((c.CONTRACT_ID if n else None, c.AMOUNT, c.DATE_OF_LOSS, digest))
    got = [(r.CONTRACT_SOURCE_SYSTEM_ID, r.CONFORMED_VALUE, r.BUSINESS_DATE, r.NSE_ID) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(rows) >= len(claims)


def test_running_totals(spark, tx_rows):
    source, rows = tx_rows
    got = reports.running_contract_totals(spark, source).collect()
    by_contract = defaultdict(list)
    for r in rows:
        if r.CONTRACT_SOURCE_SYSTEM_ID is not None:
            by_contract[r.CONTRACT_SOURCE_SYSTEM_ID].append(r)

    def order(r):
        return (r.BUSINESS_DATE is not None, r.BUSINESS_DATE or 0, r.NSE_ID is not None, (r.NSE_ID or "").encode())

    expected = []
    for cid, rs in by_contract.items():
        rs = sorted(rs, key=order)
        total, seen, i = Decimal(0), False, 0
        while i < len(rs):
            j = i
            while j < len(rs) and order(rs[j]) == order(rs[i]):
                if rs[j].CONFORMED_VALUE is not None:
                    total, seen = total + rs[j].CONFORMED_VALUE, True
                j += 1
            for r in rs[i:j]:
                expected.append((cid, r.NSE_ID, r.BUSINESS_DATE, r.CONFORMED_VALUE, total if seen else None))
            i = j
    got_rows = [(r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID, r.BUSINESS_DATE, r.CONFORMED_VALUE, r.RUNNING_VALUE) for r in got]
    assert sorted(got_rows, key=str) == sorted(expected, key=str)


def test_top_three_claims_per_contract(spark, tx_rows):
    source, rows = tx_rows
    triples = {(r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID, r.CONFORMED_VALUE) for r in rows
               if r.CONTRACT_SOURCE_SYSTEM_ID is not None and r.NSE_ID is not None and r.CONFORMED_VALUE is not None}
    values = defaultdict(set)
    for cid, _, v in triples:
        values[cid].add(v)
    rank = {cid: {v: i + 1 for i, v in enumerate(sorted(vs, reverse=True))} for cid, vs in values.items()}
    expected = {(cid, nse, v, rank[cid][v]) for cid, nse, v in triples if rank[cid][v] <= 3}
    got = {(r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID, r.CONFORMED_VALUE, r.VALUE_RANK)
           for r in reports.claim_rank_in_contract(spark, source).collect()}
    assert got == expected


def test_amount_outliers(spark, tx_rows):
    source, rows = tx_rows
    values = defaultdict(list)
    for r in rows:
        if r.CONTRACT_SOURCE_SYSTEM_ID is not None and r.CONFORMED_VALUE is not None:
            values[r.CONTRACT_SOURCE_SYSTEM_ID].append(r)
    expected = []
    for cid, rs in values.items():
        xs = [float(r.CONFORMED_VALUE) for r in rs]
        mean = sum(xs) / len(xs)
        sd = (sum((x - mean) ** 2 for x in xs) / len(xs)) ** 0.5
        if len(xs) < 5 or sd == 0:
            continue
        for r, x in zip(rs, xs):
            z = (x - mean) / sd
            if abs(z) > 3:
                expected.append((cid, r.NSE_ID, r.CONFORMED_VALUE, round(z, 6)))
    got = [(r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID, r.CONFORMED_VALUE, round(r.Z_SCORE, 6))
           for r in reports.amount_outliers(spark, source).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
