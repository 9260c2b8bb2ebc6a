"""Mapping claims to transactions: the worked sample, matching rules and key checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlake.functions.md4 import md4_digests
from claimlake.operators.joins import skew_join
from claimlake.operators.quality import KeyCheckError, assert_key_unique, declared_keys, key_report
from claimlake.plans.transactions import map_transactions, typed_claims, typed_contracts
from claimlake.specs import RAW_CLAIMS, RAW_CONTRACTS

# Feed rows made up for the tests, one for each case of the mapping.
CONTRACTS = [
    ("Contract_SR_Europa_4", "500000011", "Direct", "01.03.2018", "28.02.2023", "05.02.2018 08:15"),
    ("Contract_SR_Europa_3", "500000012", None, "15.06.2019", "01.01.2099", "01.06.2019 16:30"),
]
CLAIMS = [
    # A corporate claim and its contract in the system that it names.
    ("Claim_SR_Europa_3", "CL_1001", "Contract_SR_Europa_3", "500000012", "2", "20.07.2020", "120.5", "21.07.2020 09:00"),
    # A private reinsurance claim that names another system than its contract's.
    ("Claim_SR_Europa_3", "RX_1002", "Contract_SR_Europa_3", "500000011", "1", "03.04.2019", "-75", "04.04.2019 10:10"),
    # No type, and a prefix without a direction.
    ("Claim_SR_Europa_3", "CX_1003", "Contract_SR_Europa_4", "500000011", None, "29.02.2020", "8000.12345", "01.03.2020 23:59"),
    # No such contract.
    ("Claim_SR_Europa_3", "U_1004", "Contract_SR_Europa_3", "599999999", "1", "31.12.2021", "0", "02.01.2022 00:00"),
]
EXPECTED = [
    (500000012, 1001, "Corporate", "COINSURANCE", "120.50000", "2020-07-20", "2020-07-21 09:00:00"),
    (500000011, 1002, "Private", "REINSURANCE", "-75.00000", "2019-04-03", "2019-04-04 10:10:00"),
    (500000011, 1003, "Unknown", None, "8000.12345", "2020-02-29", "2020-03-01 23:59:00"),
    (None, 1004, "Private", None, "0.00000", "2021-12-31", "2022-01-02 00:00:00"),
]


def _sample(spark):
    claims = spark.createDataFrame(CLAIMS, RAW_CLAIMS)
    contracts = spark.createDataFrame(CONTRACTS, RAW_CONTRACTS)
    return typed_claims(claims), typed_contracts(contracts)


def _rows(df):
    out = []
    for r in df.collect():
        out.append((
            r.CONTRACT_SOURCE_SYSTEM_ID, r.SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE, r.TRANSACTION_DIRECTION,
            str(r.CONFORMED_VALUE), r.BUSINESS_DATE.isoformat(), r.CREATION_DATE.strftime("%Y-%m-%d %H:%M:%S"),
        ))
    return sorted(out, key=str)


def test_each_case_gives_its_expected_row(spark):
    claims, contracts = _sample(spark)
    run_ts = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    tx = map_transactions(claims, contracts, run_ts)
    assert _rows(tx) == sorted(EXPECTED, key=str)
    assert {r.CONTRACT_SOURCE_SYSTEM for r in tx.collect()} == {"Europe 3"}
    assert {r.NSE_ID for r in tx.collect()} == set(md4_digests([c[1].encode() for c in CLAIMS]))
    assert {r.SYSTEM_TIMESTAMP for r in tx.collect()} == {dt.datetime(2024, 5, 1, 12, 0)}


def test_salted_plan_gives_the_same_rows(spark):
    claims, contracts = _sample(spark)
    plain = map_transactions(claims, contracts, hot_fraction=0.99)
    salted = map_transactions(claims, contracts, hot_fraction=0.0001)
    assert _rows(plain) == _rows(salted)


def test_repeated_contract_multiplies_and_systems_are_ignored(spark):
    claims, _ = _sample(spark)
    contracts = spark.createDataFrame(
        [("Contract_SR_Europa_3", "500000012", None, None, None, None),
         ("Contract_SR_Europa_4", "00500000012", "Direct", None, None, None),
         ("Contract_SR_Europa_3", None, None, None, None, None)],
        RAW_CONTRACTS,
    )
    tx = map_transactions(claims, typed_contracts(contracts))
    matched = tx.where(F.col("CONTRACT_SOURCE_SYSTEM_ID") == 500000012).count()
    assert matched == 2
    assert tx.count() == len(CLAIMS) + 1


def test_system_aware_match_needs_equal_system_text(spark):
    claims, contracts = _sample(spark)
    tx = map_transactions(claims, contracts, system_aware=True)
    ids = {r.SOURCE_SYSTEM_ID: r.CONTRACT_SOURCE_SYSTEM_ID for r in tx.collect()}
    assert ids[1002] is None  # the claim names Europa_3, the contract is held in Europa_4
    assert ids[1001] == 500000012


def test_id_rules_on_odd_claim_ids(spark):
    rows = [("S", cid, "C", "1", t, "01.01.2020", "1", "01.01.2020 10:00") for cid, t in
            [("CL_007", None), ("CL_2147483648", ""), ("cl_5", "3"), ("CL_", "01"), ("CLX9", " 2"),
             ("R_1", "2"), (None, "1")]]
    claims = typed_claims(spark.createDataFrame(rows, RAW_CLAIMS))
    contracts = typed_contracts(spark.createDataFrame([], RAW_CONTRACTS))
    got = {(r.SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE, r.TRANSACTION_DIRECTION, r.NSE_ID is None)
           for r in map_transactions(claims, contracts).collect()}
    assert got == {
        (7, "Unknown", "COINSURANCE", False),  # CL_007, NULL type
        (None, "Unknown", "COINSURANCE", False),  # CL_2147483648 overflows; CL_ has no number
        (None, "Unknown", None, False),  # cl_5: lower case keeps its prefix
        (9, "Unknown", "COINSURANCE", False),  # CLX9: ' 2' is not exactly '2'
        (1, "Corporate", None, False),  # R_1
        (None, "Private", None, True),  # NULL id: NULL digest
    }


def test_key_report_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, None)], "k int, v string")
    rep = key_report(df, ["k", "v"], table_name="t").collect()[0]
    assert (rep.ROWS, rep.DISTINCT_KEYS, rep.REPEATED_KEYS, rep.PASSED) == (4, 3, 1, False)
    with pytest.raises(KeyCheckError, match=r"1 values of k, v repeat \(4 rows, 3 distinct keys\)"):
        assert_key_unique(df, ["k", "v"])
    empty = spark.createDataFrame([], "k int, v string")
    assert assert_key_unique(empty, ["k"])["PASSED"]


def test_declared_keys_and_required_columns(spark):
    with pytest.raises(ValueError):
        declared_keys(spark.createDataFrame([(1,)], "k int"))
    claims, contracts = _sample(spark)
    assert declared_keys(claims) == ["SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"]
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, r string")
    rep = key_report(df, ["k"], ["r"]).collect()[0]
    assert (rep.NULL_REQUIRED, rep.PASSED) == (1, False)


def test_typing_can_break_the_contract_key(spark):
    contracts = typed_contracts(spark.createDataFrame(
        [("S", "7", None, None, None, None), ("S", "007", None, None, None, None)], RAW_CONTRACTS))
    raw = spark.createDataFrame([("S", "7"), ("S", "007")], "SOURCE_SYSTEM string, CONTRACT_ID string")
    assert assert_key_unique(raw, ["SOURCE_SYSTEM", "CONTRACT_ID"])["PASSED"]
    with pytest.raises(KeyCheckError):
        assert_key_unique(contracts, ["SOURCE_SYSTEM", "CONTRACT_ID"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_equals_plain_join(spark, how):
    left = spark.createDataFrame(
        [(7 if i % 3 else i, i) for i in range(300)] + [(None, 1000), (None, 1001)], "k int, lv int"
    )
    right = spark.createDataFrame([(7, "x"), (7, "y"), (5, "z"), (None, "n")], "rk int, rv string")
    plain = left.join(right, left["k"] == right["rk"], how)
    salted = skew_join(left, right, ["k"], ["rk"], how, hot_fraction=0.1, buckets=4)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.select(*plain.columns).collect()), key=str)


def test_null_safe_skew_join(spark):
    left = spark.createDataFrame([(None, 1), (None, 2), (3, 3)], "k int, v int")
    right = spark.createDataFrame([(None, "n"), (3, "t")], "rk int, r string")
    got = skew_join(left, right, ["k"], ["rk"], "inner", null_safe=True, hot_fraction=0.3, buckets=3)
    assert sorted((r.v, r.r) for r in got.collect()) == [(1, "n"), (2, "n"), (3, "t")]


def test_decimal_amounts_round_half_up(spark):
    rows = [("S", "CL_1", "C", "1", "1", "01.01.2020", "1.000005", "01.01.2020 10:00")]
    claims = typed_claims(spark.createDataFrame(rows, RAW_CLAIMS))
    assert claims.collect()[0].AMOUNT == Decimal("1.00001")


def test_salting_on_real_feeds_changes_nothing(spark, data_root):
    import os

    from claimlake.plans.transactions import claim_feed_typed, contract_feed_typed

    source = os.path.join(data_root, "odd")
    claims, contracts = claim_feed_typed(spark, source), contract_feed_typed(spark, source)
    cols = ["CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "CONFORMED_VALUE", "NSE_ID"]
    plain = map_transactions(claims, contracts, detect_hot=False).select(*cols)
    salted = map_transactions(claims, contracts, detect_hot=True, hot_fraction=0.005).select(*cols)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
