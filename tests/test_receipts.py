"""Receipts of delivered claim lines, on files made up for the test and on delivered ones."""

from __future__ import annotations

import os

from claimlake.plans.jobs import publish_kept
from claimlake.plans.layers import clean_table, parse_raw
from claimlake.plans.receipts import delivery_receipts, line_receipts
from claimlake.plans.transactions import map_transactions
from claimlake.sources import feeds
from claimlake.sources.store import PathStore
from claimlake.specs import (
    CLEAN_CLAIMS_TABLE,
    CLEAN_CONTRACTS_TABLE,
    RAW_CLAIM_HEADER_ALIASES,
    RAW_CLAIMS,
    RAW_CLAIMS_TABLE,
    RAW_CONTRACT_HEADER_ALIASES,
    RAW_CONTRACTS,
    RAW_CONTRACTS_TABLE,
)

LINES = "FILE_NAME string, LINE_NO long, LINE string"


def lines(spark, files):
    return spark.createDataFrame([(f, n, t) for f, texts in files.items() for n, t in enumerate(texts, 1)], LINES)


def test_every_outcome(spark):
    header = ",".join(RAW_CLAIMS.names)
    claims = {
        "a": [header, "S,CL_1,K,7,1,01.02.2024,5,01.02.2024 10:00", "", header, "S,CL_2,K,8,1,2024,x,", "S,,K,7,1,,,",
              "S,CL_3,K,7,1,,,", "S,CL_3,K,07,2,,,", "S,CL_4,K,9,1,,,"],
        "b": ["SOURCE_SYSTEM,CLAIM_ID", "S,CL_1", ""],
    }
    contracts = {"k": [",".join(RAW_CONTRACTS.names), "K,7,T,,,", "K,9,T,,,", "L,9,T,,,"]}
    got = {(r.FILE_NAME, r.LINE_NO): (r.OUTCOME, r.LOST_VALUES) for r in line_receipts(lines(spark, claims), lines(spark, contracts)).collect()}
    assert got == {
        ("a", 1): ("HEADER", None), ("a", 2): ("SERVED", ""), ("a", 3): ("BLANK", None), ("a", 4): ("REPEATED_HEADER", None),
        ("a", 5): ("ORPHAN", "DATE_OF_LOSS,AMOUNT"), ("a", 6): ("ID_MISSING", ""), ("a", 7): ("KEY_REPEATED", ""),
        ("a", 8): ("KEY_REPEATED", ""), ("a", 9): ("KEY_REPEATED", ""),
        ("b", 1): ("HEADER", None), ("b", 2): ("FILE_REJECTED", None), ("b", 3): ("BLANK", None),
    }


def test_as_many_lines_are_served_as_a_refresh_keeps(spark, data_root, tmp_folder):
    source = os.path.join(data_root, "odd")
    claims = clean_table(parse_raw(feeds.claim_lines(spark, source), RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES)[0], CLEAN_CLAIMS_TABLE)
    contracts = clean_table(parse_raw(feeds.contract_lines(spark, source), RAW_CONTRACTS_TABLE, RAW_CONTRACT_HEADER_ALIASES)[0], CLEAN_CONTRACTS_TABLE)
    kept = publish_kept(spark, map_transactions(claims, contracts), PathStore(tmp_folder))
    receipts = delivery_receipts(spark, source).cache()
    assert receipts.count() == feeds.claim_lines(spark, source).count()
    assert receipts.where("OUTCOME in ('ORPHAN', 'SERVED')").count() == kept.count() > 0
