"""The serving table's history against the table built anew for several moments."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from claimlake.plans import serving_history
from claimlake.plans.serving_history import VALUES, transaction_spans, transactions_as_of
from claimlake.plans.transactions import map_transactions, typed_claims, typed_contracts
from claimlake.plans.versions import CLAIM_KEY, CONTRACT_KEY, latest_versions
from claimlake.sources import feeds
from claimlake.sources.store import PathStore
from test_plans import _plan

CLAIMS = "SOURCE_SYSTEM string, CLAIM_ID string, CONTRACT_SOURCE_SYSTEM string, CONTRAT_ID string, CLAIM_TYPE string, DATE_OF_LOSS string, AMOUNT string, CREATION_DATE string, FEED_FILE string, RECEIVED_AT timestamp"
CONTRACTS = "SOURCE_SYSTEM string, CONTRACT_ID string, CONTRACT_TYPE string, INSURED_PERIOD_FROM string, INSURED_PERIOD_TO string, CREATION_DATE string, FEED_FILE string, RECEIVED_AT timestamp"


def at(day, minute=0):
    return dt.datetime(2024, 5, day, 12, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def stored(spark, data_root):
    source = os.path.join(data_root, "odd")
    store = PathStore(serving_history.fresh_folder(spark, "history-test"))
    return source, serving_history.transaction_history(spark, source, store).cache()


@pytest.mark.parametrize("day", ["2014-01-01", "2016-03-01", "2020-07-15", "2023-12-31", "2025-06-30", "2030-01-01"])
def test_equals_the_table_built_at_that_time(spark, stored, day):
    source, history = stored
    moment = dt.datetime.fromisoformat(day).replace(hour=11, tzinfo=dt.timezone.utc)
    known = [f.where(F.col("RECEIVED_AT") <= F.lit(moment)) for f in (feeds.claim_feed(spark, source), feeds.contract_feed(spark, source))]
    claims, contracts = latest_versions(known[0], CLAIM_KEY), latest_versions(known[1], CONTRACT_KEY)
    built = map_transactions(typed_claims(claims), typed_contracts(contracts)).select(*VALUES)
    held = transactions_as_of(history, moment)
    assert held.exceptAll(built).count() == built.exceptAll(held).count() == 0


def test_spans_end_where_something_changes(spark):
    def claim(amount, day, minute=0, file="a", kind="1"):
        return ("S", "CL_1", "K", "7", kind, "01.02.2024", amount, None, file, at(day, minute))

    claims = [
        claim("5", 1), claim("5", 1), claim("5.0", 1, 30), claim("5", 2, kind="1"),  # nothing changes
        claim("6", 3, file="a"), claim("8", 3, file="b"),  # landed at once: the later file counts
        claim("8", 3, 20), claim("9", 3, 40), claim("8", 6),
    ]
    contracts = [("K", "7", None, None, None, None, "c", at(2)), ("K", "7", "x", None, None, None, "d", at(4)), ("L", "07", None, None, None, None, "c", at(5))]
    found = transaction_spans(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(contracts, CONTRACTS))
    utc = lambda c: F.date_format(c, "d HH:mm")
    got = found.select("CONTRACT_SOURCE_SYSTEM_ID", F.col("CONFORMED_VALUE").cast("int"), utc("VALID_FROM"), utc("VALID_TO")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, 5, "1 12:00", "2 12:00"), (7, 5, "2 12:00", "3 12:00"), (7, 8, "3 12:00", "3 12:40"), (7, 9, "3 12:40", "6 12:00"),
        (7, 9, "5 12:00", "6 12:00"), (7, 8, "6 12:00", None), (7, 8, "6 12:00", None),
    ], key=str)


def test_landings_of_a_claim_are_moved_once(spark, data_root):
    claims = feeds.claim_feed(spark, os.path.join(data_root, "odd"))
    assert len(re.findall(r"^\(\d+\) Exchange", _plan(serving_history.claim_spans(claims)), re.MULTILINE)) == 1


def test_claims_that_land_all_the_time_have_the_same_spans(spark, monkeypatch):
    # Made-up landings: two claims that land every few minutes, one of them without a number, and a rare one.
    claims = [("S", name, "K", "7", "1", "01.02.2024", str(i * i % 7 // 3), None, "a", at(1 + i // 40, i % 40))
              for i in range(120) for name in ("CL_1", None, "CL_2") if name != "CL_2" or i % 50 == 0]
    df = spark.createDataFrame(claims, CLAIMS)
    whole = sorted(map(str, serving_history.claim_spans(df).collect()))
    monkeypatch.setattr(serving_history, "MANY_LANDINGS", 100)
    assert len(serving_history._landed_all_the_time(df)) == 2
    assert sorted(map(str, serving_history.claim_spans(df).collect())) == whole


def test_empty_feeds_have_no_history(spark):
    assert transaction_spans(spark.createDataFrame([], CLAIMS), spark.createDataFrame([], CONTRACTS)).count() == 0
