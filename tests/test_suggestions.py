"""Contract suggestions on made-up numbers, and how they are joined."""

from __future__ import annotations

import datetime as dt
import os

from claimlake.plans.suggestions import orphan_contract_suggestions, suggest_contracts
from test_plans import _plan

DAY = dt.date(2020, 5, 1)


def _suggested(spark):
    claims = [(1243, DAY), (1243, DAY), (1243, None), (1243, dt.date(2031, 1, 1)), (1234, DAY), (99, DAY), (None, DAY)]
    contracts = [(1234, DAY, DAY), (1234, None, DAY), (1249, dt.date(2021, 1, 1), None), (5243, DAY, dt.date(2032, 1, 1)), (5244, DAY, DAY), (None, DAY, DAY)]
    return suggest_contracts(
        spark.createDataFrame(claims, "CONTRACT_ID long, DATE_OF_LOSS date"),
        spark.createDataFrame(contracts, "CONTRACT_ID long, INSURED_PERIOD_FROM date, INSURED_PERIOD_TO date"),
    )


def test_numbers_one_slip_away_with_their_covered_claims(spark):
    assert sorted(map(tuple, _suggested(spark).collect())) == [(1243, 1234, 4, 2), (1243, 1249, 4, 0), (1243, 5243, 4, 3)]


def test_no_side_of_the_joins_is_collected(spark, data_root):
    """Each number has many texts, so even a small contract table may be too large to broadcast."""
    assert "Broadcast" not in _plan(orphan_contract_suggestions(spark, os.path.join(data_root, "sf0.001")))
