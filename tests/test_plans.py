"""Physical plans: one Python step, no RDD round trips, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

from claimlake.operators.quality import key_report
from claimlake.plans import transactions
from claimlake.sources import feeds
from claimlake.specs import RAW_CLAIMS, key_columns


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_transactions_plan_has_one_vectorized_python_step(spark, data_root):
    plan = _plan(transactions.claim_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("ArrowEvalPython") == 2  # the operator and its detail section
    assert "BatchEvalPython" not in plan and "ExistingRDD" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    claim_scan = [s for s in schemas if "CLAIM_ID" in s][0]
    assert "FEED_FILE" not in claim_scan and "RECEIVED_AT" not in claim_scan


def test_key_check_reads_only_key_columns(spark, data_root):
    df = feeds.claim_feed(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(key_report(df, key_columns(RAW_CLAIMS)))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert sorted(part.split(":")[0] for part in schema.split(",")) == sorted(key_columns(RAW_CLAIMS))
