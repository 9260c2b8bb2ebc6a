"""Approximate answers, sampling, clusters, enrichment, imputation and streaming restarts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from claimlake.operators.enrich import lookup_enrich
from claimlake.plans import approx, clusters, transactions
from claimlake.plans.versions import latest_claim_versions


def _tx(spark, data_root, folder="sf0.01"):
    return transactions.claim_transactions(spark, os.path.join(data_root, folder)).collect()


def test_approximations_within_their_bounds(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = _tx(spark, data_root)
    exact = defaultdict(set)
    values = defaultdict(list)
    per_contract = Counter()
    for r in rows:
        if r.NSE_ID is not None:
            exact[r.TRANSACTION_TYPE].add(r.NSE_ID)
        if r.CONFORMED_VALUE is not None:
            values[r.TRANSACTION_TYPE].append(float(r.CONFORMED_VALUE))
        if r.CONTRACT_SOURCE_SYSTEM_ID is not None:
            per_contract[r.CONTRACT_SOURCE_SYSTEM_ID] += 1
    for r in approx.approx_distinct_claims(spark, source).collect():
        assert abs(r.ESTIMATE - len(exact[r.TRANSACTION_TYPE])) <= 0.05 * len(exact[r.TRANSACTION_TYPE])
    for r in approx.approx_value_quantiles(spark, source).collect():
        vs = sorted(values[r.TRANSACTION_TYPE])
        n = len(vs)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)
    heavy = {r.CONTRACT_SOURCE_SYSTEM_ID: r.EST_ROWS for r in approx.approx_heavy_contracts(spark, source).collect()}
    n = len(rows)
    assert {c for c, k in per_contract.items() if k >= 0.01 * n} <= set(heavy)
    for c, est in heavy.items():
        assert per_contract[c] >= 0.009 * n and abs(est - per_contract[c]) <= 0.001 * n


def test_audit_sample_has_exact_sizes_and_is_repeatable(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = _tx(spark, data_root, "odd")
    strata = Counter((r.TRANSACTION_TYPE, r.TRANSACTION_DIRECTION) for r in rows)
    first = approx.sampled_claim_audit(spark, source, per_stratum=50, seed=3).drop("SYSTEM_TIMESTAMP")
    got = Counter((r.TRANSACTION_TYPE, r.TRANSACTION_DIRECTION) for r in first.collect())
    assert got == {k: min(50, n) for k, n in strata.items()}
    again = approx.sampled_claim_audit(spark, source, per_stratum=50, seed=3).drop("SYSTEM_TIMESTAMP")
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    population = Counter(tuple(r.asDict()[c] for c in first.columns) for r in rows)
    assert all(population[tuple(r)] > 0 for r in first.collect())


def test_clusters_follow_long_chains(spark):
    # Made-up claims: a chain linked alternately by loss date and by amount, plus a loner.
    rows = []
    for i in range(12):
        date = f"{1 + i // 2:02d}.01.2020"
        amount = str(100 + (i + 1) // 2)
        rows.append(("S", f"CL_{i:02d}", "C", "5", "1", date, amount, "01.01.2020 10:00", "f", None))
    rows.append(("S", "CL_99", "C", "5", "1", "28.02.2020", "999", "01.01.2020 10:00", "f", None))
    rows.append(("S", "CL_50", "C", "6", "1", "01.01.2020", "100", "01.01.2020 10:00", "f", None))
    df = spark.createDataFrame(rows, "SOURCE_SYSTEM string, CLAIM_ID string, CONTRACT_SOURCE_SYSTEM string, "
                               "CONTRAT_ID string, CLAIM_TYPE string, DATE_OF_LOSS string, AMOUNT string, "
                               "CREATION_DATE string, FEED_FILE string, RECEIVED_AT timestamp")
    got = {r.CLAIM_ID: (r.CLUSTER_ID, r.CLUSTER_SIZE) for r in clusters.duplicate_clusters(df).collect()}
    assert got == {f"CL_{i:02d}": ("CL_00", 12) for i in range(12)}


def test_clusters_equal_a_search_of_the_links_and_end_early(spark, caplog):
    # Made-up claims: many pairs, or random dates and amounts that also link claims of two contracts.
    def found(rows):
        df = spark.createDataFrame(rows, "CLAIM_ID string, CONTRAT_ID string, DATE_OF_LOSS string, AMOUNT string")
        return {r.CLAIM_ID: (r.CLUSTER_ID, r.CLUSTER_SIZE) for r in clusters.duplicate_clusters(df).collect()}

    with caplog.at_level("INFO", clusters.log.name):
        pairs = found([(f"CL_{i}", str(i // 2), "01.01.2020", None) for i in range(40)])
    assert len(pairs) == 40 and {size for _, size in pairs.values()} == {2}
    assert sum("cluster round" in m for m in caplog.messages) == 1

    draw = random.Random(5)
    rows = [(f"CL_{draw.randrange(150)}", str(draw.randrange(3)), f"{draw.randrange(1, 29):02d}.{draw.randrange(1, 4):02d}.2020", str(draw.randrange(90))) for _ in range(170)]
    members = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and (a[2] == b[2] or a[3] == b[3]) and members[a[0]] is not members[b[0]]:
                members[a[0]] |= members[b[0]]
                for c in members[a[0]]:
                    members[c] = members[a[0]]
    assert found(rows) == {c: (min(m), len(m)) for c, m in members.items() if len(m) > 1}


def test_lookup_enrich_resolves_each_key_once_and_isolates_failures(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "b", "a", "bad", None, "a"]], "k string")
    calls = spark.sparkContext.accumulator(0)

    def resolver(keys):
        calls.add(len(keys))
        if "bad" in keys:
            raise RuntimeError("resolver down")  # made-up failure for the test
        return [k.upper() for k in keys]

    got = sorted((r.k, r.v) for r in lookup_enrich(df, "k", resolver, "v").collect() if r.k is not None)
    assert got == [("a", "A"), ("a", "A"), ("a", "A"), ("b", "B"), ("bad", None)]
    assert lookup_enrich(df, "k", resolver, "v").where(F.col("k").isNull()).collect()[0].v is None

    healthy = spark.createDataFrame([(k,) for k in ["x", "y", "x", "x", "y", "z"]], "k string")
    resolved = spark.sparkContext.accumulator(0)

    def counting(keys):
        resolved.add(len(keys))
        return [k * 2 for k in keys]

    rows = lookup_enrich(healthy, "k", counting, "v").collect()
    assert sorted(r.v for r in rows) == ["xx", "xx", "xx", "yy", "yy", "zz"]
    assert resolved.value == 3  # each distinct key resolved exactly once


def test_sample_size_is_exact_even_when_cutoffs_fall_short(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("s"), F.col("id").alias("token"), F.lit(1).alias("v")
    )
    got = approx.stratified_sample(df, ["s"], 200, seed=1, token_cols=["token"])
    assert Counter(r.s for r in got.collect()) == {0: 200, 1: 200, 2: 200}
