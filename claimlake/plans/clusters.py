"""Clusters of suspected duplicate claims.

Two claim ids are linked when rows of theirs name the same contract and share a loss date
or an amount; clusters are the connected components of those links.  Pairs are never
materialised: every claim is connected to a *group node* per (contract, loss date) and per
(contract, amount), and that graph is contracted round by round:

1. groups that hold a single claim link nothing and are dropped;
2. each claim points to the smallest claim that it shares a group with (aggregations combined
   map-side, and a skew-aware join back from groups to their claims);
3. pointers are followed to their ends, which halves the way in every step;
4. each end stands for all claims that point to it in the next round.

A round leaves at most half of the claims, and most clusters are whole after the first, so
later rounds are small.  An end is the smallest claim that points to it, so a claim's final
label is the smallest claim id of its component.  Each round is checkpointed to the session's
shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.typing import parse_date, parse_decimal, parse_integer
from claimlake.operators.joins import skew_join
from claimlake.plans.versions import latest_claim_versions
from claimlake.sources.store import work_root

log = logging.getLogger(__name__)


def claim_groups(claims: DataFrame) -> DataFrame:
    """Distinct (claim id, group node) edges."""
    contract = parse_integer("CONTRAT_ID").cast("string")
    # Without a contract, date or amount the name of the group is NULL.
    by_date = F.concat(F.lit("D|"), contract, F.lit("|"), parse_date("DATE_OF_LOSS").cast("string"))
    by_amount = F.concat(F.lit("A|"), contract, F.lit("|"), parse_decimal("AMOUNT").cast("string"))
    edges = claims.where("CLAIM_ID is not null").select("CLAIM_ID", F.explode(F.array(by_date, by_amount)).alias("GROUP_ID"))
    return edges.where("GROUP_ID is not null").distinct()


def _shared(edges: DataFrame) -> DataFrame:
    """Edges of the groups that hold two or more claims, with the smallest of these (``_least``)."""
    groups = edges.groupBy(F.col("GROUP_ID").alias("_g")).agg(F.min("CLAIM_ID").alias("_least"), F.max("CLAIM_ID").alias("_most"))
    # A group shared by very many claims is a hot key here.
    kept = skew_join(edges, groups.where("_least < _most"), ["GROUP_ID"], ["_g"], "inner")
    return kept.select("CLAIM_ID", "GROUP_ID", "_least")


def _followed(labels: DataFrame, further: DataFrame) -> DataFrame:
    """``labels`` with each label replaced by its own label in ``further``, where it has one."""
    via = further.where("CLAIM_ID <> LABEL").select(F.col("CLAIM_ID").alias("_via"), F.col("LABEL").alias("_end"))
    # The label of a large cluster is shared by all its claims: a hot join key.
    return skew_join(labels.select("CLAIM_ID", "LABEL"), via, ["LABEL"], ["_via"], "left").select(
        "CLAIM_ID", F.coalesce("_end", "LABEL").alias("LABEL"), F.col("_end").isNotNull().alias("_moved")
    )


def connected_claims(edges: DataFrame) -> DataFrame:
    """``CLAIM_ID`` and ``LABEL`` (smallest claim id of its component) for every claim
    that shares a group with another one."""
    work_root(edges.sparkSession)  # ensures a checkpoint folder exists
    rounds: list[DataFrame] = []
    edges = _shared(edges.checkpoint()).checkpoint()
    while not rounds or not edges.isEmpty():
        labels = edges.groupBy("CLAIM_ID").agg(F.min("_least").alias("LABEL")).checkpoint()
        while True:
            labels = _followed(labels, labels).checkpoint()
            if labels.where("_moved").isEmpty():
                break
        rounds.append(labels)
        log.info("cluster round %d done", len(rounds))
        ends = labels.select(F.col("CLAIM_ID").alias("_claim"), "LABEL")
        merged = edges.join(ends, F.col("CLAIM_ID") == F.col("_claim")).select(F.col("LABEL").alias("CLAIM_ID"), "GROUP_ID")
        edges = _shared(merged.distinct().checkpoint()).checkpoint()
    final = rounds.pop()
    while rounds:
        final = _followed(rounds.pop(), final).checkpoint()
    return final.select("CLAIM_ID", "LABEL")


def duplicate_clusters(claims: DataFrame) -> DataFrame:
    """Claim ids in clusters of two or more, with the cluster id and size."""
    labels = connected_claims(claim_groups(claims))
    sizes = labels.groupBy(F.col("LABEL").alias("_label")).agg(F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    joined = skew_join(labels, sizes, ["LABEL"], ["_label"], "inner")
    return joined.select(
        "CLAIM_ID", F.col("LABEL").alias("CLUSTER_ID"), F.col("CLUSTER_SIZE").cast("long")
    ).where(F.col("CLUSTER_SIZE") >= 2)


def duplicate_claim_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of suspected duplicate claims among the latest claim versions."""
    return duplicate_clusters(latest_claim_versions(spark, source_dir))
