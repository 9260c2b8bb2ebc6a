"""The serving table as it stood at any past moment.

What a claim's transactions hold changes when another version of the claim lands, and their
contracts change when a contract first lands.  Each claim's landings are reduced to the spans in
which its values stood; one join with the contracts' first landings then cuts these spans, so
no state of the whole table is ever built to find what changed.  Landings are moved once to find
the spans and once for the join.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions import mapping
from claimlake.functions.md4 import md4_hex
from claimlake.functions.typing import parse_integer
from claimlake.operators.joins import frequent_keys, skew_join
from claimlake.plans.transactions import TRANSACTION_COLUMNS, typed_claims
from claimlake.plans.versions import CLAIM_KEY, CONTRACT_KEY, latest_versions
from claimlake.sources import feeds
from claimlake.sources.store import PathStore, fresh_folder, work_root
from claimlake.specs import SERVING_LAYER

HISTORY_TABLE = "TRANSACTIONS_HISTORY"
#: The columns of a transaction but for its load time.
VALUES = [c for c in TRANSACTION_COLUMNS if c != "SYSTEM_TIMESTAMP"]
KEYS = [f"_K_{c}" for c in CLAIM_KEY]
#: Claims with more landings than this are dealt out over the hours in which they landed.
MANY_LANDINGS = 100_000


def _with_neighbour(rows: DataFrame, keys: list[str], at: str, value: str, name: str, later: bool = False) -> DataFrame:
    """``rows`` with the ``value`` of the row before (or after) each in its key's order of times.

    Rows are put in order within each hour; an hour's first row looks to the last of the key's
    hour before.  So a key that lands all the time is dealt out over its hours.
    """
    order, pick = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    rows = rows.withColumn("_hour", F.date_trunc("hour", at))
    hours = rows.groupBy(*keys, "_hour").agg(pick(value, at).alias("_end"))
    hours = hours.select(
        *[F.col(k).alias(f"_h_{k}") for k in [*keys, "_hour"]],
        F.lag("_end").over(Window.partitionBy(*keys).orderBy(order("_hour"))).alias("_beyond"),
    )
    same: Column = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(hours[f"_h_{k}"]) for k in [*keys, "_hour"]])
    inside = Window.partitionBy(*keys, "_hour").orderBy(order(at))
    found = rows.withColumns({"_beside": F.lag(value).over(inside), "_first": F.row_number().over(inside) == 1}).join(hours, same)
    return found.select(*[c for c in rows.columns if c != "_hour"], F.when(F.col("_first"), F.col("_beyond")).otherwise(F.col("_beside")).alias(name))


def _landed_all_the_time(claim_rows: DataFrame) -> list[int]:
    """Hashes of the claim keys with more than ``MANY_LANDINGS`` rows."""
    key = F.xxhash64(*CLAIM_KEY)
    rows = claim_rows.where(key.isin(frequent_keys(claim_rows, CLAIM_KEY))).groupBy(key.alias("_key")).count()
    return [r[0] for r in rows.where(F.col("count") > MANY_LANDINGS).collect()]


def _states(claim_rows: DataFrame) -> DataFrame:
    """What each claim's transactions held (``_values``) from each of its landings (``_at``) on."""
    at_once = latest_versions(claim_rows.withColumn("_at", F.col("RECEIVED_AT")), [*CLAIM_KEY, "_at"])
    typed = typed_claims(at_once.select("*", *[F.col(c).alias(k) for c, k in zip(CLAIM_KEY, KEYS)]), keep=[*KEYS, "_at"])
    values = F.struct(
        mapping.transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        F.col("AMOUNT").alias("CONFORMED_VALUE"),
        F.col("DATE_OF_LOSS").alias("BUSINESS_DATE"),
        "CREATION_DATE",
    )
    return typed.select(*KEYS, "_at", values.alias("_values"))


def claim_spans(claim_rows: DataFrame) -> DataFrame:
    """For each raw claim key (``_K_*``) the spans ``[_from, _to)`` in which the values of its
    transactions (``_values``) stood; versions that change none of them start no span.

    All landings of a claim meet in one place, but for claims that land all the time.
    """
    often = _landed_all_the_time(claim_rows)
    is_often = F.xxhash64(*CLAIM_KEY).isin(often)
    changed = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values"))
    in_order = Window.partitionBy(*KEYS).orderBy("_at")
    states = _states(claim_rows.where(~is_often).repartition(*CLAIM_KEY))
    starts = states.withColumn("_before", F.lag("_values").over(in_order)).where(changed).drop("_before")
    spans = starts.withColumn("_to", F.lead("_at").over(in_order)).withColumnRenamed("_at", "_from")
    if not often:
        return spans
    work_root(claim_rows.sparkSession)
    states = _states(claim_rows.where(is_often)).checkpoint()
    starts = _with_neighbour(states, KEYS, "_at", "_values", "_before").where(changed).drop("_before").checkpoint()
    return spans.unionByName(_with_neighbour(starts, KEYS, "_at", "_at", "_to", later=True).withColumnRenamed("_at", "_from"))


def transaction_spans(claim_rows: DataFrame, contract_rows: DataFrame) -> DataFrame:
    """Every transaction with the time in which it stood unchanged: from ``VALID_FROM`` until
    before ``VALID_TO`` (NULL while it stands).

    A claim whose contract lands later has a transaction without a contract until then.
    """
    since = contract_rows.groupBy(*CONTRACT_KEY).agg(F.min("RECEIVED_AT").alias("_since"))
    since = since.select(parse_integer("CONTRACT_ID").alias("_id"), "_since").where("_id is not null")
    no_time = F.lit(None).cast("timestamp")
    contracts = since.select("_id", F.col("_id").alias("_held"), "_since", no_time.alias("_until")).unionByName(
        since.groupBy("_id").agg(F.min("_since").alias("_until")).select("_id", F.lit(None).cast("long").alias("_held"), no_time.alias("_since"), "_until")
    )
    claims = claim_spans(claim_rows).withColumn("_named", parse_integer("_K_CONTRAT_ID"))
    # Numbers that many landings name are found in the feed, without building the spans for it.
    hot = frequent_keys(claim_rows.select(parse_integer("CONTRAT_ID").alias("_named")), ["_named"])
    cut = skew_join(claims, contracts, ["_named"], ["_id"], "left", hot=hot).withColumns(
        {"VALID_FROM": F.greatest("_from", "_since"), "VALID_TO": F.least("_to", "_until")}
    ).where("VALID_TO is null or VALID_FROM < VALID_TO")
    return cut.select(
        mapping.source_system_tag().alias("CONTRACT_SOURCE_SYSTEM"),
        F.col("_held").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        mapping.source_system_id("_K_CLAIM_ID").alias("SOURCE_SYSTEM_ID"),
        "_values.TRANSACTION_TYPE",
        mapping.transaction_direction("_K_CLAIM_ID").alias("TRANSACTION_DIRECTION"),
        "_values.CONFORMED_VALUE",
        "_values.BUSINESS_DATE",
        "_values.CREATION_DATE",
        md4_hex("_K_CLAIM_ID").alias("NSE_ID"),
        "VALID_FROM",
        "VALID_TO",
    )


def transactions_as_of(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The transactions that stood at a moment, from the stored history."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("VALID_FROM") <= at) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > at))).select(*VALUES)


def transaction_history(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Write the history of all transactions and return it as stored."""
    store = store or PathStore(fresh_folder(spark, "history"))
    store.prepare(spark, [SERVING_LAYER])
    spans = transaction_spans(feeds.claim_feed(spark, source_dir), feeds.contract_feed(spark, source_dir))
    store.write(spans, SERVING_LAYER, HISTORY_TABLE)
    return store.read(spark, SERVING_LAYER, HISTORY_TABLE)
