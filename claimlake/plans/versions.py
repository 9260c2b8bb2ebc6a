"""Delivered versions of claims and contracts.

Feeds re-send records: a redelivered file repeats rows exactly, a correction re-sends a
record with changed values.  The latest version per raw key is a single aggregation
(``max`` of an ordering struct, combined map-side), so even a key delivered millions of
times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.typing import parse_integer
from claimlake.operators.joins import skew_join
from claimlake.sources import feeds
from claimlake.specs import RAW_CLAIMS, RAW_CONTRACTS, key_columns

CLAIM_KEY = key_columns(RAW_CLAIMS)
CONTRACT_KEY = key_columns(RAW_CONTRACTS)


def _order_columns(df: DataFrame, keys: list[str]) -> list[str]:
    """Delivery order: landing time, file name, then the other columns in schema order."""
    rest = [c for c in df.columns if c not in keys and c not in ("RECEIVED_AT", "FEED_FILE")]
    return ["RECEIVED_AT", "FEED_FILE"] + rest


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """The latest delivered row per key (NULL equal to NULL), columns unchanged.

    Latest means greatest landing time, then greatest file name, then greatest value tuple
    of the remaining columns with NULL lowest; identical rows count once.
    """
    order = _order_columns(df, keys)
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_v"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in order]).select(
        *df.columns
    )


def latest_claim_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest delivered version of every raw claim key."""
    return latest_versions(feeds.claim_feed(spark, source_dir), CLAIM_KEY)


def latest_contract_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest delivered version of every raw contract key."""
    return latest_versions(feeds.contract_feed(spark, source_dir), CONTRACT_KEY)


def corrections(df: DataFrame) -> DataFrame:
    """Claim keys re-sent with changed values: versions, first and last amount and time."""
    order = _order_columns(df, CLAIM_KEY)
    version = F.struct("CLAIM_TYPE", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE")
    grouped = df.groupBy(*CLAIM_KEY).agg(
        F.count_distinct(version).alias("VERSIONS"),
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
    )
    return grouped.where(F.col("VERSIONS") > 1).select(
        *CLAIM_KEY,
        F.col("VERSIONS").cast("long").alias("VERSIONS"),
        F.col("_first.AMOUNT").alias("FIRST_AMOUNT"),
        F.col("_last.AMOUNT").alias("LAST_AMOUNT"),
        F.col("_first.RECEIVED_AT").alias("FIRST_RECEIVED"),
        F.col("_last.RECEIVED_AT").alias("LAST_RECEIVED"),
    )


def claim_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims re-sent with changed values."""
    return corrections(feeds.claim_feed(spark, source_dir))


CONTRACT_ATTRIBUTES = ["CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CREATION_DATE"]


def history(df: DataFrame) -> DataFrame:
    """Version history per contract key with validity intervals from landing order.

    Consecutive deliveries (in landing order) with equal attributes form one version; a
    value that comes back later starts a new one.  No window spans a whole key, so a key
    delivered very often never lands in one task:

    * identical rows are collapsed first (they never start a version);
    * rows are bucketed by (key, landing hour); the previous delivery of a row is found by
      a window inside its bucket, or, for a bucket's first row, from the last delivery of
      the key's previous bucket (a window over the key's buckets, bounded by the calendar);
    * version numbers are prefix counts of version starts: per-bucket counts summed over
      earlier buckets plus a running count inside the bucket;
    * each version ends where version ``n + 1`` starts, found by an equi-join.
    """
    keys = CONTRACT_KEY
    order = _order_columns(df, keys)
    attrs = F.struct(*CONTRACT_ATTRIBUTES)
    rows = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
        .withColumn("_day", F.date_trunc("hour", "RECEIVED_AT"))
        .withColumn("_attrs", attrs)
        .withColumn("_order", F.struct(*order))
    )
    in_day = Window.partitionBy(*keys, "_day").orderBy(F.col("_order").asc_nulls_first())
    rows = rows.withColumn("_prev", F.lag("_attrs").over(in_day)).withColumn(
        "_pos", F.row_number().over(in_day)
    )
    days = rows.groupBy(*keys, "_day").agg(F.max_by("_attrs", "_order").alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy(F.col("_day").asc_nulls_first())
    days = days.select(
        *[F.col(k).alias(f"_d_{k}") for k in keys + ["_day"]],
        F.lag("_last").over(by_day).alias("_before"),
    )
    cond = None
    for k in keys + ["_day"]:
        c = rows[k].eqNullSafe(days[f"_d_{k}"])
        cond = c if cond is None else cond & c
    linked = rows.join(days, cond, "inner")
    prev = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev"))
    flagged = linked.withColumn(
        "_start", F.when(prev.isNull() | ~F.col("_attrs").eqNullSafe(prev), 1).otherwise(0)
    )
    starts = flagged.groupBy(*keys, "_day").agg(F.sum("_start").alias("_starts"))
    starts = starts.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys + ["_day"]],
        F.coalesce(
            F.sum("_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_earlier"),
    )
    cond = None
    for k in keys + ["_day"]:
        c = flagged[k].eqNullSafe(starts[f"_s_{k}"])
        cond = c if cond is None else cond & c
    numbered = flagged.join(starts, cond, "inner").withColumn(
        "_version",
        F.col("_earlier")
        + F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    versions = numbered.groupBy(*keys, "_version").agg(
        F.min_by("_attrs", "_order").alias("_a"),
        F.min("RECEIVED_AT").alias("VALID_FROM"),
    )
    following = versions.select(
        *[F.col(k).alias(f"_f_{k}") for k in keys],
        (F.col("_version") - 1).alias("_f__version"),
        F.col("VALID_FROM").alias("VALID_TO"),
    )
    cond = None
    for k in keys + ["_version"]:
        c = versions[k].eqNullSafe(following[f"_f_{k}"])
        cond = c if cond is None else cond & c
    return versions.join(following, cond, "left").select(
        *keys,
        *[F.col(f"_a.{c}").alias(c) for c in CONTRACT_ATTRIBUTES],
        "VALID_FROM",
        "VALID_TO",
        F.col("VALID_TO").isNull().alias("IS_CURRENT"),
    )


def contract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract version history with validity intervals."""
    return history(feeds.contract_feed(spark, source_dir))


def contract_asof(claims_latest: DataFrame, versions: DataFrame, system_aware: bool = False) -> DataFrame:
    """Each latest claim with the contract version in force when the claim landed.

    Equal typed contract ids match in any system (with ``system_aware`` only in the very one
    that the claim names), where the version's validity interval
    ``[VALID_FROM, VALID_TO)`` holds the claim's landing time.  Unmatched claims keep one
    row with NULL contract columns.  The equi part is salted for frequent contracts and
    the interval is checked inside the join.
    """
    left = claims_latest.select(
        "CLAIM_ID",
        parse_integer("CONTRAT_ID").alias("CONTRACT_ID"),
        F.col("CONTRACT_SOURCE_SYSTEM").alias("_named_system"),
        "RECEIVED_AT",
    )
    right = versions.select(
        parse_integer("CONTRACT_ID").alias("_vid"),
        F.col("SOURCE_SYSTEM").alias("CONTRACT_SYSTEM"),
        "CONTRACT_TYPE",
        "VALID_FROM",
        "VALID_TO",
    ).where(F.col("_vid").isNotNull())

    def in_force(lft: DataFrame, rgt: DataFrame):
        return (rgt["VALID_FROM"] <= lft["RECEIVED_AT"]) & (
            rgt["VALID_TO"].isNull() | (rgt["VALID_TO"] > lft["RECEIVED_AT"])
        )

    of_claim = ["CONTRACT_ID", "_named_system"] if system_aware else ["CONTRACT_ID"]
    of_version = ["_vid", "CONTRACT_SYSTEM"] if system_aware else ["_vid"]
    joined = skew_join(left, right, of_claim, of_version, "left", extra=in_force)
    return joined.select("CLAIM_ID", "CONTRACT_ID", "CONTRACT_SYSTEM", "CONTRACT_TYPE", "RECEIVED_AT")


def claim_contract_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest claim versions with the contract type in force when they landed."""
    claims = latest_claim_versions(spark, source_dir)
    versions = contract_history(spark, source_dir)
    return contract_asof(claims, versions)


def claim_contract_asof_system_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest claim versions with the type in force of the contract in the system they name."""
    claims = latest_claim_versions(spark, source_dir)
    return contract_asof(claims, contract_history(spark, source_dir), system_aware=True)
