"""A key holding a third of the rows is spread over many tasks by the salted join."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from claimlake.operators.joins import skew_join
from claimlake.plans.transactions import map_transactions


def _largest_share(df) -> float:
    sizes = Counter(r[0] for r in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sum(sizes.values())


def test_hot_key_is_spread_across_partitions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        n = 30000
        left = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(99000001)).otherwise(F.col("id")).alias("k"),
            F.col("id").alias("v"),
        )
        right = spark.range(n).select(F.col("id").alias("rk"), F.lit("x").alias("r")).union(
            spark.createDataFrame([(99000001, "fleet")], "rk long, r string")
        )
        plain = left.join(right, left["k"] == right["rk"], "left")
        salted = skew_join(left, right, ["k"], ["rk"], "left", buckets=8, hot_fraction=0.05, detect=True)
        assert plain.count() == salted.count() == n
        assert _largest_share(plain) > 0.3
        assert _largest_share(salted) < 0.25
        hot_parts = salted.where(F.col("k") == 99000001).select(F.spark_partition_id()).distinct().count()
        assert hot_parts >= 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_null_keys_are_spread_in_left_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(20000).select(
            F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id")).cast("long").alias("k")
        )
        right = spark.range(20000).select(F.col("id").alias("rk"))
        plain = left.join(right, left["k"] == right["rk"], "left")
        salted = skew_join(left, right, ["k"], ["rk"], "left", buckets=8, detect=False)
        assert salted.count() == plain.count() == 20000
        assert _largest_share(plain) >= 0.5
        assert _largest_share(salted) < 0.35
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_transactions_spread_a_hot_contract_by_default(spark):
    """A contract that a tenth of all claims name doesn't stay in one partition."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        n = 40_000
        number = F.when(F.col("id") % 10 == 0, F.lit(99000001)).otherwise(F.col("id"))
        claims = spark.range(n).select(
            F.lit("s").alias("SOURCE_SYSTEM"), F.concat(F.lit("CL_"), "id").alias("CLAIM_ID"), F.lit("c").alias("CONTRACT_SOURCE_SYSTEM"),
            number.alias("CONTRACT_ID"), F.lit("1").alias("CLAIM_TYPE"), F.current_date().alias("DATE_OF_LOSS"),
            F.lit(1).cast("decimal(16,5)").alias("AMOUNT"), F.current_timestamp().alias("CREATION_DATE"),
        )
        contracts = spark.createDataFrame([("c", 99000001)], "SOURCE_SYSTEM string, CONTRACT_ID long")
        hot = map_transactions(claims, contracts).where("CONTRACT_SOURCE_SYSTEM_ID is not null")
        sizes = Counter(r[0] for r in hot.select(F.spark_partition_id()).collect())
        assert sum(sizes.values()) == n // 10
        assert max(sizes.values()) < n // 10 / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
