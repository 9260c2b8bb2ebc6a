"""Bit sets hold every hash that they were given, in Spark and in Python alike."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from claimlake.llm.bitsets import as_array, bit_set, held, split_by_set


def test_given_hashes_are_held_and_most_others_are_not(spark):
    numbers = spark.range(40_000).select("id", F.xxhash64("id").alias("hash"))
    bits = bit_set(numbers.where("id % 4 = 0").select("hash"))
    table = split_by_set(numbers, F.col("hash"), bits).toPandas()
    assert len(table) == 40_000
    given = table.id % 4 == 0
    assert table._held[given].all() and table._held[~given].mean() < 0.01
    assert (held(as_array(bits), table.hash.to_numpy().view(np.uint64)) == table._held).all()


def test_nulls_and_empty_sets_hold_nothing(spark):
    rows = spark.createDataFrame([(None,), (5,)], "hash long")
    bits = bit_set(rows.where("false"))
    assert [r._held for r in split_by_set(rows, F.col("hash"), bits).collect()] == [False, False]
    assert not as_array(bits).any()
