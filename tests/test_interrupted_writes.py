"""A write that stops half-way leaves stored tables and the file log as they were."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from claimlake.sources.store import PathStore


def failing(df):
    """The same columns, but the last rows raise while they are written."""
    broken = F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stopped by the test"))).otherwise(F.col("v"))
    return df.repartition(2).withColumn("v", broken.cast("long"))


def test_readers_keep_the_last_complete_version(spark, tmp_folder):
    store = PathStore(tmp_folder)
    assert not store.exists(spark, "layer", "t")
    with pytest.raises(Exception):
        store.write(failing(spark.range(100).withColumnRenamed("id", "v")), "layer", "t")
    assert not store.exists(spark, "layer", "t")
    store.write(spark.range(5).withColumnRenamed("id", "v"), "layer", "t")
    with pytest.raises(Exception):
        store.write(failing(spark.range(100).withColumnRenamed("id", "v")), "layer", "t")
    assert store.read(spark, "layer", "t").count() == 5
    store.write(store.read(spark, "layer", "t").limit(2), "layer", "t")
    assert store.read(spark, "layer", "t").count() == 2
