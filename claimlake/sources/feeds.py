"""Landed feed tables.

The landing zone keeps each delivered feed as one Parquet table in a folder: ``claim_feed``
and ``contract_feed`` hold delivered records as text plus ``FEED_FILE`` and ``RECEIVED_AT``;
``claim_lines`` and ``contract_lines`` hold delivered CSV files one physical line per row.
Readers only name columns; Catalyst prunes the scan to what a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CLAIM_FEED = "claim_feed"
CONTRACT_FEED = "contract_feed"
CLAIM_LINES = "claim_lines"
CONTRACT_LINES = "contract_lines"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def claim_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CLAIM_FEED)


def contract_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CONTRACT_FEED)


def claim_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CLAIM_LINES)


def contract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CONTRACT_LINES)
