"""Enrichment through an external resolver, once per distinct key.

Keys are de-duplicated by an aggregation first, resolved partition by partition with
``mapInPandas`` (so a resolver can batch calls or reuse a connection per task), and the
results are joined back with a skew-aware join.  A resolver that raises, or returns
``None``, gives NULL for that key only.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.md4 import md4_digests
from claimlake.operators.joins import skew_join
from claimlake.sources import feeds

log = logging.getLogger(__name__)

Resolver = Callable[[list[str]], list]


def lookup_enrich(
    df: DataFrame,
    key: str,
    resolver: Resolver,
    out_col: str,
    out_type: T.DataType = T.StringType(),
    batch_size: int = 1,
) -> DataFrame:
    """Add ``out_col``: ``resolver`` applied to each distinct non-NULL ``key`` once.

    ``resolver`` takes a list of up to ``batch_size`` keys and returns one value per key.  It
    is never asked for a key again: where it raises, the keys it was given stay NULL.
    """
    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys, values = pdf["_key"].tolist(), []
            for start in range(0, len(keys), batch_size):
                asked = keys[start : start + batch_size]
                try:
                    given = list(resolver(asked))
                    if len(given) != len(asked):
                        raise ValueError("resolver returned a different number of values")
                except Exception:
                    given = [None] * len(asked)
                values.extend(given)
            yield pd.DataFrame({"_key": keys, "_value": values})

    schema = T.StructType([T.StructField("_key", df.schema[key].dataType), T.StructField("_value", out_type)])
    distinct_keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    resolved = distinct_keys.mapInPandas(resolve, schema)
    joined = skew_join(df, resolved, [key], ["_key"], "left")
    return joined.drop("_key").withColumnRenamed("_value", out_col)


def digest_resolver(keys: list[str]) -> list[str]:
    """In-process resolver computing the claim key digest (hex MD4 of UTF-8 bytes)."""
    return md4_digests([k.encode("utf-8") for k in keys])


def lookup_claim_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed claims enriched with their surrogate key, resolved once per distinct id."""
    claims = feeds.claim_feed(spark, source_dir)
    return lookup_enrich(claims, "CLAIM_ID", digest_resolver, "NSE_ID", batch_size=10_000)
