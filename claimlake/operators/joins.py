"""Equi-joins that stay balanced when a few keys hold much of the data.

A claim feed routinely sends a large share of its rows to one fleet contract.  A plain
shuffle join would put all of them in one task, so :func:`skew_join`:

* finds the left side's frequent keys in one bounded-memory pass
  (``DataFrame.stat.freqItems``, which keeps at most ``1 / hot_fraction`` counters per
  partition and returns every key above that share);
* spreads each frequent key's left rows over ``buckets`` salts and copies the few right
  rows of those keys to every salt, so the hot key's work splits across tasks;
* spreads left rows whose key holds NULL over the salts too in a left join (they cannot
  match, and hashing them would gather every such row in one partition).

The result equals the plain join.  Spark still picks broadcast or sort-merge from measured
sizes (AQE), and AQE's own skew handling stays available underneath.

Salts are drawn with ``rand()`` rather than from a hash of the row, so that even a large
group of identical rows spreads over all salts.  ``rand()`` is seeded per partition, and
over a deterministic input (a file scan) a recomputed task draws the same salts.  Where
the input order is not deterministic, Spark marks the shuffle as indeterminate and, after a
lost executor, reruns the stages that read it instead of mixing old and new output.  Any
salt is correct in any case, because every right row of a hot key is present in every salt.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
_PROBE = "__probe"


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _probe(cols: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def frequent_keys(df: DataFrame, cols: list[str], hot_fraction: float = 0.01) -> list[int]:
    """Hashes of key tuples that may hold at least ``hot_fraction`` of the rows.

    One pass with bounded memory; the list has at most a few times ``1 / hot_fraction``
    entries and includes every truly frequent key (it may also hold a few others).
    """
    probe = df.select(_probe(cols).alias(_PROBE))
    row = probe.stat.freqItems([_PROBE], support=hot_fraction).collect()
    return [v for v in (row[0][0] if row else []) if v is not None]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_on: list[str],
    right_on: list[str] | None = None,
    how: str = "inner",
    *,
    hot_fraction: float = 0.01,
    buckets: int | None = None,
    hot: list[int] | None = None,
    null_safe: bool = False,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    detect: bool = True,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` (``inner`` or ``left``), salting frequent left keys.

    Key names may differ between sides; all columns of both sides are kept, so callers
    should give the sides distinct column names (or aliases).  With ``null_safe`` NULL
    keys match each other (``<=>``); otherwise they match nothing.  ``extra`` adds a
    non-equi condition (for instance a validity range) built from the two sides.
    The frequent-key pass reads the key columns alone; ``detect=False`` skips it.
    """
    right_on = list(right_on or left_on)
    left_on = list(left_on)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    buckets = buckets or default_buckets(left)
    if hot is None:
        hot = frequent_keys(left, left_on, hot_fraction) if detect else []

    def eq(lc: Column, rc: Column) -> Column:
        return lc.eqNullSafe(rc) if null_safe else lc == rc

    cond = reduce(lambda a, b: a & b, [eq(left[l], right[r]) for l, r in zip(left_on, right_on)])
    if extra is not None:
        cond = cond & extra(left, right)
    # Rows whose key holds NULL match nothing (unless NULL-safe); hashing them would put
    # them all in one partition, so in a left join they are spread like hot keys.
    spread_nulls = how == "left" and not null_safe
    if buckets <= 1 or not (hot or spread_nulls):
        return left.join(right, cond, how)

    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in left_on])
    hot_set = F.array(*[F.lit(h) for h in hot]) if hot else None
    is_hot_left = F.array_contains(hot_set, _probe(left_on)) if hot else F.lit(False)
    if spread_nulls:
        is_hot_left = is_hot_left | has_null
    is_hot_right = F.array_contains(hot_set, _probe(right_on)) if hot else F.lit(False)
    left = left.withColumn(
        SALT, F.when(is_hot_left, F.floor(F.rand() * buckets).cast("int")).otherwise(F.lit(0))
    )
    right = right.withColumn(
        SALT,
        F.explode(
            F.when(is_hot_right, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    cond = cond & (left[SALT] == right[SALT])
    joined = left.join(right, cond, how).drop(left[SALT]).drop(right[SALT])
    return joined
