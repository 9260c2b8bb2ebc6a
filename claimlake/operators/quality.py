"""Composite-key and required-column checks.

A check is a one-row report DataFrame computed in a single aggregation: rows are first
grouped by the key tuple (NULL equal to NULL, as grouping treats it), which Spark combines
map-side, so a key held by a large share of the rows never lands whole in one task.  The
raising wrappers run that one job and fail with the key and both counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.specs import key_columns, required_columns

REPORT_COLUMNS = ["TABLE_NAME", "ROWS", "DISTINCT_KEYS", "NULL_REQUIRED", "PASSED"]


class KeyCheckError(AssertionError):
    """A table failed its composite-key or required-column check."""


def key_report(
    df: DataFrame,
    keys: list[str],
    required: list[str] = (),
    table_name: str | None = None,
) -> DataFrame:
    """One row: TABLE_NAME, ROWS, DISTINCT_KEYS, REPEATED_KEYS, NULL_REQUIRED, PASSED.

    DISTINCT_KEYS counts distinct key tuples with NULL equal to NULL, tuples holding NULL
    included.  PASSED is true when every row has its own key and no required column is
    NULL; an empty table passes.
    """
    if not keys:
        raise ValueError("a key check needs at least one key column")
    null_required = (
        sum((F.col(c).isNull().cast("long") for c in required), F.lit(0).cast("long"))
        if required
        else F.lit(0).cast("long")
    )
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(null_required > 0, 1).otherwise(0)).alias("_nulls"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ROWS"),
        F.count(F.lit(1)).cast("long").alias("DISTINCT_KEYS"),
        F.count_if(F.col("_n") > 1).cast("long").alias("REPEATED_KEYS"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("NULL_REQUIRED"),
    )
    return totals.select(
        F.lit(table_name).cast(T.StringType()).alias("TABLE_NAME"),
        "ROWS",
        "DISTINCT_KEYS",
        "REPEATED_KEYS",
        "NULL_REQUIRED",
        ((F.col("ROWS") == F.col("DISTINCT_KEYS")) & (F.col("NULL_REQUIRED") == 0)).alias("PASSED"),
    )


def declared_keys(df: DataFrame) -> list[str]:
    """Key columns flagged in the DataFrame's field metadata; raises if there are none."""
    keys = key_columns(df.schema)
    if not keys:
        raise ValueError("no primary key columns flagged in the schema metadata")
    return keys


def check_report(
    df: DataFrame,
    keys: list[str] | None = None,
    required: list[str] | None = None,
    table_name: str | None = None,
) -> dict:
    """Run the check once and return the report as a dict (keys from metadata by default)."""
    keys = list(keys) if keys is not None else declared_keys(df)
    required = list(required) if required is not None else required_columns(df.schema)
    row = key_report(df, keys, required, table_name).collect()[0]
    out = row.asDict()
    out["KEYS"] = keys
    return out


def raise_for_report(report: dict) -> None:
    """Fail with the key, both counts and the NULL count when the report did not pass."""
    if report["PASSED"]:
        return
    name = report.get("TABLE_NAME") or "table"
    if report["ROWS"] != report["DISTINCT_KEYS"]:
        raise KeyCheckError(
            f"{name}: {report['REPEATED_KEYS']} values of {', '.join(report['KEYS'])} repeat "
            f"({report['ROWS']} rows, {report['DISTINCT_KEYS']} distinct keys)"
        )
    raise KeyCheckError(
        f"Required columns of {name} hold NULL in {report['NULL_REQUIRED']} rows"
    )


def assert_key_unique(
    df: DataFrame,
    keys: list[str] | None = None,
    required: list[str] | None = None,
    table_name: str | None = None,
) -> dict:
    """Check the key (and required columns) and raise :class:`KeyCheckError` on failure."""
    report = check_report(df, keys, required, table_name)
    raise_for_report(report)
    return report
