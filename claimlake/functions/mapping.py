"""Column rules that map a typed claim to a serving transaction."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.typing import parse_integer

# Fixed label of the contract source system on every transaction.
SOURCE_SYSTEM_TAG = "Europe 3"
# Claim type codes and their transaction types; any other code (NULL included) is Unknown.
TRANSACTION_TYPES = {"1": "Private", "2": "Corporate"}
UNKNOWN_TYPE = "Unknown"
# Claim id prefixes and their transaction directions; any other id gives NULL.
DIRECTIONS = {"CL": "COINSURANCE", "RX": "REINSURANCE"}
# Leading run of capitals and underscores that prefixes a claim number.
ID_PREFIX = r"^[A-Z_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(claim_id: Column | str) -> Column:
    """Claim id without its leading run of ``A-Z`` and ``_`` (case-sensitive)."""
    return F.regexp_replace(_col(claim_id), ID_PREFIX, "")


def source_system_id(claim_id: Column | str) -> Column:
    """The claim number as int; NULL when it is not a plain integer or overflows."""
    return parse_integer(strip_id_prefix(claim_id), T.IntegerType())


def transaction_type(claim_type: Column | str) -> Column:
    """``'1'`` Private, ``'2'`` Corporate, anything else Unknown; compared as exact text."""
    c = _col(claim_type)
    expr = None
    for code, label in TRANSACTION_TYPES.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(UNKNOWN_TYPE)


def transaction_direction(claim_id: Column | str) -> Column:
    """COINSURANCE for ids starting ``CL``, REINSURANCE for ``RX``, otherwise NULL."""
    c = _col(claim_id)
    expr = None
    for prefix, label in DIRECTIONS.items():
        cond = c.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def source_system_tag() -> Column:
    return F.lit(SOURCE_SYSTEM_TAG)


def load_timestamp(run_ts: _dt.datetime | None = None) -> Column:
    """One processing time for every row: ``run_ts`` when given, else the query's start."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast(T.TimestampType())


def format_timestamp(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, in whatever time zone the session is.

    Fractions of a second are dropped.
    """
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(_col(c)))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string")
