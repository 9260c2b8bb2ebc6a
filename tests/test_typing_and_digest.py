"""Typing rules of the clean layer and the MD4 surrogate key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.md4 import md4_digests, md4_hex
from claimlake.functions.typing import parse_date, parse_decimal, parse_integer, parse_timestamp

RFC_VECTORS = {
    "": "31d6cfe0d16ae931b73c59d7e0c089c0",
    "a": "bde52cb31de33e46245e05fbdbd6fb24",
    "abc": "a448017aaf21d8525fc10ae87aa6729d",
    "message digest": "d9130a8164549fe818874806e1c7014b",
    "1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
    "a" * 55: "c889c81dd86c4d2e025778944ea02881",
    "a" * 56: "d5f9a9e9257077a5f08b0b92f348b0ad",
    "a" * 64: "52f5076fabd22680234a3fa9f9dc5732",
    "é": "aa927a3d3ee05750b09e58530d2bc28b",
}


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_rule(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = ["007", " 12 ", "12.7", ".5", "n/a", "2147483648", "-3", "+4", "1e3", "1_000", "0x1F", "", None, "１２"]
        got = _one(spark, values, lambda c: parse_integer(c, T.IntegerType()))
        assert got == [7, 12, 12, None, None, None, -3, 4, None, None, None, None, None, None]
        assert _one(spark, ["9999999999"], parse_integer) == [9999999999]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_and_timestamp_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        dates = ["05.03.2019", "5.3.2019", "31.02.2019", "05.03.19", " 05.03.2019", "2019-03-05",
                 "05.03.2019 10:00", "invalid_date", None, "29.02.2016"]
        assert _one(spark, dates, parse_date) == [
            dt.date(2019, 3, 5), None, None, None, None, None, None, None, None, dt.date(2016, 2, 29)]
        stamps = ["17.01.2022 13:42", "17.01.2022 13:42:00", "17.01.2022 24:00", "2022-01-17 13:42", None]
        got = _one(spark, stamps, parse_timestamp)
        assert got[0] == dt.datetime(2022, 1, 17, 13, 42)
        assert got[1:] == [None, None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_timestamps_read_as_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["17.01.2022 13:42"], lambda c: F.unix_seconds(parse_timestamp(c)))
        assert got == [int(dt.datetime(2022, 1, 17, 13, 42, tzinfo=dt.timezone.utc).timestamp())]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimal_rule(spark):
    values = ["523.21", "1.000005", "1e3", " 12.5 ", "100000000000", "1,5", "NaN", "n/a", "-246.83", "１２", None]
    got = _one(spark, values, parse_decimal)
    assert got == [Decimal("523.21000"), Decimal("1.00001"), Decimal("1000.00000"), Decimal("12.50000"),
                   None, None, None, None, Decimal("-246.83000"), None, None]


def test_md4_vectors():
    keys = list(RFC_VECTORS)
    assert md4_digests([k.encode("utf-8") for k in keys]) == [RFC_VECTORS[k] for k in keys]


def test_md4_udf_handles_nulls_and_long_ids(spark):
    from claimlake.functions.md4 import md4_digests as reference

    long_id = "CL_" + "9" * 700
    values = ["a", None, "", long_id, "é", None, "abc"]
    got = _one(spark, values, md4_hex)
    expected = [None if v is None else reference([v.encode("utf-8")])[0] for v in values]
    assert got == expected
    assert got[0] == RFC_VECTORS["a"] and got[2] == RFC_VECTORS[""]


def test_year_zero_is_not_a_day(spark):
    assert _one(spark, ["01.01.0000", "01.01.0001"], parse_date)[0] is None
    assert _one(spark, ["01.01.0000 10:00"], parse_timestamp) == [None]
