"""Typing rules against a plain Python statement of the same rules, on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.functions.typing import parse_decimal, parse_integer

ALPHABET = "0123456789 +-.eE,x\t"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=200)


def expected_long(text: str):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]+)?\s*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def expected_decimal(text: str):
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 11 else None


@settings(max_examples=4, deadline=None)
@given(texts)
def test_integer_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_integer(F.col("v"))).collect()]
    assert got == [expected_long(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(texts)
def test_decimal_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    assert got == [expected_decimal(v) for v in values]


def expected_date(text: str):
    import datetime as dt

    m = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", text)
    if not m or int(m.group(3)) == 0:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


date_texts = st.lists(
    st.one_of(
        st.builds(lambda d, m, y: f"{d:02d}.{m:02d}.{y:04d}",
                  st.integers(0, 32), st.integers(0, 13), st.integers(1000, 2999)),
        st.builds(lambda d, m, y: f"{d}.{m}.{y}", st.integers(1, 31), st.integers(1, 12), st.integers(0, 99)),
        st.text(alphabet="0123456789.- :", max_size=12),
    ),
    min_size=50, max_size=200,
)


@settings(max_examples=4, deadline=None)
@given(date_texts)
def test_date_rule_matches_its_statement(spark, values):
    from claimlake.functions.typing import parse_date

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date(F.col("v"))).collect()]
    assert got == [expected_date(v) for v in values]


def expected_epoch(text: str):
    import datetime as dt

    m = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})", text)
    if not m or int(m.group(3)) == 0:
        return None
    try:
        stamp = dt.datetime(int(m.group(3)), int(m.group(2)), int(m.group(1)),
                            int(m.group(4)), int(m.group(5)), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(stamp.timestamp())


stamp_texts = st.lists(
    st.one_of(
        st.builds(lambda d, mo, y, h, mi: f"{d:02d}.{mo:02d}.{y:04d} {h:02d}:{mi:02d}",
                  st.integers(1, 31), st.integers(1, 12), st.integers(1900, 2100),
                  st.integers(0, 25), st.integers(0, 61)),
        st.text(alphabet="0123456789.: ", max_size=18),
    ),
    min_size=50, max_size=200,
)


@settings(max_examples=4, deadline=None)
@given(stamp_texts)
def test_timestamp_rule_matches_its_statement(spark, values):
    from claimlake.functions.typing import parse_timestamp

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_timestamp(F.col("v")))).collect()]
    assert got == [expected_epoch(v) for v in values]
