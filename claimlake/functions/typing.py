"""Text-to-type conversions of the clean layer.

Every conversion is a plain Catalyst expression (no Python), and every malformed value gives
NULL instead of failing the job, whether or not ANSI mode is on.  Regular-expression guards
restrict inputs to ASCII forms, because Spark's own casts accept more (full-width digits,
a leading space in dates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Delivered text formats of dates and times.
DATE_PATTERN = "dd.MM.yyyy"
TIMESTAMP_PATTERN = "dd.MM.yyyy HH:mm"

_DATE_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
_TIMESTAMP_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$"
# Optional sign and digits, an optional dropped tail of a dot and digits, white space around.
_INTEGER_SHAPE = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
# A plain or exponent decimal number with white space around.
_DECIMAL_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_zero(c: Column) -> Column:
    """Year ``0000``, which the calendar parser accepts but names no real day."""
    return F.substring(c, 7, 4) == "0000"


def parse_date(c: Column | str) -> Column:
    """``dd.MM.yyyy`` naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE) & ~_year_zero(c), F.try_to_date(c, DATE_PATTERN))


def parse_timestamp(c: Column | str) -> Column:
    """``dd.MM.yyyy HH:mm`` read as UTC whatever the session time zone, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(_TIMESTAMP_SHAPE) & ~_year_zero(c),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(TIMESTAMP_PATTERN + " xx")),
    )


def parse_integer(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Trimmed optional sign and digits, a ``.digits`` tail dropped, within range; else NULL."""
    digits = F.regexp_extract(_col(c), _INTEGER_SHAPE, 1)
    return F.when(digits != "", digits.try_cast(dtype))


def parse_decimal(c: Column | str, dtype: T.DecimalType = T.DecimalType(16, 5)) -> Column:
    """Plain or exponent number, rounded half up to the scale; overflow or junk gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_SHAPE), F.trim(c).try_cast(dtype))


def convert(c: Column | str, dtype: T.DataType) -> Column:
    """Convert a text column to ``dtype`` with the rule for that type."""
    c = _col(c)
    if isinstance(dtype, T.DateType):
        return parse_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return parse_timestamp(c)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(c, dtype)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return parse_integer(c, dtype)
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def convert_typed(c: Column | str, source: T.DataType, dtype: T.DataType) -> Column:
    """Convert a column that may already be typed: text follows :func:`convert`,
    anything else is a plain NULL-on-failure cast (dates pass through, timestamps keep
    their microseconds)."""
    c = _col(c)
    if isinstance(source, T.StringType):
        return convert(c, dtype)
    if source == dtype:
        return c
    return c.try_cast(dtype)
