"""Parsing raw text and spreadsheet values into typed columns.

Every function returns a Column built only from built-in Spark expressions, so
the parsing runs inside whole-stage code generation and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 4)

# Invoice time formats written by the exports: ISO "yyyy-MM-dd HH:mm:ss" and
# the spreadsheet-style "M/d/yyyy H:mm".
_ISO_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_US_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# Whole-number text, optionally followed by a point and zeros only ("12.0").
_WHOLE = r"^([+-]?\d+)(\.0+)?\z"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def parse_timestamp(c: Column, dtype: T.DataType) -> Column:
    """Invoice time as timestamp_ntz; unparseable text gives null.

    Text is matched against the two export formats (one pattern test each),
    its fields are cut out by position or by a single split, and the value is
    assembled with try_make_timestamp_ntz, which is time-zone free and null for
    impossible dates such as 2/30/2023.
    """
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return c.cast(T.TimestampNTZType())
    s = c.cast("string")
    iso = F.try_make_timestamp_ntz(
        _int(F.substring(s, 1, 4)), _int(F.substring(s, 6, 2)), _int(F.substring(s, 9, 2)),
        _int(F.substring(s, 12, 2)), _int(F.substring(s, 15, 2)), _int(F.substring(s, 18, 2)),
    )
    parts = F.split(s, "[/ :]")
    us = F.try_make_timestamp_ntz(
        _int(parts.getItem(2)), _int(parts.getItem(0)), _int(parts.getItem(1)),
        _int(parts.getItem(3)), _int(parts.getItem(4)), F.lit(0),
    )
    return (
        F.when(s.rlike(_ISO_TS), iso)
        .when(s.rlike(_US_TS), us)
        .otherwise(F.lit(None).cast(T.TimestampNTZType()))
    )


def parse_quantity(c: Column, dtype: T.DataType) -> Column:
    """Units as int: whole-number text ("12", "-3", "12.0") or an integral value."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast("int")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = c.cast("double")
        return F.when(~F.isnan(d) & (d == F.floor(d)), c.try_cast("int"))
    s = c.cast("string")
    return F.when(s.rlike(_WHOLE), F.substring_index(s, ".", 1).try_cast("int"))


def parse_price(c: Column, dtype: T.DataType) -> Column:
    """Unit price as decimal(18,4); NaN, null and unparseable values give null."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), F.round(c, 4).try_cast(PRICE_TYPE))
    if isinstance(dtype, (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.try_cast(PRICE_TYPE)
    return c.cast("string").try_cast(PRICE_TYPE)


def customer_text(c: Column, dtype: T.DataType) -> Column:
    """One text form per customer number, or null when there is none.

    Text loses a single trailing ".0" (12345.0 -> 12345, 10.05 unchanged);
    a double holding a whole number becomes its digits.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
        return F.when(whole, c.cast("long").cast("string")).otherwise(
            F.when(~F.isnan(c), c.cast("string"))
        )
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("string")
    s = c.cast("string")
    return F.when(s.endswith(".0"), F.substr(s, F.lit(1), F.length(s) - 2)).otherwise(s)


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a raw value as text the way a spreadsheet export would show it.

    Whole numbers print without a fraction, doubles in Java's shortest
    round-trip form (13085.0 stays 13085.0) and timestamps as
    yyyy-MM-dd HH:mm:ss. Text is returned unchanged.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("string")
    return c.cast("string")
