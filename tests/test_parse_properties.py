"""Text parsers agree with plain-Python definitions on generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.parse import customer_text, parse_quantity, parse_timestamp

WHOLE = re.compile(r"[+-]?\d+(\.0+)?")


def expected_quantity(s):
    if s is None or not WHOLE.fullmatch(s):
        return None
    v = int(s.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def expected_timestamp(s):
    if s is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        fmt = "%Y-%m-%d %H:%M:%S"
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", s):
        fmt = "%m/%d/%Y %H:%M"
    else:
        return None
    try:
        return dt.datetime.strptime(s, fmt)
    except ValueError:
        return None


def expected_customer(s):
    if s is None:
        return None
    return s[:-2] if s.endswith(".0") else s


quantities = st.one_of(
    st.none(),
    st.integers(-10**12, 10**12).map(str),
    st.integers(-500, 500).map(lambda i: f"{i}.0"),
    st.integers(0, 500).map(lambda i: f"{i}.00"),
    st.sampled_from(["1.5", " 4", "abc", "", "+5", "-0", "6.", ".0", "1e3", "12.01"]),
)
timestamps = st.one_of(
    st.none(),
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2040, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2040, 1, 1)).map(
        lambda d: f"{d.month}/{d.day}/{d.year} {d.hour}:{d.minute:02d}"),
    st.sampled_from(["2/30/2023 10:00", "2023-13-01 10:00:00", "13/1/2023 1:00", "2023-01-01", "x",
                     "2023-02-29 00:00:00", "2/29/2024 23:59", "1/1/2023 24:00"]),
)
customers = st.one_of(st.none(), st.integers(0, 10**7).map(str), st.integers(0, 10**7).map(lambda i: f"{i}.0"),
                      st.sampled_from(["10.05", "12345.00", "7.0.0", " 12.0", "A1.0"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(quantities, timestamps, customers), min_size=1, max_size=60))
def test_parsers_match_python(spark, rows):
    schema = "q string, t string, c string"
    df = spark.createDataFrame(rows, schema)
    s = T.StringType()
    out = df.select(
        parse_quantity(F.col("q"), s).alias("q"), parse_timestamp(F.col("t"), s).alias("t"),
        customer_text(F.col("c"), s).alias("c"),
    ).collect()
    assert [(r.q, r.t, r.c) for r in out] == [
        (expected_quantity(q), expected_timestamp(t), expected_customer(c)) for q, t, c in rows
    ]


def test_malformed_times_and_quantities_are_null(spark):
    # Made-up malformed cells: a sixtieth second and trailing line breaks.
    rows = spark.createDataFrame([("2023-01-01 10:00:60", "12\n"), ("2023-01-01 10:00:59\n", "12.0\n")], "t string, q string")
    found = rows.select(parse_timestamp(F.col("t"), T.StringType()), parse_quantity(F.col("q"), T.StringType())).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None)]
