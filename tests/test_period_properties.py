"""Period keys agree with a direct Python reading of the same texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from mercalake.functions import periods

texts = st.one_of(
    st.integers(0, 9999).map(lambda y: f"{y:04d}"),
    st.tuples(st.integers(1900, 2100), st.sampled_from("Qq"), st.integers(0, 9)).map(lambda t: f"{t[0]}-{t[1]}{t[2]}"),
    st.tuples(st.integers(1900, 2100), st.sampled_from(["", "M", "m"]), st.integers(0, 19)).map(
        lambda t: f"{t[0]}-{t[1]}{t[2]:02d}"
    ),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.text(alphabet="0123456789-QM ", max_size=10),
)


def expected(text: str):
    if re.fullmatch(r"\d{4}", text):
        return int(text) * 10000 + 101
    m = re.fullmatch(r"(\d{4})-[Qq]([1-4])", text)
    if m:
        return int(m.group(1)) * 10000 + ((int(m.group(2)) - 1) * 3 + 1) * 100 + 1
    m = re.fullmatch(r"(\d{4})-M?(\d{2})", text)
    if m and 1 <= int(m.group(2)) <= 12:
        return int(m.group(1)) * 10000 + int(m.group(2)) * 100 + 1
    return None


def expected_day(text: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        d = dt.date.fromisoformat(text)
    except ValueError:
        return None
    return d.year * 10000 + d.month * 100 + d.day


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_period_and_day_keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [(r[0], r[1]) for r in df.select(periods.period_key("t"), periods.day_key("t")).collect()]
    assert got == [(expected(v), expected_day(v)) for v in values]


numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f"{x:.4f}"),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet="0123456789.,-+ eNa", max_size=8),
)


def expected_number(text: str):
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_dot_decimal_reading(spark, values):
    from mercalake.functions.text import to_number

    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [expected_number(v) for v in values]
