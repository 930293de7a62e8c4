"""Property checks of shared expressions against plain Python."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from boroughlens.functions import exprs as X


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=200))
def test_stable_hash_is_md5_prefix(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(X.stable_hash("t").alias("h")).collect()]
    assert got == [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:15], 16) for t in texts]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t\nab.-Z", max_size=12), min_size=1, max_size=200))
def test_strip_and_collapse_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(X.strip("t").alias("s"), X.collapse_space("t").alias("c")).collect()
    assert [r.s for r in rows] == [re.sub(r"^\s+|\s+$", "", t) for t in texts]
    assert [r.c for r in rows] == [re.sub(r"\s+", " ", t).strip() for t in texts]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=100))
def test_two_place_rounding_is_half_away_from_zero(spark, values):
    import decimal

    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(X.round_half_away("v", 2).alias("r")).collect()]
    want = [float(decimal.Decimal(repr(v * 100.0)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)) / 100.0 for v in values]
    assert got == want


def test_strip_takes_outer_space_only(spark):
    """White space before a line separator is inner text, as the separator itself stays."""
    row = spark.createDataFrame([(" \t\x0b a \u2028", "\r\n\f")], "t string, u string").select(X.strip("t"), X.strip("u")).first()
    assert tuple(row) == ("a \u2028", "")
