"""Property checks of the text rules against Python's own formatting and parsing."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlake.functions import fields as fx


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=300))
def test_fixed5_is_percent_5f(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(fx.fixed5("v")).collect()]
    assert got == ["%.5f" % v for v in values]


def python_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return float("nan")
    if low in ("inf", "+inf", "infinity", "+infinity", "-inf", "-infinity"):
        return float(low.replace("infinity", "inf"))
    if "_" in t or not t or any(c not in "0123456789+-.eE" for c in t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


number_texts = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["n/a", "-", "", "1,25", "1d", "NaN", "-Infinity", " 7 ", "1e", ".", "+.5"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=200))
def test_read_number_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fx.read_number("t")).collect()]
    for text, value in zip(texts, got):
        want = python_number(text)
        if want is None or value is None:
            assert want is value, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                          st.booleans()), min_size=1, max_size=200))
def test_acquisition_date_agrees_with_python(spark, parts):
    import datetime as dt

    texts = [f"{y:04d}-{m:02d}-{d:02d}" if pad else f"{y:04d}-{m}-{d}" for y, m, d, pad in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fx.acquisition_date(F.col("t"))).collect()]
    for (y, m, d, _), value in zip(parts, got):
        try:
            want = dt.date(y, m, d)
        except ValueError:
            want = None
        assert value == want


def test_repartitioning_the_input_changes_nothing(spark, small_dir):
    from emberlake.operators import keys
    from emberlake.operators.feed_parse import normalized_both

    batch = keys.ranked(keys.dated(normalized_both(spark, small_dir))).cache()
    one = keys.first_per_key(batch.coalesce(1), ["sensor"]).collect()
    many = keys.first_per_key(batch.repartition(13, "source_file"), ["sensor"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    ids_a = keys.dense_ids(batch.select(*keys.KEY).distinct().coalesce(1), keys.KEY, 100, partitions=3).collect()
    ids_b = keys.dense_ids(batch.select(*keys.KEY).distinct().repartition(9), keys.KEY, 100, partitions=7).collect()
    assert sorted(map(tuple, ids_a)) == sorted(map(tuple, ids_b))
    assert sorted(r.id for r in ids_a) == list(range(101, 101 + len(ids_a)))
    batch.unpersist()
