"""Scalar helpers: name cleaning, Java-style doubles, padding, intervals."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchyard.functions.scalar import _java_double, clean_name, interval_micros, pad_series


def test_java_double_text():
    assert _java_double(20.0) == "20.0"
    assert _java_double(9.6) == "9.6"
    assert _java_double(8e-4) == "8.0E-4"
    assert _java_double(1e7) == "1.0E7"
    assert _java_double(12345678.9) == "1.23456789E7"
    assert _java_double(0.001) == "0.001"


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_reads_back(x):
    assert float(_java_double(x).replace("E", "e")) == x


def test_clean_name_is_idempotent(spark):
    # Made-up request names, some JSON-escaped.
    names = ["sw1:xe-0\\/0\\/1", " x ", None, "a\\\\b", "plain"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = [r[0] for r in df.select(clean_name("n")).collect()]
    twice = [r[0] for r in df.select(clean_name(clean_name("n"))).collect()]
    assert once == ["sw1:xe-0/0/1", " x ", None, "ab", "plain"]
    assert once == twice


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([([1, 2, 3],)], "a array<bigint>")
    assert df.select(pad_series("a", 5, F.lit(0).cast("long"))).first()[0] == [1, 2, 3, 0, 0]
    assert df.select(pad_series("a", 2, F.lit(0).cast("long"))).first()[0] == [1, 2, 3]


def test_interval_micros():
    assert interval_micros("5 seconds") == 5_000_000
    assert interval_micros("1 day") == 86_400_000_000
    assert interval_micros("5 minutes") == 300_000_000


def test_top_labels(spark):
    from switchyard.operators.queues import top_labels

    delays = [20.0, 9.6, 0.0008, 1.5e7, 0.0, None]
    history = spark.createDataFrame([(i, f"d:{i}", x) for i, x in enumerate(delays)], "entry_order int, interface string, latency_us double")
    got = [r.label for r in top_labels(history).orderBy("entry_order").collect()]
    assert got == ["d:0: 20.0", "d:1: 9.6", "d:2: 8.0E-4", "d:3: 1.5E7", "d:4: 0.0", "d:5: null"]
