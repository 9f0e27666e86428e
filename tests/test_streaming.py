"""Streaming jobs equal their batch form, across micro-batches and a restart.

The feed is split by ``seq`` into small Parquet files written one after
another into a landing folder. Half the files are processed one per
trigger, the query is stopped, the rest land, and the query resumes from
its checkpoint. The result must equal the batch query over the whole feed.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.streaming import jobs as streams

from .compare import key, spark_rows
from .conftest import data_dir

FOLDER = "odd"
PIECES = 6


def _land(spark, src, landing, lo, hi, bounds):
    """Writes the feed rows of pieces lo..hi-1 (by seq range) as separate files, in order."""
    for i in range(lo, hi):
        a, b = bounds[i], bounds[i + 1]
        part = src.where((F.col("seq") >= a) & (F.col("seq") < b))
        part.coalesce(1).write.parquet(f"{landing}/piece={i:03d}")
        time.sleep(0.05)


def _bounds(src):
    lo, hi = src.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // PIECES + 1
    return [lo + i * step for i in range(PIECES)] + [hi + 1]


def _replay_twice(spark, table, start, tmp):
    src = spark.read.parquet(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
    bounds = _bounds(src)
    landing, out, ck = f"{tmp}/landing", f"{tmp}/out", f"{tmp}/ck"
    os.makedirs(landing)
    _land(spark, src, landing, 0, PIECES // 2, bounds)
    stream = lambda: streams.feed_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    streams.await_all(_as_list(start(stream(), out, ck, trigger={"availableNow": True})))
    _land(spark, src, landing, PIECES // 2, PIECES, bounds)
    streams.await_all(_as_list(start(stream(), out, ck, trigger={"availableNow": True})))
    return out


def _as_list(q):
    return q if isinstance(q, list) else [q]


def _same(a, b):
    ac, ar = spark_rows(a)
    bc, br = spark_rows(b.select(*ac))
    ar.sort(key=key)
    br.sort(key=key)
    assert ar == br


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="switchyard-stream-")


def test_sample_latency_survives_restart(spark, tmp):
    out = _replay_twice(spark, "queue_feed", streams.start_stream_latency, tmp)
    _same(streams.read_latency(spark, out), jobs.sample_latency(spark, data_dir(FOLDER)))


def test_traffic_windows_survive_restart(spark, tmp):
    out = _replay_twice(spark, "traffic_feed", streams.start_traffic_monitor, tmp)
    d = data_dir(FOLDER)
    windows = streams.read_traffic_windows(spark, out)
    batch = jobs.traffic_window_sums(spark, d)
    assert batch.count() > 0
    _same(windows, batch)


@pytest.mark.parametrize("name, batch", [("traffic_monitor_snapshot", "traffic_snapshot"), ("device_catalog_stream", "device_catalog")])
def test_streamed_tables_equal_their_batch_form(spark, name, batch):
    got, want = getattr(streams, name)(spark, data_dir(FOLDER)), getattr(jobs, batch)(spark, data_dir(FOLDER))
    assert want.count() > 0
    _same(got.select(want.columns), want)
