"""Hand-checked cases: queue statistics, rankings, series, traffic guards, speed changes."""

from __future__ import annotations

import pytest

from switchyard.operators import queues as Q
from switchyard.operators import records as R
from switchyard.operators import traffic as T

from .records import T0, frame, link_entry, queue_entry, record, traffic_entry

SEC = 1_000_000

# One record per second with four interfaces; speeds announced first.
DEPTHS = {
    "sw1:a": (10_000_000_000, [10000, 25000, 12000]),
    "sw1:b": (1_000_000_000, [2000, 3000, 6000]),
    "sw1:c": (40_000_000_000, [30000, 20000, 10000]),
    "sw2:d": (10_000_000_000, [5000, 1000, 4000]),
}


@pytest.fixture(scope="module")
def g1(spark):
    rows = [record(1, None, [link_entry(n, sp) for n, (sp, _) in DEPTHS.items()])]
    for i in range(3):
        rows.append(record(10 + i, T0 + i * SEC, [queue_entry(n, ds[i]) for n, (_, ds) in DEPTHS.items()]))
    # A repeated delivery of the last record must not count twice.
    rows.append(rows[-1])
    feed = frame(spark, rows)
    return R.queue_samples(feed), R.queue_samples(feed, dedupe=False), R.speed_versions(feed)


def test_queue_summary(g1):
    q, _, _ = g1
    got = {r.interface: tuple(r)[2:] for r in Q.queue_summary(q).collect()}
    assert got == {
        "sw1:a": (12000, 25000, 10000, 15666),
        "sw1:b": (6000, 6000, 2000, 3666),
        "sw1:c": (10000, 30000, 10000, 20000),
        "sw2:d": (4000, 5000, 1000, 3333),
    }


def test_rankings(g1):
    q, raw, v = g1
    assert [r.interface for r in Q.top_interfaces(raw, v).collect()] == ["sw1:c", "sw1:a", "sw1:b"]
    assert [r.interface for r in Q.top_interfaces_by_latency(raw, v).orderBy("rank").collect()] == ["sw1:b", "sw1:a", "sw1:c"]
    lat = {r.interface: r.latency_us for r in Q.top_interfaces(raw, v).collect()}
    assert lat == {"sw1:c": 6.0, "sw1:a": 20.0, "sw1:b": 48.0}
    hist = Q.top_history(raw, v).orderBy("entry_order").collect()
    assert [r.interface for r in hist] == ["sw1:c", "sw1:a", "sw2:d", "sw1:b"]


def test_traffic_guards_and_windows(spark):
    rows = [
        record(1, T0 + 0 * SEC, [traffic_entry("x:1", txdroppkt=5, rxdroppkt=1, rxcrcerr=2, txpps=100)]),
        record(2, T0 + 2 * SEC, [traffic_entry("x:1", txdroppkt=7, txpps=200)]),
        record(3, T0 + 4 * SEC, [traffic_entry("x:1", rxdroppkt=4, rxcrcerr=1, txpps=300)]),
        record(4, T0 + 5 * SEC, [traffic_entry("x:1", txdroppkt=1, rxdroppkt=0, rxcrcerr=0, txpps=50)]),
        record(5, T0 + 6 * SEC, []),  # a sample without interfaces gives no rows
    ]
    feed = frame(spark, rows)
    t = R.traffic_samples(feed)
    w = {(r.window_start.second): (r.tx_drops, r.rx_drops, r.rx_crc_errors, r.tx_pps)
         for r in T.traffic_window_sums(t).collect()}
    assert w == {0: (12, 1, 2, 300), 5: (1, 0, 0, 50)}
    snap = T.traffic_snapshot(T.traffic_window_sums(t)).collect()[0]
    assert (snap.window_start.second, snap.tx_drops, snap.tx_pps) == (5, 1, 50)
    tot = T.error_totals(R.error_samples(feed)).collect()[0]
    assert (tot.total_tx_drops, tot.total_rx_drops, tot.total_rx_crc_errors) == (6, 5, 3)


def test_speed_changes(spark):
    rows = [
        record(1, T0, [queue_entry("p:1", 10000)]),
        record(2, None, [link_entry("p:1", 10_000_000_000)]),
        record(3, T0 + SEC, [queue_entry("p:1", 10000)]),
        record(4, None, [link_entry("p:1", 1_000_000_000)]),
        record(5, T0 + 2 * SEC, [queue_entry("p:1", 10000)]),
        record(6, None, [link_entry("p:1", 0, with_link=False)]),
        record(7, T0 + 3 * SEC, [queue_entry("p:1", 10000)]),
    ]
    feed = frame(spark, rows)
    got = {r.seq: r.latency_us for r in Q.sample_latency(R.queue_samples(feed), R.speed_versions(feed)).collect()}
    assert got == {1: None, 3: 8.0, 5: 80.0, 7: None}


def test_asof_across_buckets(spark):
    """Forcing many tiny buckets gives the same as-of result as one bucket."""
    from switchyard.plans.ordered import asof_latest
    from pyspark.sql import functions as F

    # Samples and announcements are different records, so their seqs differ.
    fact_seqs = [s for s in range(1, 200, 3) if s % 17]
    facts = spark.createDataFrame([("k", s, 0) for s in fact_seqs], "interface string, seq long, pos int")
    vers = spark.createDataFrame([("k", s, 0, s * 10) for s in range(0, 200, 17)], "interface string, seq long, pos int, speed long")
    v = vers.select("interface", "seq", "pos", F.struct("speed").alias("sp"))
    one = {r.seq: r.a.speed if r.a else None for r in asof_latest(facts, v, "interface", "sp", out="a").collect()}
    many = {r.seq: r.a.speed if r.a else None for r in asof_latest(facts, v, "interface", "sp", out="a", span=3).collect()}
    brute = {s: max([x * 10 for x in range(0, 200, 17) if x < s], default=None) for s in fact_seqs}
    assert one == brute and many == brute


def test_running_total_across_buckets(spark):
    from switchyard.plans.ordered import running_total

    df = spark.createDataFrame([("k", i, (i * 37) % 11) for i in range(100)] + [("j", i, i) for i in range(5)],
                               "interface string, slot long, v long")
    got = {(r.interface, r.slot): (r.s, r.m) for r in running_total(
        running_total(df, "interface", "slot", {"v": "s"}, "sum", span=7),
        "interface", "slot", {"v": "m"}, "max", span=5).collect()}
    for key_ in ["k", "j"]:
        vals = [(r[1], r[2]) for r in df.collect() if r[0] == key_]
        vals.sort()
        acc, mx = 0, None
        for slot, v in vals:
            acc += v
            mx = v if mx is None else max(mx, v)
            assert got[(key_, slot)] == (acc, mx)


def test_one_outlying_time_does_not_fill_a_bucket(spark):
    from switchyard.plans.ordered import bucket_column

    df = spark.createDataFrame([(0,)] + [(10**15 + i,) for i in range(1000)], "slot long")
    sizes = [r["count"] for r in df.groupBy(bucket_column("slot", 100).alias("b")).count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 1001
