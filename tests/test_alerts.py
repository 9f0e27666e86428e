"""Latency alerts against a plain loop over the records."""

from __future__ import annotations

import random

import pytest

from switchyard.operators import alerts
from switchyard.sources import feeds
from switchyard.streaming import jobs as streams, state

from .compare import norm
from .conftest import data_dir
from .records import frame, queue_entry, record


def expected(rows):
    """Rows (seq, pos, interface, action, threshold) from ``alerts.delay_rows``, collected."""
    limits, raised, found = {}, set(), []
    for r in sorted(set(rows), key=lambda r: (r.seq, r.pos)):
        name = r.interface
        if not r.is_sample:
            limits[name] = (r.speed, r.high, r.low)
            continue
        speed, high, low = limits.get(name, (None, None, None))
        if not speed:
            continue
        delay = r.queue_depth * 8e6 / speed
        if name not in raised and high is not None and delay >= high:
            raised.add(name)
            found.append((r.seq, r.pos, name, "raise", high))
        elif name in raised and low is not None and delay <= low:
            raised.remove(name)
            found.append((r.seq, r.pos, name, "clear", low))
    return found


def announced(name, speed, high, low):
    return {"name": name, "status": {"link": {"speed": speed}, "queue_status": {"lt_high": high, "lt_low": low}}}


def made_up_feed():
    rng = random.Random(5)
    rows = []
    for seq in range(1, 300):
        # Thresholds of b:1 may overlap; c:1 is never announced.
        name = rng.choice(["a:1"] * 5 + ["b:1", "b:1", "c:1"])
        if rng.random() < 0.1 and name != "c:1":
            high, low = (rng.choice([60, None]), 30) if name == "a:1" else (40, rng.choice([60, None, 5]))
            rows.append(record(seq, interfaces=[announced(name, rng.choice([0, 8_000_000, 8_000_000, 4_000_000]), high, low)]))
        else:
            rows.append(record(seq, seq, [queue_entry(name, rng.choice([None, rng.randrange(100)])), queue_entry("a:1", rng.randrange(100))]))
    return rows


@pytest.mark.parametrize("cuts", [[300], [40, 41, 170, 300]])
def test_alerts_equal_a_loop_however_records_are_split(spark, tmp_path, cuts):
    rows, start, path = made_up_feed(), 0, f"{tmp_path}/alerts"
    for number, end in enumerate(cuts):
        # Each batch brings the last records of the one before it again; the second one is retried.
        batch = alerts.delay_rows(frame(spark, rows[max(0, start - 5):end] + rows[start:start + 3]))
        for _ in range(2 if number == 1 else 1):
            state.append_alerts(batch, path, number)
        start = end
    got = streams.read_alerts(spark, str(tmp_path)).select("seq", "pos", "interface", "action", "threshold").collect()
    want = expected(alerts.delay_rows(frame(spark, rows)).collect())
    assert len(want) > 20 and sorted(map(tuple, got)) == want


def test_ranges_do_not_change_alerts(spark):
    rows = alerts.delay_rows(frame(spark, made_up_feed()))
    none = spark.createDataFrame([], alerts.STATE)
    got = alerts.alerts(alerts.alert_steps(rows, none, span=16)).select("seq", "pos", "interface", "action", "threshold")
    assert sorted(map(tuple, got.collect())) == expected(rows.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_alerts_of_the_stored_feed(spark, folder):
    d = data_dir(folder)
    got = streams.latency_alerts(spark, d)
    assert got.columns == ["seq", "pos", "interface", "received_at", "action", "latency_us", "threshold"]
    got = [tuple(map(norm, r)) for r in got.collect()]
    want = expected(alerts.delay_rows(feeds.queue_feed(spark, d)).collect())
    assert want and sorted((s, p, i, a, t) for s, p, i, _, a, _, t in got) == want
