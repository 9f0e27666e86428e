"""Congestion episodes and inventory changes against a plain loop over the records."""

from __future__ import annotations

import json
import random

import duckdb
import pytest

from switchyard import jobs
from switchyard.operators import changes, records
from switchyard.operators.catalog import interface_catalog
from switchyard.sources import feeds

from .compare import norm
from .conftest import data_dir
from .records import frame, queue_entry, record


def episodes(samples, limits):
    """Rows (seq, pos, interface, start, end, n, peak) from samples (interface, timestamp, seq, pos, depth)."""
    found = []
    for name in {s[0] for s in samples} & set(limits):
        high, low = limits[name]
        current = None
        for _, time, seq, pos, depth in sorted(s for s in samples if s[0] == name):
            if current is None and depth >= high:
                current = [seq, pos, name, time, None, 1, depth]
                found.append(current)
            elif current is not None and depth <= low:
                current[4], current = time, None
            elif current is not None:
                current[5], current[6] = current[5] + 1, max(current[6], depth)
    return sorted((tuple(e) for e in found), key=lambda e: e[:2])


def test_episodes_of_one_busy_interface_in_many_ranges(spark):
    """Made-up depths; the thresholds of ``b:1`` overlap, so some samples both open and close."""
    rng = random.Random(3)
    limits = {"a:1": (90, 20), "b:1": (30, 60), "c:1": (10, 5)}
    status = [{"name": n, "status": {"queue_status": {"dt_high": h, "dt_low": l}}} for n, (h, l) in limits.items()]
    status += [{"name": "d:1", "status": {"queue_status": {"dt_high": 1}}}]
    rows = [record(0, interfaces=status)]
    for seq in range(1, 400):
        name = rng.choice(["a:1"] * 4 + ["b:1", "b:1", "d:1"])
        rows.append(record(seq, rng.randrange(2000), [queue_entry(name, rng.choice([None, rng.randrange(100)]))]))
    feed = frame(spark, rows + rows[:50])
    samples = [(r["interface"][0]["name"], r["timestamp"], r["seq"], 0, r["interface"][0]["stats"]["queue_stats"]["queue_depth"] or 0) for r in rows[1:]]
    for span in (7, 100, 10_000):
        got = changes.congestion_episodes(records.queue_samples(feed), feed, span)
        got = got.selectExpr("seq", "pos", "interface", "unix_micros(started_at)", "unix_micros(ended_at)", "n_samples", "peak_depth")
        assert sorted(map(tuple, got.collect()), key=lambda e: e[:2]) == episodes(samples, limits)


def leaves(message, path=""):
    for name, value in (message or {}).items():
        if path + name not in ("name", "stats"):
            if isinstance(value, dict):
                yield from leaves(value, f"{path}{name}.")
            elif value is not None:
                text = json.dumps(value, separators=(",", ":"), ensure_ascii=False) if isinstance(value, list) else str(value)
                yield path + name, text.lower() if isinstance(value, bool) else text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inventory_changes_equal_a_loop(spark, folder):
    d = data_dir(folder)
    both = " UNION ALL ".join(f"SELECT seq, timestamp, system, interface FROM '{d}/{t}_feed.parquet'" for t in ("queue", "traffic"))
    last, want, seen = {}, set(), set()
    for seq, system, interfaces in duckdb.sql(f"SELECT seq, system, interface FROM ({both}) WHERE timestamp IS NULL ORDER BY seq").fetchall():
        if seq in seen:
            continue
        seen.add(seq)
        messages = [("device", None, system)] if system else [("interface", i, e) for i, e in enumerate(interfaces)]
        for kind, pos, message in messages:
            new, old = dict(leaves(message)), last.get((kind, message["name"]))
            if old is not None:
                want |= {(seq, pos, kind, message["name"], f, old.get(f), new.get(f)) for f in old.keys() | new.keys() if old.get(f) != new.get(f)}
            last[kind, message["name"]] = new
    got = [tuple(map(norm, r)) for r in jobs.inventory_changes(spark, d).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_episodes_of_the_stored_feed_equal_a_loop(spark):
    d = data_dir("odd")
    samples = [tuple(r) for r in jobs.queue_samples(spark, d).selectExpr("interface", "unix_micros(ts)", "seq", "pos", "queue_depth").collect()]
    announced = interface_catalog(feeds.queue_feed(spark, d)).select("interface", "queue_status.dt_high", "queue_status.dt_low").collect()
    want = episodes(samples, {name: (high, low) for name, high, low in announced if high is not None and low is not None})
    got = jobs.congestion_episodes(spark, d).selectExpr("seq", "pos", "interface", "unix_micros(started_at)", "unix_micros(ended_at)", "n_samples", "peak_depth")
    assert want and sorted(map(tuple, got.collect()), key=lambda e: e[:2]) == want
