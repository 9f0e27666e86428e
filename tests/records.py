"""Builders of small telemetry records for tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from switchyard.schema import RECORD

T0 = 1_793_577_600_000_000  # 2026-11-02T00:00:00Z in microseconds


def queue_entry(name, depth):
    return {"name": name, "stats": {"queue_stats": {"queue_depth": depth}}}


def traffic_entry(name, **metrics):
    return {"name": name, "stats": {"traffic_stats": metrics}}


def link_entry(name, speed, with_link=True):
    return {"name": name, "status": {"link": {"speed": speed}} if with_link else {}}


def record(seq, timestamp=None, interfaces=(), system=None):
    return {
        "seq": seq,
        "received_at": dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq),
        "timestamp": timestamp,
        "system": system,
        "interface": list(interfaces),
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD)
