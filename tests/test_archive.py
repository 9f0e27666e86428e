"""A rerun of the archive replaces the days it writes and leaves others alone."""

from __future__ import annotations

from switchyard.operators.archive import archive_samples

from .records import T0, frame, queue_entry, record, traffic_entry

DAY = 86_400_000_000


def test_reruns_replace_only_the_days_they_write(spark, tmp_path):
    path = f"{tmp_path}/archive"
    traffic = frame(spark, [record(9, T0 + DAY, [traffic_entry("a:1", txpps=1)])])

    def run(*rows):
        found = archive_samples(frame(spark, [record(s, t, [queue_entry("a:1", s)] * n) for s, t, n in rows]), traffic, path)
        return sorted((r.day.day, r.feed, r.n_records, r.n_entries) for r in found.collect())

    first = run((1, T0, 2), (1, T0, 2), (2, T0 + 5, 1), (3, T0 + DAY, 1))
    assert first == [(2, "queue", 2, 3), (3, "queue", 1, 1), (3, "traffic", 1, 1)]
    assert run((1, T0, 2), (2, T0 + 5, 1), (3, T0 + DAY, 1)) == first
    # The first day is not written again, and so neither reported nor changed.
    assert run((4, T0 + DAY, 3)) == [(3, "queue", 1, 3), (3, "traffic", 1, 1)]
    stored = spark.read.parquet(path)
    assert sorted(r.seq for r in stored.collect()) == [1, 1, 2, 4, 4, 4, 9]
