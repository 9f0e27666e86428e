"""What the streaming jobs remember between micro-batches, kept in tables.

Every function is called once per micro-batch with the rows that no earlier
batch had (see ``sinks.each_new``). It merges them with the parts of its tables
that they fall in, using the same operators as the batch jobs. So records count
whatever the order in which they arrive, a retried batch gives the same rows
again, and a busy interface is aggregated by many tasks.

Speeds are looked up in all announcements received so far: they are few next to
the samples, and a sample that comes late still needs the speed of its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..operators import queues as Q
from ..operators import series as SR
from ..plans.ordered import DEFAULT_SPAN, last_n
from ..schema import TRAFFIC_METRICS, TRAFFIC_SUM_NAMES
from . import sinks
from .tables import PartTable, by_hash, parts_of

SUMMARY_COLUMNS = [
    "device", "interface", "current_depth", "max_depth", "min_depth", "avg_depth",
    "current_latency_us", "max_latency_us", "min_latency_us", "avg_latency_us",
]
INTERFACE = by_hash("interface")
ALERT_RANGES = 64  # of a batch's records, so that a busy interface is shared out but few states are carried on


def _samples(rows: DataFrame) -> DataFrame:
    return rows.where("kind = 's'").select("seq", "pos", "timestamp", "ts", "interface", "queue_depth")


def _table(rows: DataFrame, path: str) -> PartTable:
    return PartTable(rows.sparkSession, path)


def _speeds(rows: DataFrame, path: str, parts: list[int], batch_id: int) -> DataFrame:
    """Adds the batch's speed announcements to those at ``path``; returns all so far of the interfaces in ``parts``."""
    new = rows.where("kind = 'v'").select("interface", "seq", "pos", "speed")
    return _table(rows, path).merge(new, parts, batch_id, DataFrame.distinct, INTERFACE)


def update_summary(rows: DataFrame, path: str, batch_id: int) -> None:
    """Depth statistics and the delays they imply."""
    parts = parts_of(rows, INTERFACE)
    speeds = _speeds(rows, f"{path}_speeds", parts, batch_id)
    stats = _table(rows, f"{path}_stats").merge(Q.depth_stats(_samples(rows)), parts, batch_id, Q.merge_depth_stats, INTERFACE)
    priced = Q.price_depth_stats(stats, speeds)
    for name in ("current", "max", "min", "avg"):
        priced = priced.withColumnRenamed(f"{name}_us", f"{name}_latency_us")
    _table(rows, path).replace(priced.select(*SUMMARY_COLUMNS), parts, batch_id, INTERFACE)


def append_latency(rows: DataFrame, path: str, batch_id: int) -> None:
    """The batch's samples with the speed announced before them and their delay.

    Earlier samples that an announcement in this batch precedes are written again
    with the speed that now holds for them.
    """
    speeds = _speeds(rows, f"{path}_speeds", parts_of(rows, INTERFACE), batch_id)
    samples = _samples(rows).drop("timestamp")
    if batch_id > 0:
        changed = rows.where("kind = 'v'").groupBy("interface").agg(F.min("seq").alias("since"))
        first = changed.agg(F.min("since")).first()[0]
        if first is not None:
            earlier = rows.sparkSession.read.parquet(path).where((F.col("batch_id") < batch_id) & (F.col("seq") > first))
            earlier = earlier.join(changed, "interface").where("seq > since").dropDuplicates(["seq", "pos"])
            samples = samples.unionByName(earlier.select(samples.columns))
    priced = Q.sample_latency(samples, speeds).withColumn("pos", F.col("pos").cast("int"))
    sinks.write_batch(priced, path, batch_id)


def append_alerts(rows: DataFrame, path: str, batch_id: int) -> None:
    """The alerts that the batch raises and clears; a table beside them keeps where each interface stands.

    Alerts count once that table includes their batch, so a batch that stopped halfway leaves none.
    """
    rows = rows.persist()
    states, parts = _table(rows, f"{path}_state"), parts_of(rows, INTERFACE)
    before = states.read(states.before(batch_id), parts)
    before = rows.sparkSession.createDataFrame([], A.STATE) if before is None else before
    new = A.new_rows(rows, before).persist()
    low, high = new.agg(F.min("seq"), F.max("seq")).first()
    span = max(DEFAULT_SPAN, ((high or 0) - (low or 0)) // ALERT_RANGES)
    steps = A.steps_of_new(new, before, span).persist()
    sinks.write_batch(A.alerts(steps), path, batch_id)
    states.replace(A.last_states(steps), parts, batch_id, INTERFACE)
    steps.unpersist()
    new.unpersist()
    rows.unpersist()


def update_queue_series(rows: DataFrame, path: str, batch_id: int, n: int = SR.DEFAULT_N) -> None:
    """The last n depths, delays and running averages per interface."""
    parts, samples = parts_of(rows, INTERFACE), _samples(rows)
    speeds = _speeds(rows, f"{path}_speeds", parts, batch_id)
    last = _table(rows, f"{path}_last").merge(
        samples.drop("timestamp", "ts"), parts, batch_id, lambda df: last_n(df, "interface", ["seq", "pos"], n), INTERFACE
    )
    slots = _table(rows, f"{path}_slots").merge(SR.slot_sums(samples), parts, batch_id, lambda df: SR.merge_slots(df, n), INTERFACE)
    series = (
        SR.depth_series(last, n).withColumnRenamed("series", "depth")
        .join(SR.latency_series(last, speeds, n).withColumnRenamed("series", "latency"), "interface")
        .join(SR.running_avg_of_slots(slots, n).withColumnRenamed("series", "running_avg"), "interface")
    )
    _table(rows, path).replace(series, parts, batch_id, INTERFACE)


def update_traffic_series(rows: DataFrame, path: str, batch_id: int, n: int = SR.DEFAULT_N) -> None:
    """The last n values of each traffic chart per interface."""
    new, parts = rows.select("interface", "seq", "pos", *TRAFFIC_METRICS), parts_of(rows, INTERFACE)
    last = _table(rows, f"{path}_last").merge(new, parts, batch_id, lambda df: last_n(df, "interface", ["seq", "pos"], n), INTERFACE)
    _table(rows, path).replace(SR.traffic_series(last, n), parts, batch_id, INTERFACE)


def add_totals(sums: DataFrame, path: str, batch_id: int) -> None:
    """Adds sums per interface to the running totals at ``path``."""
    names = [c for c in sums.columns if c != "interface"]

    def add(df: DataFrame) -> DataFrame:
        return df.groupBy("interface").agg(*[F.sum(c).alias(c) for c in names])

    sums = sums.persist()
    _table(sums, path).merge(sums, parts_of(sums, INTERFACE), batch_id, add, INTERFACE)
    sums.unpersist()


def update_snapshot(windows: DataFrame, path: str, batch_id: int) -> None:
    """Each interface's latest window; rows of an older one change nothing."""

    def latest(df: DataFrame) -> DataFrame:
        sums = df.groupBy("interface", "window_start").agg(*[F.sum(c).alias(c) for c in TRAFFIC_SUM_NAMES])
        last = sums.groupBy("interface").agg(F.max_by(F.struct("window_start", *TRAFFIC_SUM_NAMES), "window_start").alias("w"))
        return last.select("interface", "w.*")

    windows = windows.select("interface", "window_start", *TRAFFIC_SUM_NAMES)
    _table(windows, path).merge(windows, parts_of(windows, INTERFACE), batch_id, latest, INTERFACE)


def update_catalog(rows: DataFrame, path: str, batch_id: int) -> None:
    """The latest announcement (``seq, pos, message``) per ``name``."""

    def latest(df: DataFrame) -> DataFrame:
        last = df.groupBy("name").agg(F.max_by(F.struct("seq", "pos", "message"), F.struct("seq", "pos")).alias("w"))
        return last.select("name", "w.*")

    part = by_hash("name")
    _table(rows, path).merge(rows, parts_of(rows, part), batch_id, latest, part)
