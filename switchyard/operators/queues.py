"""Queue depth statistics, the latency they imply, and congestion rankings.

Input is the output of ``records.queue_samples`` (``q``) and, for speeds,
``records.speed_versions`` (``versions``). Statistics cover an interface's
whole history, each sample counted once. "Current" means last to arrive:
the sample with the largest ``(seq, pos)``, not the latest timestamp.

All aggregates are one ``groupBy("interface").agg(...)`` with map-side
partial aggregation, so a hot interface costs one partial row per input
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import device_of, latency_us, slot_start_micros, top_label, interval_micros
from ..plans.ordered import DEFAULT_SPAN, asof_latest, running_total
from .records import SQL_QUEUE_SAMPLES_CTE, SQL_VERSIONS_CTE, sql_latency


def _by_arrival() -> F.Column:
    return F.struct("seq", "pos")


POS_SPAN = 1 << 31


def arrival_key() -> F.Column:
    """``(seq, pos)`` as one exact decimal that sorts the same way.

    A primitive ordering key lets ``max_by`` run in a hash aggregate with
    map-side partial aggregation, instead of a sort of every input row.
    """
    return (F.col("seq").cast("decimal(38,0)") * F.lit(POS_SPAN).cast("decimal(38,0)") + F.col("pos")).cast(
        "decimal(38,0)"
    )


def _key_seq(key: F.Column) -> F.Column:
    return F.floor(key / F.lit(POS_SPAN)).cast("long")


def _key_pos(key: F.Column) -> F.Column:
    return F.pmod(key, F.lit(POS_SPAN).cast("decimal(38,0)")).cast("int")


def queue_current(q: DataFrame) -> DataFrame:
    """Depth of the most recently received sample per interface."""
    return q.groupBy("interface").agg(F.max_by("queue_depth", arrival_key()).alias("current_depth")).select(
        device_of("interface").alias("device"), "interface", "current_depth"
    )


def queue_max(q: DataFrame) -> DataFrame:
    """Largest depth ever reported per interface."""
    return q.groupBy("interface").agg(F.max("queue_depth").alias("max_depth")).select(
        device_of("interface").alias("device"), "interface", "max_depth"
    )


def queue_min(q: DataFrame) -> DataFrame:
    """Smallest depth ever reported per interface."""
    return q.groupBy("interface").agg(F.min("queue_depth").alias("min_depth")).select(
        device_of("interface").alias("device"), "interface", "min_depth"
    )


def queue_avg(q: DataFrame) -> DataFrame:
    """Sum, count and integer average (truncated toward zero) of depths per interface.

    ``q`` must hold each sample once (see ``queue_samples(dedupe=True)``).
    """
    return (
        q.groupBy("interface")
        .agg(F.sum("queue_depth").alias("sum_depth"), F.count(F.lit(1)).alias("n"))
        .select(
            device_of("interface").alias("device"),
            "interface",
            "sum_depth",
            "n",
            F.expr("sum_depth div n").alias("avg_depth"),
        )
    )


def queue_summary(q: DataFrame) -> DataFrame:
    """Current, maximum, minimum and integer average depth per interface, in one pass."""
    return (
        q.groupBy("interface")
        .agg(
            F.max_by("queue_depth", arrival_key()).alias("current_depth"),
            F.max("queue_depth").alias("max_depth"),
            F.min("queue_depth").alias("min_depth"),
            F.sum("queue_depth").alias("_sum"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            device_of("interface").alias("device"),
            "interface",
            "current_depth",
            "max_depth",
            "min_depth",
            F.expr("_sum div _n").alias("avg_depth"),
        )
    )


def latest_speeds(versions: DataFrame) -> DataFrame:
    """Each interface's last announced speed: ``interface, speed`` (NULL if the last version has none)."""
    return versions.groupBy("interface").agg(
        F.max_by(F.struct("speed"), _by_arrival()).alias("_v")
    ).select("interface", F.col("_v.speed").alias("speed"))


def with_speed_asof(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds ``speed``: that of the interface's last version that arrived before each row.

    Later versions do not rewrite it. Rows before any version, or after a
    version without a link, get NULL.
    """
    v = versions.select("interface", "seq", "pos", F.struct("speed").alias("_speed"))
    out = asof_latest(facts, v, key="interface", value="_speed", out="_asof")
    return out.withColumn("speed", F.col("_asof.speed")).drop("_asof")


def sample_latency(q: DataFrame, versions: DataFrame) -> DataFrame:
    """Every queue sample with the speed known when it arrived and the delay it implies."""
    out = with_speed_asof(q.select("seq", "pos", "ts", "interface", "queue_depth"), versions)
    return out.select(
        "seq", "pos", "ts", "interface", "queue_depth", "speed", latency_us("queue_depth", "speed").alias("latency_us")
    )


def depth_stats(q: DataFrame) -> DataFrame:
    """Each sample as statistics of its own, for ``merge_depth_stats``."""
    depth = F.col("queue_depth")
    return q.select(
        "interface", arrival_key().alias("arrival"), depth.alias("current_depth"), depth.alias("max_depth"),
        depth.alias("min_depth"), depth.alias("sum_depth"), F.lit(1).cast("long").alias("n"),
    )


def merge_depth_stats(stats: DataFrame) -> DataFrame:
    """One row per interface from statistics of disjoint parts of its samples."""
    return stats.groupBy("interface").agg(
        F.max("arrival").alias("arrival"),
        F.max_by("current_depth", "arrival").alias("current_depth"),
        F.max("max_depth").alias("max_depth"),
        F.min("min_depth").alias("min_depth"),
        F.sum("sum_depth").alias("sum_depth"),
        F.sum("n").alias("n"),
    )


def price_depth_stats(stats: DataFrame, versions: DataFrame) -> DataFrame:
    """Depths per interface and the delays they imply.

    The current depth is priced at the speed known when that sample
    arrived; the other three at the interface's latest speed. Each interface
    has one row of ``stats``, so both speeds come from one join.
    """
    v = versions.select("interface", arrival_key().alias("_announced"), "speed")
    before = F.when(F.col("_announced") < F.col("arrival"), F.col("_announced"))
    priced = stats.join(v, "interface", "left").groupBy("interface").agg(
        *[F.first(c).alias(c) for c in stats.columns if c != "interface"],
        F.max_by("speed", before).alias("_then"),
        F.max_by("speed", "_announced").alias("_last"),
    ).withColumn("avg_depth", F.expr("sum_depth div n"))
    return priced.select(
        device_of("interface").alias("device"), "interface", "current_depth", "max_depth", "min_depth", "avg_depth",
        latency_us("current_depth", "_then").alias("current_us"),
        latency_us("max_depth", "_last").alias("max_us"),
        latency_us("min_depth", "_last").alias("min_us"),
        latency_us("avg_depth", "_last").alias("avg_us"),
    )


def latency_summary(q: DataFrame, versions: DataFrame) -> DataFrame:
    """Delay implied by the current, maximum, minimum and average depth of each interface."""
    priced = price_depth_stats(merge_depth_stats(depth_stats(q)), versions)
    return priced.select("device", "interface", "current_us", "max_us", "min_us", "avg_us")


def _max_with_latency(q: DataFrame, versions: DataFrame) -> DataFrame:
    m = q.groupBy("interface").agg(F.max("queue_depth").alias("max_depth"))
    return m.join(latest_speeds(versions), "interface", "left").select(
        "interface", "max_depth", latency_us("max_depth", "speed").alias("latency_us")
    )


def top_interfaces(q: DataFrame, versions: DataFrame, k: int = 3) -> DataFrame:
    """The k interfaces with the deepest queue ever seen, ties by name, with the delay at the latest speed.

    ``orderBy(...).limit(k)`` plans as a distributed partial top-k
    (``TakeOrderedAndProject``): no full sort.
    """
    m = _max_with_latency(q, versions)
    top = m.orderBy(F.col("max_depth").desc(), F.col("interface").asc()).limit(k)
    w = Window.orderBy(F.col("max_depth").desc(), F.col("interface").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "interface", "max_depth", "latency_us")


def top_interfaces_by_latency(q: DataFrame, versions: DataFrame, k: int = 3) -> DataFrame:
    """The k interfaces whose deepest queue means the longest delay; unknown delays last."""
    m = _max_with_latency(q, versions)
    order = [F.col("latency_us").desc_nulls_last(), F.col("interface").asc()]
    top = m.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "interface", "max_depth", "latency_us")


def top_interfaces_per_device(q: DataFrame, versions: DataFrame, k: int = 3) -> DataFrame:
    """Per device, its k interfaces with the deepest queues (partial top-k per device)."""
    m = _max_with_latency(q, versions).withColumn("device", device_of("interface"))
    w = Window.partitionBy("device").orderBy(F.col("max_depth").desc(), F.col("interface").asc())
    return (
        m.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("device", "rank", "interface", "max_depth", "latency_us")
    )


def top_history(q: DataFrame, versions: DataFrame, k: int = 3, every: str = "1 second") -> DataFrame:
    """Every interface that ever entered a time slot's top k, in order of first entry.

    In each slot of ``every`` (aligned to 1970), the interfaces that
    reported there are ranked by their running maximum depth (all their
    samples timed before the slot's end), ties by name, and the first k
    enter. ``max_depth`` is the running maximum in the last slot the
    interface entered, priced at its latest speed.
    """
    every_us = interval_micros(every)
    per_slot = q.groupBy("interface", slot_start_micros("timestamp", every_us).alias("slot")).agg(
        F.max("queue_depth").alias("slot_max")
    )
    run = running_total(per_slot, "interface", "slot", {"slot_max": "run_max"}, "max", span=DEFAULT_SPAN * every_us)
    ws = Window.partitionBy("slot").orderBy(F.col("run_max").desc(), F.col("interface").asc())
    entered = run.withColumn("rank", F.row_number().over(ws)).where(F.col("rank") <= k)
    per_if = entered.groupBy("interface").agg(
        F.min(F.struct("slot", "rank")).alias("_first"),
        F.max_by("run_max", "slot").alias("max_depth"),
    )
    # Ranks the entered interfaces (at most one row per interface).
    wo = Window.orderBy(F.col("_first.slot"), F.col("_first.rank"))
    out = per_if.join(latest_speeds(versions), "interface", "left")
    return out.select(
        F.row_number().over(wo).cast("int").alias("entry_order"),
        "interface",
        "max_depth",
        latency_us("max_depth", "speed").alias("latency_us"),
    )


def top_labels(history: DataFrame) -> DataFrame:
    """Dashboard labels ``"<interface>: <latency>"`` for the rows of ``top_history``."""
    return history.select("entry_order", top_label("interface", "latency_us").alias("label"))


def metric_lines(stat: DataFrame, value: str = "max_depth", label: str = "Maximum status :") -> DataFrame:
    """One log line per interface: label, interface, ``": "`` and the value in plain digits."""
    return stat.select(F.concat(F.lit(label), F.col("interface"), F.lit(": "), F.col(value).cast("string")).alias("line"))


def queue_stats_json(summary: DataFrame) -> DataFrame:
    """The queue-stats document per interface, from ``queue_summary``'s rows."""
    doc = F.struct(
        F.col("device").alias("deviceName"),
        F.col("interface").alias("interfaceName"),
        F.col("current_depth").alias("Current"),
        F.col("max_depth").alias("Maximum"),
        F.col("min_depth").alias("Minimum"),
        F.col("avg_depth").alias("Average"),
    )
    return summary.select("interface", F.to_json(doc).alias("json"))


# ---- reference SQL (DuckDB) ------------------------------------------------


_SQL_STATS = f"""WITH {SQL_QUEUE_SAMPLES_CTE}, {SQL_VERSIONS_CTE},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY interface ORDER BY seq DESC, pos DESC) AS rn
                       FROM q) WHERE rn = 1),
st AS (SELECT interface, max(queue_depth) AS max_depth, min(queue_depth) AS min_depth,
              CAST(sum(queue_depth) // count(*) AS BIGINT) AS avg_depth, CAST(sum(queue_depth) AS BIGINT) AS sum_depth,
              count(*) AS n
       FROM q GROUP BY interface),
v1 AS (SELECT interface, seq, arg_max(speed, pos) AS speed FROM v GROUP BY interface, seq)
"""

QUEUE_CURRENT_SQL = f"{_SQL_STATS} SELECT device, interface, queue_depth AS current_depth FROM cur"
QUEUE_MAX_SQL = f"{_SQL_STATS} SELECT split_part(interface, ':', 1) AS device, interface, max_depth FROM st"
QUEUE_MIN_SQL = f"{_SQL_STATS} SELECT split_part(interface, ':', 1) AS device, interface, min_depth FROM st"
QUEUE_AVG_SQL = f"{_SQL_STATS} SELECT split_part(interface, ':', 1) AS device, interface, sum_depth, n, avg_depth FROM st"
QUEUE_SUMMARY_SQL = f"""{_SQL_STATS}
SELECT cur.device, st.interface, cur.queue_depth AS current_depth, max_depth, min_depth, avg_depth
FROM st JOIN cur USING (interface)"""

SAMPLE_LATENCY_SQL = f"""{_SQL_STATS}
SELECT q.seq, q.pos, q.ts, q.interface, q.queue_depth, v1.speed,
       {sql_latency('q.queue_depth', 'v1.speed')} AS latency_us
FROM q ASOF LEFT JOIN v1 ON q.interface = v1.interface AND q.seq > v1.seq"""

LATENCY_SUMMARY_SQL = f"""{_SQL_STATS},
cs AS (SELECT cur.interface, cur.queue_depth, v1.speed
       FROM cur ASOF LEFT JOIN v1 ON cur.interface = v1.interface AND cur.seq > v1.seq)
SELECT split_part(st.interface, ':', 1) AS device, st.interface,
       {sql_latency('cs.queue_depth', 'cs.speed')} AS current_us,
       {sql_latency('st.max_depth', 'ls.speed')} AS max_us,
       {sql_latency('st.min_depth', 'ls.speed')} AS min_us,
       {sql_latency('st.avg_depth', 'ls.speed')} AS avg_us
FROM st JOIN cs USING (interface) LEFT JOIN ls USING (interface)"""

_SQL_MAX_LATENCY = f"""{_SQL_STATS},
ml AS (SELECT st.interface, st.max_depth, {sql_latency('st.max_depth', 'ls.speed')} AS latency_us
       FROM st LEFT JOIN ls USING (interface))
"""

TOP_INTERFACES_SQL = f"""{_SQL_MAX_LATENCY}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY max_depth DESC, interface ASC) AS INTEGER) AS rank,
                      interface, max_depth, latency_us FROM ml) WHERE rank <= 3"""

TOP_INTERFACES_BY_LATENCY_SQL = f"""{_SQL_MAX_LATENCY}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY latency_us DESC NULLS LAST, interface ASC) AS INTEGER) AS rank,
                      interface, max_depth, latency_us FROM ml) WHERE rank <= 3"""

TOP_INTERFACES_PER_DEVICE_SQL = f"""{_SQL_MAX_LATENCY}
SELECT * FROM (SELECT split_part(interface, ':', 1) AS device,
                      CAST(row_number() OVER (PARTITION BY split_part(interface, ':', 1)
                                              ORDER BY max_depth DESC, interface ASC) AS INTEGER) AS rank,
                      interface, max_depth, latency_us FROM ml) WHERE rank <= 3"""

TOP_HISTORY_SQL = f"""{_SQL_STATS},
ps AS (SELECT interface, timestamp - (((timestamp % 1000000) + 1000000) % 1000000) AS slot,
              max(queue_depth) AS slot_max FROM q GROUP BY 1, 2),
run AS (SELECT interface, slot, max(slot_max) OVER (PARTITION BY interface ORDER BY slot
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_max FROM ps),
ent AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slot ORDER BY run_max DESC, interface ASC) AS rk
                       FROM run) WHERE rk <= 3),
per AS (SELECT interface, min(slot) AS first_slot, arg_min(rk, slot) AS first_rank,
               arg_max(run_max, slot) AS max_depth FROM ent GROUP BY interface)
SELECT CAST(row_number() OVER (ORDER BY first_slot, first_rank) AS INTEGER) AS entry_order,
       per.interface, per.max_depth, {sql_latency('per.max_depth', 'ls.speed')} AS latency_us
FROM per LEFT JOIN ls USING (interface)"""

METRIC_LINES_SQL = f"""{_SQL_STATS}
SELECT 'Maximum status :' || interface || ': ' || CAST(max_depth AS VARCHAR) AS line FROM st"""
