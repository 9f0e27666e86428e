"""Reports for capacity planning, availability and inventory upkeep.

All take the two feeds of received records. Work that depends on order is done
per interface and day, or with the as-of plan of ``plans.ordered``, so that a busy
interface does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import device_of
from .catalog import SQL_DEVICE_WINNERS_CTE, SQL_INTERFACE_WINNERS_CTE, _union, device_catalog, device_interfaces, latest_interface_entries
from .queues import with_speed_asof
from .records import interface_announcements, queue_samples, sample_entries, speed_versions

HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000
STATES = ("up", "down", "unknown")


def capacity_report(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """How full each interface's link was in each hour, with its drops and deepest queue.

    Utilization is the rate (bytes per second) times 8 over the link speed that was
    known when the sample arrived. Samples without a rate or with a speed of NULL or 0 count for
    drops only. A column without any sample in the hour is NULL.
    """
    rates = {m: f"stats.traffic_stats.{m}" for m in ("txbps", "rxbps", "txdroppkt", "rxdroppkt")}
    t = sample_entries(traffic, rates).where("txdroppkt is not null").select("seq", "pos", "timestamp", "interface", *rates).distinct()
    speed = F.when(F.col("speed") != 0, F.col("speed").cast("double"))
    used = with_speed_asof(t, speed_versions(_union(queue, traffic))).select(
        "interface", "timestamp", (F.col("txbps").cast("double") * 8 / speed).alias("tx"), (F.col("rxbps").cast("double") * 8 / speed).alias("rx"),
        "txdroppkt", F.coalesce("rxdroppkt", F.lit(0)).alias("rxdroppkt"),
    )
    depths = queue_samples(queue, dedupe=False).select("interface", "timestamp", "queue_depth")  # copies don't change a maximum
    both = used.unionByName(depths, allowMissingColumns=True)
    hour = F.timestamp_micros(F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_US))).alias("hour")
    return both.groupBy(hour, "interface").agg(
        F.avg("tx").alias("avg_tx_utilization"), F.max("tx").alias("max_tx_utilization"),
        F.avg("rx").alias("avg_rx_utilization"), F.max("rx").alias("max_rx_utilization"),
        F.sum("txdroppkt").alias("tx_drops"), F.sum("rxdroppkt").alias("rx_drops"), F.max("queue_depth").alias("max_depth"),
    )


def link_availability(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """Seconds each link was up, down or in an unknown state on each UTC day, and how often it went down.

    A state holds from the announcement that reports it to the next one of the
    interface, the last one to the latest receipt time of either feed. Announcements are put in order
    within each interface's day; only one summary row a day is carried on to the next.
    """
    both = _union(queue, traffic, cols=("seq", "received_at", "timestamp", "system", "interface"))
    end = both.agg(F.max(F.unix_micros("received_at"))).scalar()
    state = F.when(F.col("up"), "up").when(~F.col("up"), "down").otherwise("unknown").alias("state")
    e = interface_announcements(both, {"up": "status.link.state"}, "received_at").select(
        "interface", F.unix_micros("received_at").alias("t"), "seq", "pos", state).distinct().withColumn("end", end)
    e = e.withColumn("day", F.floor(F.col("t") / DAY_US))
    w = Window.partitionBy("interface", "day").orderBy("t", "seq", "pos")
    e = e.withColumn("held", F.lead("t").over(w)).withColumn("before", F.lag("state").over(w))
    e = e.withColumn("held", F.coalesce("held", F.least((F.col("day") + 1) * DAY_US, F.col("end"))) - F.col("t"))
    days = e.groupBy("interface", "day", "end").agg(
        F.min("t").alias("first"), F.min_by("state", F.struct("t", "seq", "pos")).alias("opening"), F.max_by("state", F.struct("t", "seq", "pos")).alias("last"),
        *(F.sum(F.when(F.col("state") == s, F.col("held")).otherwise(0)).alias(s) for s in STATES),
        F.count_if((F.col("state") == "down") & (F.col("before") != "down")).alias("n_outages"),
    )
    w = Window.partitionBy("interface").orderBy("day")
    days = days.withColumn("carried", F.lag("last").over(w)).withColumn("next", F.coalesce(F.lead("day").over(w), F.floor(F.col("end") / DAY_US) + 1))
    lead_in = F.when(F.col("carried").isNotNull(), F.col("first") - F.col("day") * DAY_US).otherwise(0)
    outage = ((F.col("opening") == "down") & (F.coalesce("carried", F.lit("")) != "down")).cast("long")
    busy = days.select(
        "day", "interface", *((F.col(s) + F.when(F.col("carried") == s, lead_in).otherwise(0)).alias(s) for s in STATES), (F.col("n_outages") + outage).alias("n_outages"))
    quiet = days.where("next > day + 1").select("interface", "last", "end", F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"))
    whole = F.least(F.lit(DAY_US), F.col("end") - F.col("day") * DAY_US)
    quiet = quiet.select("day", "interface", *(F.when(F.col("last") == s, whole).otherwise(0).alias(s) for s in STATES), F.lit(0).cast("long").alias("n_outages"))
    known = F.col("up") + F.col("down")
    return busy.unionByName(quiet).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "interface", *((F.col(s) / 1e6).alias(f"{s}_seconds") for s in STATES),
        F.when(known > 0, F.col("up") / known).alias("availability"), "n_outages",
    )


def inventory_reconciliation(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """Interfaces on which devices, announcements and samples disagree.

    An interface is *declared* if its device's latest announcement lists it, *announced* if
    it has an announcement of its own, and *reporting* if samples name it. Those that are all
    three and not deleted are in order and left out.
    """
    declared = device_interfaces(device_catalog(queue, traffic)).select("interface", F.lit(True).alias("declared")).where("interface is not null").distinct()
    announced = latest_interface_entries(queue, traffic).where("interface is not null").select(
        "interface", F.lit(True).alias("announced"), F.coalesce("e.deleted", F.lit(False)).alias("deleted"), F.when(F.col("e.deleted"), F.col("seq")).alias("_gone"))
    samples = sample_entries(_union(queue, traffic, cols=("seq", "received_at", "timestamp", "interface")), {}, "received_at")
    samples = samples.where("interface is not null").select("seq", "pos", "interface", "received_at").distinct()
    gone = announced.where("_gone is not null").select("interface", "_gone")
    reporting = samples.join(gone, "interface", "left").groupBy("interface").agg(
        F.count("*").alias("n_samples"), F.count_if(F.col("seq") > F.col("_gone")).alias("n_after_delete"), F.max("received_at").alias("last_seen"))
    found = declared.join(announced.drop("_gone"), "interface", "full").join(reporting, "interface", "full")
    found = found.fillna(False, ["declared", "announced", "deleted"]).fillna(0, ["n_samples", "n_after_delete"])
    return found.where("not (declared and announced and n_samples > 0 and not deleted)").select(
        "interface", device_of("interface").alias("device"), "declared", "announced", "deleted", "n_samples", "n_after_delete", "last_seen")


# ---- reference SQL (DuckDB) ------------------------------------------------

_BOTH = "(SELECT seq, received_at, timestamp, system, interface FROM queue_feed UNION SELECT seq, received_at, timestamp, system, interface FROM traffic_feed)"
_ENTRIES = f"(SELECT seq, received_at, timestamp, system, unnest(interface) AS e, unnest(range(len(interface))) AS pos FROM {_BOTH})"

CAPACITY_REPORT_SQL = f"""WITH
a AS (SELECT e.name AS interface, seq, arg_max(struct_pack(s := e.status.link.speed), pos).s AS speed FROM {_ENTRIES} WHERE timestamp IS NULL AND system IS NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT seq, pos, timestamp, e.name AS interface, e.stats.traffic_stats AS s
      FROM (SELECT seq, timestamp, unnest(interface) AS e, unnest(range(len(interface))) AS pos FROM traffic_feed WHERE timestamp IS NOT NULL)
      WHERE e.stats.traffic_stats.txdroppkt IS NOT NULL),
u AS (SELECT t.interface, t.timestamp, t.s.txbps * 8.0::DOUBLE / nullif(a.speed, 0) AS tx, t.s.rxbps * 8.0::DOUBLE / nullif(a.speed, 0) AS rx,
             t.s.txdroppkt AS td, coalesce(t.s.rxdroppkt, 0) AS rd, NULL AS depth
      FROM t ASOF LEFT JOIN a ON t.interface = a.interface AND t.seq > a.seq
      UNION ALL
      SELECT e.name, timestamp, NULL, NULL, NULL, NULL, coalesce(e.stats.queue_stats.queue_depth, 0)
      FROM (SELECT timestamp, unnest(interface) AS e FROM queue_feed WHERE timestamp IS NOT NULL))
SELECT make_timestamp((timestamp // {HOUR_US} * {HOUR_US})::BIGINT) AS hour, interface, avg(tx) AS avg_tx_utilization, max(tx) AS max_tx_utilization,
       avg(rx) AS avg_rx_utilization, max(rx) AS max_rx_utilization, sum(td)::BIGINT AS tx_drops, sum(rd)::BIGINT AS rx_drops, max(depth) AS max_depth
FROM u GROUP BY 1, 2"""

LINK_AVAILABILITY_SQL = f"""WITH
z AS (SELECT max(epoch_us(received_at)) AS stop FROM {_BOTH}),
e0 AS (SELECT DISTINCT seq, pos, epoch_us(received_at) AS t, e.name AS interface,
              CASE e.status.link.state WHEN true THEN 'up' WHEN false THEN 'down' ELSE 'unknown' END AS state
       FROM {_ENTRIES} WHERE timestamp IS NULL AND system IS NULL),
e1 AS (SELECT *, coalesce(lead(t) OVER w, stop) AS until, lag(state) OVER w AS before
       FROM e0, z WINDOW w AS (PARTITION BY interface ORDER BY t, seq, pos)),
d AS (SELECT *, unnest(range(t // {DAY_US}, until // {DAY_US} + 1)) AS day FROM e1),
p AS (SELECT day, interface, state, least(until, (day + 1) * {DAY_US}) - greatest(t, day * {DAY_US}) AS held,
             day = t // {DAY_US} AND state = 'down' AND coalesce(before, '') <> 'down' AS outage FROM d)
SELECT DATE '1970-01-01' + day::INTEGER AS day, interface,
       coalesce(sum(held) FILTER (state = 'up'), 0) / 1e6 AS up_seconds, coalesce(sum(held) FILTER (state = 'down'), 0) / 1e6 AS down_seconds,
       coalesce(sum(held) FILTER (state = 'unknown'), 0) / 1e6 AS unknown_seconds,
       coalesce(sum(held) FILTER (state = 'up'), 0) / nullif(sum(held) FILTER (state <> 'unknown'), 0) AS availability,
       count(*) FILTER (outage) AS n_outages
FROM p GROUP BY day, interface"""
INVENTORY_RECONCILIATION_SQL = f"""WITH {SQL_DEVICE_WINNERS_CTE}, {SQL_INTERFACE_WINNERS_CTE},
d AS (SELECT DISTINCT device || ':' || port AS interface FROM (SELECT device, unnest(system.information.interface_list) AS port FROM dw)),
r AS (SELECT DISTINCT seq, pos, received_at, e.name AS interface FROM {_ENTRIES} WHERE timestamp IS NOT NULL),
n AS (SELECT interface FROM d UNION SELECT interface FROM iw UNION SELECT interface FROM r),
f AS (SELECT n.interface, n.interface IN (FROM d WHERE interface IS NOT NULL) AS declared, iw.interface IS NOT NULL AS announced,
             coalesce(iw.e.deleted, false) AS deleted, count(r.seq) AS n_samples,
             count(*) FILTER (iw.e.deleted AND r.seq > iw.seq) AS n_after_delete, max(r.received_at) AS last_seen
      FROM n LEFT JOIN iw USING (interface) LEFT JOIN r ON r.interface = n.interface WHERE n.interface IS NOT NULL GROUP BY ALL)
SELECT interface, split_part(interface, ':', 1) AS device, declared, announced, deleted, n_samples, n_after_delete, last_seen
FROM f WHERE NOT (declared AND announced AND n_samples > 0 AND NOT deleted)"""
