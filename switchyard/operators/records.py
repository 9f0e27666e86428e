"""Routing and flattening of received records.

A record is routed by what it carries: a ``timestamp`` makes it a sample
(metadata riding along is ignored), otherwise a ``system`` message makes it
a device announcement (interfaces inside are ignored), otherwise it is an
interface announcement. Samples and interface announcements are flattened
to one row per interface entry, keyed by the record's ``seq`` and the
entry's 0-based array position ``pos``.

Every function here is a projection or ``posexplode`` over the record
table: narrow transformations that Spark pipelines into the Parquet scan,
with nested-column pruning so only the fields a result needs are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import device_of, micros_to_ts
from ..schema import DEVICE, INTERFACE_KIND, SAMPLE, TRAFFIC_METRICS

ENTRY = "e"


def record_kind() -> Column:
    """``sample`` / ``device`` / ``interface`` as the monitor routes records."""
    return (
        F.when(F.col("timestamp").isNotNull(), F.lit(SAMPLE))
        .when(F.col("system").isNotNull(), F.lit(DEVICE))
        .otherwise(F.lit(INTERFACE_KIND))
    )


def is_sample() -> Column:
    return F.col("timestamp").isNotNull()


def is_device_announcement() -> Column:
    return F.col("timestamp").isNull() & F.col("system").isNotNull()


def is_interface_announcement() -> Column:
    return F.col("timestamp").isNull() & F.col("system").isNull()


def record_kinds(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per record of both feeds: ``seq, feed, kind, n_interfaces``."""

    def one(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            "seq",
            F.lit(feed).alias("feed"),
            record_kind().alias("kind"),
            F.coalesce(F.size("interface"), F.lit(0)).cast("int").alias("n_interfaces"),
        )

    return one(queue, "queue").unionByName(one(traffic, "traffic")).distinct()


def entries(records: DataFrame, where: Column, fields: dict[str, str] | None, *extra: str) -> DataFrame:
    """Interface entries of the records matching ``where``: ``seq, pos, <extra>, <fields>``.

    ``fields`` maps output names to paths inside an interface entry (e.g.
    ``"stats.queue_stats.queue_depth"``); they are pulled out as parallel
    arrays and zipped before ``posexplode``, so the Parquet scan reads only
    those nested fields. ``fields=None`` keeps the whole entry as ``e``.

    A record with an empty or absent interface array yields no rows; an
    interface named twice yields two rows.
    """
    picked = records.where(where)
    if fields is None:
        return picked.select("seq", *extra, F.posexplode("interface").alias("pos", ENTRY))
    zipped = F.arrays_zip(*[F.col(f"interface.{path}").alias(name) for name, path in fields.items()])
    return picked.select("seq", *extra, F.posexplode(zipped).alias("pos", ENTRY)).select(
        "seq", "pos", *extra, *[F.col(f"{ENTRY}.{name}").alias(name) for name in fields]
    )


def sample_entries(records: DataFrame, fields: dict[str, str], *extra: str) -> DataFrame:
    """Entries of sample records with ``timestamp``, ``ts``, ``interface`` and ``fields``."""
    return entries(records, is_sample(), {"interface": "name", **fields}, "timestamp", *extra).withColumn(
        "ts", micros_to_ts("timestamp")
    )


def interface_rows(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per interface entry of every sample record of both feeds."""
    both = queue.select("seq", "timestamp", "interface").unionByName(traffic.select("seq", "timestamp", "interface"))
    return sample_entries(both, {}).select("seq", "pos", "ts", device_of("interface").alias("device"), "interface").distinct()


def queue_samples(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Queue depth of each entry of each sample: ``seq, pos, timestamp, ts, device, interface, queue_depth``.

    There is no presence check: a missing ``stats``, ``queue_stats`` or depth
    counts as depth 0. With ``dedupe`` repeated deliveries of a record are
    removed: copies are identical, so this is a ``distinct`` on the narrow
    rows, hashed on all columns (``seq`` among them), which a hot interface
    cannot skew.
    """
    out = sample_entries(records, {"queue_depth": "stats.queue_stats.queue_depth"}).select(
        "seq",
        "pos",
        "timestamp",
        "ts",
        device_of("interface").alias("device"),
        "interface",
        F.coalesce(F.col("queue_depth"), F.lit(0)).alias("queue_depth"),
    )
    return out.distinct() if dedupe else out


def traffic_samples(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Entries of traffic samples that report ``txdroppkt``, with the nine summed metrics.

    The presence of ``txdroppkt`` gates the whole row; the other eight
    metrics count 0 when absent. Values are as stored: counters and rates are
    not differenced.
    """
    fields = {m: f"stats.traffic_stats.{m}" for m in TRAFFIC_METRICS}
    out = sample_entries(records, fields).where(F.col("txdroppkt").isNotNull())
    out = out.select(
        "seq",
        "pos",
        "timestamp",
        "ts",
        device_of("interface").alias("device"),
        "interface",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in TRAFFIC_METRICS],
    )
    return out.distinct() if dedupe else out


def error_samples(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Entries of traffic samples that report ``rxcrcerr``, with the three error counters.

    The presence of ``rxcrcerr`` gates all three running totals, including
    the drop totals; absent drop counters count 0.
    """
    fields = {m: f"stats.traffic_stats.{m}" for m in ("rxcrcerr", "txdroppkt", "rxdroppkt")}
    out = sample_entries(records, fields).where(F.col("rxcrcerr").isNotNull())
    out = out.select(
        "seq",
        "pos",
        "timestamp",
        "ts",
        device_of("interface").alias("device"),
        "interface",
        "rxcrcerr",
        F.coalesce(F.col("txdroppkt"), F.lit(0)).alias("txdroppkt"),
        F.coalesce(F.col("rxdroppkt"), F.lit(0)).alias("rxdroppkt"),
    )
    return out.distinct() if dedupe else out


def traffic_long(samples: DataFrame) -> DataFrame:
    """Fan each traffic sample out to nine ``(metric, value)`` rows."""
    return samples.unpivot(["seq", "pos", "ts", "interface"], TRAFFIC_METRICS, "metric", "value")


def interface_announcements(records: DataFrame, fields: dict[str, str] | None, *extra: str) -> DataFrame:
    """Entries of interface announcements: ``seq, pos, <extra>, interface`` and ``fields`` (or ``e``)."""
    if fields is None:
        return entries(records, is_interface_announcement(), None, *extra).withColumn(
            "interface", F.col(f"{ENTRY}.name")
        )
    return entries(records, is_interface_announcement(), {"interface": "name", **fields}, *extra)


def speed_versions(records: DataFrame) -> DataFrame:
    """Every announced speed of every interface: ``seq, pos, interface, speed``.

    An announcement without ``link`` is a version without a speed (NULL):
    it still replaces the previous speed. Copies of a delivery may repeat
    rows; consumers take max/latest, which copies do not change.
    """
    return interface_announcements(records, {"speed": "status.link.speed"}).select("seq", "pos", "interface", "speed")


def announcement_log(queue: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every device and interface announcement of both feeds, repeats in later records kept.

    Copies of one delivery (same ``seq``) count once.
    """
    both = queue.select("seq", "received_at", "timestamp", "system", "interface").unionByName(
        traffic.select("seq", "received_at", "timestamp", "system", "interface")
    )
    devices = both.where(is_device_announcement()).select(
        "seq",
        F.lit(None).cast("int").alias("pos"),
        F.lit(DEVICE).alias("kind"),
        F.col("system.name").alias("name"),
        "received_at",
    )
    ifaces = interface_announcements(both, {}, "received_at").select(
        "seq", "pos", F.lit(INTERFACE_KIND).alias("kind"), F.col("interface").alias("name"), "received_at"
    )
    return devices.unionByName(ifaces).distinct()


# ---- reference SQL (DuckDB) ------------------------------------------------
# Plain statements of what the record queries return, over the tables
# registered as views under their own names. Shared fragments first.

SQL_QUEUE_ENTRIES = """
SELECT seq, pos, timestamp, make_timestamp(timestamp) AS ts,
       split_part(e.name, ':', 1) AS device, e.name AS interface, e
FROM (SELECT seq, timestamp, unnest(interface) AS e,
             unnest(range(len(interface))) AS pos
      FROM queue_feed WHERE timestamp IS NOT NULL)
"""

SQL_TRAFFIC_ENTRIES = SQL_QUEUE_ENTRIES.replace("queue_feed", "traffic_feed")

SQL_QUEUE_SAMPLES_CTE = f"""
q AS (SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, timestamp, ts, device, interface,
             coalesce(e.stats.queue_stats.queue_depth, 0) AS queue_depth
      FROM ({SQL_QUEUE_ENTRIES}))
"""

SQL_TRAFFIC_SAMPLES_CTE = f"""
t AS (SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, timestamp, ts, device, interface,
             e.stats.traffic_stats.txdroppkt AS txdroppkt,
             coalesce(e.stats.traffic_stats.rxdroppkt, 0) AS rxdroppkt,
             coalesce(e.stats.traffic_stats.txpps, 0) AS txpps,
             coalesce(e.stats.traffic_stats.rxpps, 0) AS rxpps,
             coalesce(e.stats.traffic_stats.txbps, 0) AS txbps,
             coalesce(e.stats.traffic_stats.rxbps, 0) AS rxbps,
             coalesce(e.stats.traffic_stats.txpkt, 0) AS txpkt,
             coalesce(e.stats.traffic_stats.rxpkt, 0) AS rxpkt,
             coalesce(e.stats.traffic_stats.rxcrcerr, 0) AS rxcrcerr
      FROM ({SQL_TRAFFIC_ENTRIES})
      WHERE e.stats.traffic_stats.txdroppkt IS NOT NULL)
"""

SQL_ERROR_SAMPLES_CTE = f"""
er AS (SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, timestamp, ts, device, interface,
              e.stats.traffic_stats.rxcrcerr AS rxcrcerr,
              coalesce(e.stats.traffic_stats.txdroppkt, 0) AS txdroppkt,
              coalesce(e.stats.traffic_stats.rxdroppkt, 0) AS rxdroppkt
       FROM ({SQL_TRAFFIC_ENTRIES})
       WHERE e.stats.traffic_stats.rxcrcerr IS NOT NULL)
"""

SQL_VERSIONS_CTE = """
v AS (SELECT seq, pos, e.name AS interface, e.status.link.speed AS speed
      FROM (SELECT seq, unnest(interface) AS e, unnest(range(len(interface))) AS pos
            FROM queue_feed WHERE timestamp IS NULL AND system IS NULL)),
ls AS (SELECT interface, speed FROM (
         SELECT interface, speed,
                row_number() OVER (PARTITION BY interface ORDER BY seq DESC, pos DESC) AS rn
         FROM v) WHERE rn = 1)
"""


def sql_latency(depth: str, speed: str) -> str:
    """Reference SQL text of the delay formula."""
    return (
        f"CASE WHEN {speed} IS NULL OR {speed} = 0 THEN NULL "
        f"ELSE CAST({depth} AS DOUBLE) * 8.0 * 1000000.0 / CAST({speed} AS DOUBLE) END"
    )


RECORD_KINDS_SQL = """
SELECT DISTINCT seq, feed,
       CASE WHEN timestamp IS NOT NULL THEN 'sample'
            WHEN system IS NOT NULL THEN 'device' ELSE 'interface' END AS kind,
       CAST(coalesce(len(interface), 0) AS INTEGER) AS n_interfaces
FROM (SELECT *, 'queue' AS feed FROM queue_feed UNION ALL SELECT *, 'traffic' AS feed FROM traffic_feed)
"""

INTERFACE_ROWS_SQL = f"""
SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, ts, device, interface FROM (
  {SQL_QUEUE_ENTRIES}
  UNION ALL
  {SQL_TRAFFIC_ENTRIES})
"""

QUEUE_SAMPLES_SQL = f"WITH {SQL_QUEUE_SAMPLES_CTE} SELECT seq, pos, ts, device, interface, queue_depth FROM q"

TRAFFIC_SAMPLES_SQL = f"""WITH {SQL_TRAFFIC_SAMPLES_CTE}
SELECT seq, pos, ts, device, interface, txdroppkt, rxdroppkt, txpps, rxpps, txbps, rxbps, txpkt, rxpkt, rxcrcerr FROM t"""

ERROR_SAMPLES_SQL = f"""WITH {SQL_ERROR_SAMPLES_CTE}
SELECT seq, pos, ts, device, interface, rxcrcerr, txdroppkt, rxdroppkt FROM er"""

TRAFFIC_LONG_SQL = f"""WITH {SQL_TRAFFIC_SAMPLES_CTE}
SELECT seq, pos, ts, interface, metric, value FROM t
UNPIVOT (value FOR metric IN (txdroppkt, rxdroppkt, txpps, rxpps, txbps, rxbps, txpkt, rxpkt, rxcrcerr))"""

ANNOUNCEMENT_LOG_SQL = """
WITH r AS (SELECT seq, received_at, timestamp, system, interface FROM queue_feed
           UNION ALL SELECT seq, received_at, timestamp, system, interface FROM traffic_feed)
SELECT DISTINCT seq, CAST(NULL AS INTEGER) AS pos, 'device' AS kind, system.name AS name, received_at
FROM r WHERE timestamp IS NULL AND system IS NOT NULL
UNION ALL
SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, 'interface' AS kind, e.name AS name, received_at
FROM (SELECT seq, received_at, unnest(interface) AS e, unnest(range(len(interface))) AS pos
      FROM r WHERE timestamp IS NULL AND system IS NULL)
"""
