"""Catalog of devices and interfaces: the latest announcement per name.

The last announcement to arrive replaces the whole row; fields are not
merged, so a later announcement without ``model_info`` makes it NULL.
``deleted`` is kept as sent and deleted entries stay. Names compare exactly.

"Latest" is ``max_by(row, (seq, pos))`` in one aggregation with map-side
partial aggregation: copies of a delivery cannot change it, so no
de-duplication is needed, and a hot name costs one partial row per input
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import clean_name, device_of, qualified_name
from ..schema import RX_FIELDS, TX_FIELDS
from .records import ENTRY, interface_announcements, is_device_announcement


def _union(*frames: DataFrame, cols: tuple[str, ...] = ("seq", "timestamp", "system", "interface")) -> DataFrame:
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out


def device_catalog(*feeds: DataFrame) -> DataFrame:
    """Latest device announcement per ``system.name``: ``device, seq, deleted, information, status``."""
    rec = _union(*feeds, cols=("seq", "timestamp", "system"))
    latest = (
        rec.where(is_device_announcement())
        .groupBy(F.col("system.name").alias("device"))
        .agg(F.max_by(F.struct("seq", "system"), "seq").alias("_w"))
    )
    return device_columns(latest.select("device", "_w.seq", "_w.system"))


def device_columns(winners: DataFrame) -> DataFrame:
    """Catalog columns from winning device messages ``device, seq, system``."""
    return winners.select(
        "device",
        "seq",
        F.col("system.deleted").alias("deleted"),
        F.col("system.information").alias("information"),
        F.col("system.status").alias("status"),
    )


def device_list(*feeds: DataFrame) -> DataFrame:
    """Distinct names of announced devices, deleted ones included."""
    rec = _union(*feeds, cols=("timestamp", "system"))
    return rec.where(is_device_announcement()).select(F.col("system.name").alias("device")).distinct()


def latest_interface_entries(*feeds: DataFrame) -> DataFrame:
    """Winning announcement entry per interface name: ``interface, seq, pos, e``."""
    rec = _union(*feeds)
    ann = interface_announcements(rec, None)
    latest = ann.groupBy("interface").agg(F.max_by(F.struct("seq", "pos", ENTRY), F.struct("seq", "pos")).alias("_w"))
    return latest.select("interface", F.col("_w.seq").alias("seq"), F.col("_w.pos").alias("pos"), F.col(f"_w.{ENTRY}").alias(ENTRY))


def _present(msg: Column, value: Column) -> Column:
    return F.when(msg.isNotNull(), value)


def interface_catalog(*feeds: DataFrame) -> DataFrame:
    """Latest announcement per interface, flattened to the catalog columns.

    ``link``, ``queue_status`` and ``traffic_status`` come from ``status``;
    ``queue_stats`` carries its timestamp as ``ts``; traffic counters are
    split into ``rx_stats`` and ``tx_stats`` with their timestamp as
    ``traffic_ts``. Each is NULL where the message is absent.
    """
    return interface_columns(latest_interface_entries(*feeds))


def interface_columns(w: DataFrame) -> DataFrame:
    """Catalog columns from winning interface entries ``interface, seq, e``."""
    e = F.col(ENTRY)
    qs = e["stats"]["queue_stats"]
    ts_ = e["stats"]["traffic_stats"]
    return w.select(
        "interface",
        device_of("interface").alias("device"),
        "seq",
        e["deleted"].alias("deleted"),
        e["information"].alias("information"),
        e["status"]["link"].alias("link"),
        e["status"]["queue_status"].alias("queue_status"),
        e["status"]["traffic_status"].alias("traffic_status"),
        _present(qs, F.struct(qs["timestamp"].alias("ts"), qs["queue_depth"].alias("queue_depth"), qs["latency"].alias("latency"))).alias("queue_stats"),
        ts_["timestamp"].alias("traffic_ts"),
        _present(ts_, F.struct(*[ts_[f].alias(f) for f in RX_FIELDS])).alias("rx_stats"),
        _present(ts_, F.struct(*[ts_[f].alias(f) for f in TX_FIELDS])).alias("tx_stats"),
    )


def device_interfaces(devices: DataFrame, device: str | None = None) -> DataFrame:
    """Ports each device declares in its latest announcement, in order, as qualified names.

    ``devices`` is ``device_catalog``'s output. The interface catalog is not
    consulted; repeated ports give repeated rows.
    """
    d = devices if device is None else devices.where(F.col("device") == F.lit(device))
    return d.select("device", F.posexplode("information.interface_list").alias("pos", "port")).select(
        "device", F.col("pos").cast("int").alias("pos"), "port", qualified_name("device", "port").alias("interface")
    )


def device_detail(devices: DataFrame, device: str | None = None) -> DataFrame:
    """The device panel: boot time, model, port count, queue and traffic status and thresholds."""
    d = devices if device is None else devices.where(F.col("device") == F.lit(device))
    return d.select(
        "device",
        "deleted",
        F.col("information.boot_time").alias("boot_time"),
        F.col("information.model_info").alias("model_info"),
        F.col("information.max_ports").alias("max_ports"),
        F.col("status.queue_status.status").alias("queue_status"),
        F.col("status.queue_status.poll_interval").alias("queue_poll_interval"),
        F.col("status.traffic_status.status").alias("traffic_status"),
        F.col("status.traffic_status.poll_interval").alias("traffic_poll_interval"),
        F.col("status.queue_status.lt_high").alias("lt_high"),
        F.col("status.queue_status.lt_low").alias("lt_low"),
    )


def interface_detail(interfaces: DataFrame, interface: str | None = None) -> DataFrame:
    """The interface panel: seven information and five link fields, from ``interface_catalog``."""
    d = interfaces if interface is None else interfaces.where(F.col("interface") == F.lit(interface))
    info = ["snmp_index", "index", "slot", "port", "media_type", "capability", "porttype"]
    link = ["speed", "duplex", "mtu", "state", "auto_negotiation"]
    return d.select(
        "interface",
        "device",
        "deleted",
        *[F.col(f"information.{f}").alias(f) for f in info],
        *[F.col(f"link.{f}").alias(f) for f in link],
    )


def speed_history(versions: DataFrame) -> DataFrame:
    """Every speed version with ``next_seq``, the seq of the interface's next version.

    ``versions`` is ``records.speed_versions``. The window runs over
    announcements only, which are a small share of the feed.
    """
    v = versions.distinct()
    w = Window.partitionBy("interface").orderBy("seq", "pos")
    return v.select("seq", F.col("pos").cast("int").alias("pos"), "interface", "speed", F.lead("seq").over(w).alias("next_seq"))


def clean_request_names(requests: DataFrame) -> DataFrame:
    """Logged requests, one per ``request_id``, with backslashes removed from both names."""
    return requests.select(
        "request_id",
        "route",
        clean_name("device_name").alias("device_name"),
        clean_name("interface_name").alias("interface_name"),
    ).distinct()


def interface_lookup(requests: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Each request naming a known interface, with that interface's ``deleted`` flag and speed.

    The cleaned name must equal a catalog name exactly; unknown names give no
    row. The catalog side is one row per interface; adaptive execution
    broadcasts it when its measured size is small and otherwise splits
    skewed request partitions of the sort-merge join.
    """
    r = (
        requests.where(F.col("interface_name").isNotNull())
        .select("request_id", "route", clean_name("interface_name").alias("interface"))
        .distinct()
    )
    cat = interfaces.select("interface", "deleted", F.col("link.speed").alias("speed"))
    return r.join(cat, "interface").select("request_id", "route", "interface", "deleted", "speed")


# ---- reference SQL (DuckDB) ------------------------------------------------

SQL_DEVICE_WINNERS_CTE = """
dw AS (SELECT * FROM (
         SELECT system.name AS device, seq, system,
                row_number() OVER (PARTITION BY system.name ORDER BY seq DESC) AS rn
         FROM (SELECT seq, timestamp, system FROM queue_feed
               UNION ALL SELECT seq, timestamp, system FROM traffic_feed)
         WHERE timestamp IS NULL AND system IS NOT NULL) WHERE rn = 1)
"""

SQL_INTERFACE_WINNERS_CTE = """
iw AS (SELECT * FROM (
         SELECT e.name AS interface, seq, pos, e,
                row_number() OVER (PARTITION BY e.name ORDER BY seq DESC, pos DESC) AS rn
         FROM (SELECT seq, unnest(interface) AS e, unnest(range(len(interface))) AS pos
               FROM (SELECT seq, timestamp, system, interface FROM queue_feed
                     UNION ALL SELECT seq, timestamp, system, interface FROM traffic_feed)
               WHERE timestamp IS NULL AND system IS NULL)) WHERE rn = 1)
"""

DEVICE_LIST_SQL = """
SELECT DISTINCT system.name AS device
FROM (SELECT timestamp, system FROM queue_feed UNION ALL SELECT timestamp, system FROM traffic_feed)
WHERE timestamp IS NULL AND system IS NOT NULL
"""

DEVICE_INTERFACES_SQL = f"""WITH {SQL_DEVICE_WINNERS_CTE}
SELECT device, CAST(pos AS INTEGER) AS pos, port, device || ':' || port AS interface
FROM (SELECT device, unnest(system.information.interface_list) AS port,
             unnest(range(len(system.information.interface_list))) AS pos
      FROM dw WHERE system.information IS NOT NULL)
"""

DEVICE_DETAIL_SQL = f"""WITH {SQL_DEVICE_WINNERS_CTE}
SELECT device, system.deleted AS deleted,
       system.information.boot_time AS boot_time, system.information.model_info AS model_info,
       system.information.max_ports AS max_ports,
       system.status.queue_status.status AS queue_status,
       system.status.queue_status.poll_interval AS queue_poll_interval,
       system.status.traffic_status.status AS traffic_status,
       system.status.traffic_status.poll_interval AS traffic_poll_interval,
       system.status.queue_status.lt_high AS lt_high, system.status.queue_status.lt_low AS lt_low
FROM dw
"""

INTERFACE_DETAIL_SQL = f"""WITH {SQL_INTERFACE_WINNERS_CTE}
SELECT interface, split_part(interface, ':', 1) AS device, e.deleted AS deleted,
       e.information.snmp_index AS snmp_index, e.information."index" AS "index",
       e.information.slot AS slot, e.information.port AS port,
       e.information.media_type AS media_type, e.information.capability AS capability,
       e.information.porttype AS porttype,
       e.status.link.speed AS speed, e.status.link.duplex AS duplex, e.status.link.mtu AS mtu,
       e.status.link.state AS state, e.status.link.auto_negotiation AS auto_negotiation
FROM iw
"""

SPEED_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT seq, CAST(pos AS INTEGER) AS pos, e.name AS interface, e.status.link.speed AS speed
           FROM (SELECT seq, unnest(interface) AS e, unnest(range(len(interface))) AS pos
                 FROM queue_feed WHERE timestamp IS NULL AND system IS NULL))
SELECT seq, pos, interface, speed,
       lead(seq) OVER (PARTITION BY interface ORDER BY seq, pos) AS next_seq
FROM v
"""

CLEAN_REQUEST_NAMES_SQL = """
SELECT DISTINCT request_id, route, replace(device_name, '\\', '') AS device_name,
       replace(interface_name, '\\', '') AS interface_name
FROM route_requests
"""

INTERFACE_LOOKUP_SQL = f"""WITH {SQL_INTERFACE_WINNERS_CTE},
r AS (SELECT DISTINCT request_id, route, replace(interface_name, '\\', '') AS interface
      FROM route_requests WHERE interface_name IS NOT NULL)
SELECT r.request_id, r.route, r.interface, iw.e.deleted AS deleted, iw.e.status.link.speed AS speed
FROM r JOIN iw ON r.interface = iw.interface
"""
