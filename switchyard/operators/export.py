"""JSON documents behind the dashboard's read routes, as bulk tables.

Instead of rendering one document per HTTP request, every document for
every key is produced as a row ``(route, device, interface, json)`` so the
whole set can be written out once and served from storage. Documents use
the message's schema field names; NULL (absent) fields are omitted, empty
arrays are kept, text keeps its Unicode characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .catalog import _union, latest_interface_entries
from .records import ENTRY, is_device_announcement


def latest_device_messages(*feeds: DataFrame) -> DataFrame:
    """Winning device announcement per name: ``device, seq, system``."""
    rec = _union(*feeds, cols=("seq", "timestamp", "system"))
    latest = (
        rec.where(is_device_announcement())
        .groupBy(F.col("system.name").alias("device"))
        .agg(F.max_by(F.struct("seq", "system"), "seq").alias("_w"))
    )
    return latest.select("device", F.col("_w.seq").alias("seq"), F.col("_w.system").alias("system"))


def device_json(*feeds: DataFrame) -> DataFrame:
    """Each device's latest announcement as the device route's JSON document."""
    return latest_device_messages(*feeds).select("device", F.to_json("system").alias("json"))


def interface_json(*feeds: DataFrame) -> DataFrame:
    """Each interface's latest announcement entry as the interface route's JSON document."""
    return latest_interface_entries(*feeds).select("interface", F.to_json(ENTRY).alias("json"))


def _one_entry_map(key: Column, value: Column) -> Column:
    return F.create_map(key, value)


def _doc(route: str, df: DataFrame, device: Column, interface: Column, doc: Column) -> DataFrame:
    return df.select(
        F.lit(route).alias("route"),
        device.cast("string").alias("device"),
        interface.cast("string").alias("interface"),
        F.to_json(doc).alias("json"),
    )


def _null() -> Column:
    return F.lit(None).cast("string")

# Route -> (key of the transmit value, key of the receive value, their columns
# in the snapshot, their columns in the chart table).
_TRAFFIC_ROUTES = {
    "pktdrop": ("interfaceTxDrpPckt", "interfaceRxDrpPckt", ("tx_drops", "rx_drops"), ("tx_drops", "rx_drops")),
    "pps": ("interfaceTxPps", "interfaceRxPps", ("tx_pps", "rx_pps"), ("tx_pps", "rx_pps")),
    "bps": ("interfaceTxBps", "interfaceRxBps", ("tx_bps", "rx_bps"), ("tx_bps", "rx_bps")),
    "pckts": ("interfaceTxPckts", "interfaceRxPckts", ("tx_packets", "rx_packets"), ("tx_pkts", "rx_pkts")),
}


def _traffic_docs(df: DataFrame, routes: dict[str, dict[str, str]]) -> DataFrame:
    """The documents of several traffic routes in one pass over ``df``: route -> (key in the document -> column)."""
    i = F.col("interface")
    docs = [
        F.struct(
            F.lit(f"interface/stats/traffic/{route}").alias("route"),
            F.to_json(F.struct(*[_one_entry_map(i, F.col(column)).alias(key) for key, column in keys.items()])).alias("json"),
        )
        for route, keys in routes.items()
    ]
    rows = df.select("interface", F.explode(F.array(*docs)).alias("d"))
    return rows.select("d.route", F.substring_index(i, ":", 1).alias("device"), "interface", "d.json")


def dashboard_documents(
    devices: DataFrame,
    device_docs: DataFrame,
    interface_docs: DataFrame,
    device_ports: DataFrame,
    queue_docs: DataFrame,
    depth: DataFrame,
    running_avg: DataFrame,
    latency: DataFrame,
    labels: DataFrame,
    snapshot: DataFrame,
    totals: DataFrame,
    traffic_charts: DataFrame,
) -> DataFrame:
    """All read-route documents, one row per route and key: ``route, device, interface, json``.

    ``traffic_charts`` has the nine series of ``traffic_series``. Each table is read once for all its routes.
    """
    i = F.col("interface")
    d = F.col("device")
    parts = [
        device_docs.select(F.lit("device").alias("route"), "device", _null().alias("interface"), "json"),
        interface_docs.select(F.lit("device/interface").alias("route"), F.substring_index("interface", ":", 1).alias("device"), "interface", "json"),
        _doc("devices", devices.agg(F.sort_array(F.collect_list("device")).alias("l")), _null(), _null(), F.struct(F.col("l").alias("devices"))),
        _doc(
            "device/interfaces",
            # A device without ports answers with an empty list.
            devices.join(device_ports, "device", "left").groupBy("device").agg(
                F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "interface")))).alias("l")
            ),
            d,
            _null(),
            F.struct(F.transform("l", lambda x: x["interface"]).alias("interfaces")),
        ),
        queue_docs.select(F.lit("device/interface/stats/queue").alias("route"), F.substring_index("interface", ":", 1).alias("device"), "interface", "json"),
        _doc(
            "device/interface/stats/queue/chart1",
            depth.join(running_avg.withColumnRenamed("series", "avg"), "interface", "full"),
            F.substring_index(i, ":", 1),
            i,
            F.struct(F.col("series").alias("queueStats"), F.col("avg").alias("queueAvgStats")),
        ),
        _doc("device/interface/stats/queue/chart2", latency, F.substring_index(i, ":", 1), i, F.struct(F.col("series").alias("queueStats"))),
        _doc(
            "device/stats/queue/topInterfaces",
            labels.agg(F.sort_array(F.collect_list(F.struct("entry_order", "label"))).alias("l")),
            _null(),
            _null(),
            F.struct(F.transform("l", lambda x: x["label"]).alias("topInterfaces")),
        ),
    ]
    now, charts = {"rxcrcerror": {"interfaceRxCrcErr": "rx_crc_errors"}}, {"graphrxcrcerror": {"interfaceRxCrcErr": "rx_crc"}}
    for route, (tx_key, rx_key, current, series) in _TRAFFIC_ROUTES.items():
        now[route] = dict(zip((tx_key, rx_key), current))
        charts[f"graph{route}"] = dict(zip((tx_key, rx_key), series))
    parts += [
        _traffic_docs(snapshot, now),
        _traffic_docs(traffic_charts, charts),
        _traffic_docs(totals, {
            "totalpktdrop": {"interfaceTxTotalDrpPckt": "total_tx_drops", "interfaceRxTotalDrpPckt": "total_rx_drops"},
            "rxtotalcrcerror": {"interfaceRxTotalCrcErr": "total_rx_crc_errors"},
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

