"""Typed schema of decoded switch telemetry records.

A record is one message received from a switch. It is either a *sample*
(it carries a ``timestamp``), a *device announcement* (no timestamp, but a
``system`` message) or an *interface announcement* (neither). Interfaces
are named ``device:port``.

All protobuf integers are unsigned on the wire and are held as signed
``LongType`` here, so values of 2^63 and above read negative. Optional
fields that were not sent are NULL; repeated fields that were not sent are
empty arrays.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The nine traffic counters that the monitor sums per window, in the order
# the dashboard tiles list them.
TRAFFIC_METRICS = [
    "txdroppkt",
    "rxdroppkt",
    "txpps",
    "rxpps",
    "txbps",
    "rxbps",
    "txpkt",
    "rxpkt",
    "rxcrcerr",
]

# Output names of the nine window sums, aligned with TRAFFIC_METRICS.
TRAFFIC_SUM_NAMES = [
    "tx_drops",
    "rx_drops",
    "tx_pps",
    "rx_pps",
    "tx_bps",
    "rx_bps",
    "tx_packets",
    "rx_packets",
    "rx_crc_errors",
]

# Receive and transmit counters of a traffic_stats message, in field order.
RX_FIELDS = ["rxpkt", "rxucpkt", "rxmcpkt", "rxbcpkt", "rxpps", "rxbyte", "rxbps", "rxcrcerr", "rxdroppkt"]
TX_FIELDS = ["txpkt", "txucpkt", "txmcpkt", "txbcpkt", "txpps", "txbyte", "txbps", "txcrcerr", "txdroppkt"]

QUEUE_STATUS = _struct(
    ("status", L), ("poll_interval", L), ("lt_high", L), ("lt_low", L), ("dt_high", L), ("dt_low", L)
)
TRAFFIC_STATUS = _struct(("status", L), ("poll_interval", L))
SYSTEM_INFO = _struct(
    ("boot_time", L),
    ("model_info", S),
    ("serial_no", S),
    ("max_ports", L),
    ("collector", S),
    ("interface_list", T.ArrayType(S, True)),
)
SYSTEM_STATUS = _struct(("queue_status", QUEUE_STATUS), ("traffic_status", TRAFFIC_STATUS))
SYSTEM = _struct(("name", S), ("deleted", B), ("information", SYSTEM_INFO), ("status", SYSTEM_STATUS))

INTERFACE_INFO = _struct(
    ("snmp_index", L), ("index", L), ("slot", L), ("port", L), ("media_type", L), ("capability", L), ("porttype", L)
)
LINK_STATUS = _struct(("speed", L), ("duplex", L), ("mtu", L), ("state", B), ("auto_negotiation", B))
INTERFACE_STATUS = _struct(("link", LINK_STATUS), ("queue_status", QUEUE_STATUS), ("traffic_status", TRAFFIC_STATUS))
TRAFFIC_STATS = _struct(("timestamp", L), *[(f, L) for f in RX_FIELDS], *[(f, L) for f in TX_FIELDS])
QUEUE_STATS = _struct(("timestamp", L), ("queue_depth", L), ("latency", L))
INTERFACE_STATS = _struct(("traffic_stats", TRAFFIC_STATS), ("queue_stats", QUEUE_STATS))
INTERFACE = _struct(
    ("name", S), ("deleted", B), ("information", INTERFACE_INFO), ("stats", INTERFACE_STATS), ("status", INTERFACE_STATUS)
)

# The record as the monitor stores it: arrival number, receipt time and the
# decoded message.
RECORD = _struct(
    ("seq", L),
    ("received_at", T.TimestampType()),
    ("timestamp", L),
    ("system", SYSTEM),
    ("interface", T.ArrayType(INTERFACE, True)),
)

# Kinds of record, see ``operators.records.record_kind``.
SAMPLE = "sample"
DEVICE = "device"
INTERFACE_KIND = "interface"
