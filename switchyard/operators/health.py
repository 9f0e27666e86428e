"""Per-interface and per-device roll-ups joining catalog, queue statistics and error totals.

Each part is first reduced to one row per interface (partial aggregation,
so hot interfaces are cheap), and only those dimension-sized tables are
joined. A device roll-up is then computed from interface rows, never from
raw samples, so a device with many busy ports is not one heavy group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import device_of, latency_us
from .catalog import SQL_INTERFACE_WINNERS_CTE
from .records import SQL_ERROR_SAMPLES_CTE, SQL_QUEUE_SAMPLES_CTE, sql_latency
from .traffic import error_totals


def interface_health(q: DataFrame, e: DataFrame, interfaces: DataFrame) -> DataFrame:
    """One row per interface seen in the catalog, a queue sample or an error row.

    ``q``: queue samples (each once); ``e``: error samples (each once);
    ``interfaces``: ``interface_catalog``. Parts without source rows are NULL.
    """
    qs = q.groupBy("interface").agg(
        F.max("queue_depth").alias("max_depth"), F.expr("sum(queue_depth) div count(1)").alias("avg_depth")
    )
    cat = interfaces.select("interface", F.col("link.speed").alias("speed"), "deleted")
    out = cat.join(qs, "interface", "full").join(error_totals(e), "interface", "full")
    return out.select(
        device_of("interface").alias("device"),
        "interface",
        "speed",
        "deleted",
        "max_depth",
        "avg_depth",
        latency_us("max_depth", "speed").alias("max_latency_us"),
        "total_rx_crc_errors",
        "total_tx_drops",
        "total_rx_drops",
    )


def device_rollup(q: DataFrame, e: DataFrame) -> DataFrame:
    """Per device: queue interfaces, samples, deepest queue and error totals over its interfaces."""
    per_if = q.groupBy("interface").agg(F.count(F.lit(1)).alias("n"), F.max("queue_depth").alias("m"))
    qd = per_if.groupBy(device_of("interface").alias("device")).agg(
        F.count(F.lit(1)).alias("n_queue_interfaces"), F.sum("n").alias("n_samples"), F.max("m").alias("max_depth")
    )
    ed = error_totals(e).groupBy(device_of("interface").alias("device")).agg(
        F.sum("total_rx_crc_errors").alias("total_rx_crc_errors"),
        F.sum("total_tx_drops").alias("total_tx_drops"),
        F.sum("total_rx_drops").alias("total_rx_drops"),
    )
    out = qd.join(ed, "device", "full")
    return out.select(
        "device",
        F.coalesce("n_queue_interfaces", F.lit(0)).cast("long").alias("n_queue_interfaces"),
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        "max_depth",
        "total_rx_crc_errors",
        "total_tx_drops",
        "total_rx_drops",
    )


# ---- reference SQL (DuckDB) ------------------------------------------------

_SQL_PARTS = f"""WITH {SQL_QUEUE_SAMPLES_CTE}, {SQL_ERROR_SAMPLES_CTE}, {SQL_INTERFACE_WINNERS_CTE},
qs AS (SELECT interface, max(queue_depth) AS max_depth, CAST(sum(queue_depth) // count(*) AS BIGINT) AS avg_depth,
              count(*) AS n FROM q GROUP BY interface),
et AS (SELECT interface, CAST(sum(rxcrcerr) AS BIGINT) AS total_rx_crc_errors,
              CAST(sum(txdroppkt) AS BIGINT) AS total_tx_drops, CAST(sum(rxdroppkt) AS BIGINT) AS total_rx_drops
       FROM er GROUP BY interface),
cat AS (SELECT interface, e.status.link.speed AS speed, e.deleted AS deleted FROM iw)
"""

INTERFACE_HEALTH_SQL = f"""{_SQL_PARTS}
SELECT split_part(interface, ':', 1) AS device, interface, speed, deleted, max_depth, avg_depth,
       {sql_latency('max_depth', 'speed')} AS max_latency_us, total_rx_crc_errors, total_tx_drops, total_rx_drops
FROM cat FULL JOIN qs USING (interface) FULL JOIN et USING (interface)"""

DEVICE_ROLLUP_SQL = f"""{_SQL_PARTS},
qd AS (SELECT split_part(interface, ':', 1) AS device, count(*) AS n_queue_interfaces,
              CAST(sum(n) AS BIGINT) AS n_samples, max(max_depth) AS max_depth FROM qs GROUP BY 1),
ed AS (SELECT split_part(interface, ':', 1) AS device, CAST(sum(total_rx_crc_errors) AS BIGINT) AS total_rx_crc_errors,
              CAST(sum(total_tx_drops) AS BIGINT) AS total_tx_drops, CAST(sum(total_rx_drops) AS BIGINT) AS total_rx_drops
       FROM et GROUP BY 1)
SELECT device, CAST(coalesce(n_queue_interfaces, 0) AS BIGINT) AS n_queue_interfaces,
       CAST(coalesce(n_samples, 0) AS BIGINT) AS n_samples, max_depth, total_rx_crc_errors, total_tx_drops, total_rx_drops
FROM qd FULL JOIN ed USING (device)"""
