"""Traffic sums per tumbling event-time window, running error totals, snapshot.

Input is ``records.traffic_samples`` (``t``, gated on ``txdroppkt``) or
``records.error_samples`` (``e``, gated on ``rxcrcerr``), each sample once.
The two gates differ, so the all-history totals need not equal the sum of
the windows. Rates (pps, bps) are summed as reported, not averaged, and
counters are not differenced.

The nine sums are one aggregation, not nine: one shuffle of partial sums
keyed by ``(window_start, interface)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import interval_micros, slot_start_micros
from ..schema import TRAFFIC_METRICS, TRAFFIC_SUM_NAMES
from .records import SQL_ERROR_SAMPLES_CTE, SQL_TRAFFIC_SAMPLES_CTE


def window_start(every: str) -> F.Column:
    """Start of the tumbling window of ``every`` (aligned to 1970) holding each row's record time."""
    return F.timestamp_micros(slot_start_micros("timestamp", interval_micros(every)))


def traffic_window_sums(t: DataFrame, every: str = "5 seconds") -> DataFrame:
    """Nine traffic sums per interface and window holding at least one traffic row."""
    return t.groupBy(window_start(every).alias("window_start"), "interface").agg(
        *[F.sum(m).alias(name) for m, name in zip(TRAFFIC_METRICS, TRAFFIC_SUM_NAMES)]
    )


def tx_drop_windows(t: DataFrame, every: str = "5 seconds") -> DataFrame:
    """Transmit drops per interface and window."""
    return t.groupBy(window_start(every).alias("window_start"), "interface").agg(F.sum("txdroppkt").alias("tx_drops"))


def window_lines(windows: DataFrame, value: str, label: str) -> DataFrame:
    """Text lines ``<label> <window start> <interface>: <value>``, one per window row."""
    return windows.select(
        F.concat(
            F.lit(label),
            F.lit(" "),
            F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit(" "),
            F.col("interface"),
            F.lit(": "),
            F.col(value).cast("string"),
        ).alias("line")
    )


def error_totals(e: DataFrame) -> DataFrame:
    """All-history receive CRC errors, transmit drops and receive drops per interface."""
    return e.groupBy("interface").agg(
        F.sum("rxcrcerr").alias("total_rx_crc_errors"),
        F.sum("txdroppkt").alias("total_tx_drops"),
        F.sum("rxdroppkt").alias("total_rx_drops"),
    )


def traffic_snapshot(windows: DataFrame) -> DataFrame:
    """Each interface's latest non-empty window and its nine sums.

    An interface that has gone silent keeps the values of its last window.
    """
    latest = windows.groupBy("interface").agg(
        F.max_by(F.struct("window_start", *TRAFFIC_SUM_NAMES), "window_start").alias("_w")
    )
    return latest.select("interface", *[F.col(f"_w.{c}").alias(c) for c in ["window_start", *TRAFFIC_SUM_NAMES]])


# ---- reference SQL (DuckDB) ------------------------------------------------

_SQL_WINDOWS = f"""WITH {SQL_TRAFFIC_SAMPLES_CTE},
tw AS (SELECT make_timestamp(timestamp - (((timestamp % 5000000) + 5000000) % 5000000)) AS window_start, interface,
              CAST(sum(txdroppkt) AS BIGINT) AS tx_drops, CAST(sum(rxdroppkt) AS BIGINT) AS rx_drops,
              CAST(sum(txpps) AS BIGINT) AS tx_pps, CAST(sum(rxpps) AS BIGINT) AS rx_pps,
              CAST(sum(txbps) AS BIGINT) AS tx_bps, CAST(sum(rxbps) AS BIGINT) AS rx_bps,
              CAST(sum(txpkt) AS BIGINT) AS tx_packets, CAST(sum(rxpkt) AS BIGINT) AS rx_packets,
              CAST(sum(rxcrcerr) AS BIGINT) AS rx_crc_errors
       FROM t GROUP BY 1, 2)
"""

TRAFFIC_WINDOW_SUMS_SQL = f"{_SQL_WINDOWS} SELECT * FROM tw"

TX_DROP_WINDOWS_SQL = f"{_SQL_WINDOWS} SELECT window_start, interface, tx_drops FROM tw"

TRAFFIC_SNAPSHOT_SQL = f"""{_SQL_WINDOWS}
SELECT interface, window_start, tx_drops, rx_drops, tx_pps, rx_pps, tx_bps, rx_bps, tx_packets, rx_packets, rx_crc_errors
FROM (SELECT *, row_number() OVER (PARTITION BY interface ORDER BY window_start DESC) AS rn FROM tw) WHERE rn = 1"""

ERROR_TOTALS_SQL = f"""WITH {SQL_ERROR_SAMPLES_CTE}
SELECT interface, CAST(sum(rxcrcerr) AS BIGINT) AS total_rx_crc_errors,
       CAST(sum(txdroppkt) AS BIGINT) AS total_tx_drops, CAST(sum(rxdroppkt) AS BIGINT) AS total_rx_drops
FROM er GROUP BY interface"""
