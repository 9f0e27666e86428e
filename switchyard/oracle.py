"""Reference SQL (DuckDB) for the queries whose result can be stated in plain SQL.

Each statement reads the stored tables registered as views under their
own names (``queue_feed``, ``traffic_feed``, ``route_requests``) and returns
what the query of the same name returns, with default parameters. The
statements live beside the code of their queries; this module only
gathers them by query name.
"""

from __future__ import annotations

from .operators import archive, catalog, health, queues, records, reports, traffic

ORACLE_SQL: dict[str, str] = {
    "record_kinds": records.RECORD_KINDS_SQL,
    "interface_rows": records.INTERFACE_ROWS_SQL,
    "queue_samples": records.QUEUE_SAMPLES_SQL,
    "traffic_samples": records.TRAFFIC_SAMPLES_SQL,
    "error_samples": records.ERROR_SAMPLES_SQL,
    "traffic_long": records.TRAFFIC_LONG_SQL,
    "announcement_log": records.ANNOUNCEMENT_LOG_SQL,
    "device_list": catalog.DEVICE_LIST_SQL,
    "device_interfaces": catalog.DEVICE_INTERFACES_SQL,
    "device_detail": catalog.DEVICE_DETAIL_SQL,
    "interface_detail": catalog.INTERFACE_DETAIL_SQL,
    "speed_history": catalog.SPEED_HISTORY_SQL,
    "clean_request_names": catalog.CLEAN_REQUEST_NAMES_SQL,
    "interface_lookup": catalog.INTERFACE_LOOKUP_SQL,
    "queue_current": queues.QUEUE_CURRENT_SQL,
    "queue_max": queues.QUEUE_MAX_SQL,
    "queue_min": queues.QUEUE_MIN_SQL,
    "queue_avg": queues.QUEUE_AVG_SQL,
    "queue_summary": queues.QUEUE_SUMMARY_SQL,
    "sample_latency": queues.SAMPLE_LATENCY_SQL,
    "latency_summary": queues.LATENCY_SUMMARY_SQL,
    "top_interfaces": queues.TOP_INTERFACES_SQL,
    "top_interfaces_by_latency": queues.TOP_INTERFACES_BY_LATENCY_SQL,
    "top_interfaces_per_device": queues.TOP_INTERFACES_PER_DEVICE_SQL,
    "top_history": queues.TOP_HISTORY_SQL,
    "metric_lines": queues.METRIC_LINES_SQL,
    "traffic_window_sums": traffic.TRAFFIC_WINDOW_SUMS_SQL,
    "tx_drop_windows": traffic.TX_DROP_WINDOWS_SQL,
    "traffic_snapshot": traffic.TRAFFIC_SNAPSHOT_SQL,
    "error_totals": traffic.ERROR_TOTALS_SQL,
    "interface_health": health.INTERFACE_HEALTH_SQL,
    "device_rollup": health.DEVICE_ROLLUP_SQL,
    "capacity_report": reports.CAPACITY_REPORT_SQL,
    "link_availability": reports.LINK_AVAILABILITY_SQL,
    "inventory_reconciliation": reports.INVENTORY_RECONCILIATION_SQL,
    "sample_archive": archive.SAMPLE_ARCHIVE_SQL,
}
