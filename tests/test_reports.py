"""Documents of devices without ports, and reports over empty feeds; all records are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from switchyard import jobs
from switchyard.operators import reports
from switchyard.schema import RECORD


def test_reports_take_empty_feeds(spark):
    none = spark.createDataFrame([], RECORD)
    for report in (reports.capacity_report, reports.link_availability, reports.inventory_reconciliation):
        assert report(none, none).collect() == []


def test_device_without_ports_has_an_empty_interface_list(spark, tmp_path):
    system = {"name": "bare-device", "deleted": None, "information": None, "status": None}
    row = {"seq": 1, "received_at": datetime(2026, 11, 2), "timestamp": None, "system": system, "interface": []}
    spark.createDataFrame([row], RECORD).write.parquet(f"{tmp_path}/queue_feed.parquet")
    spark.createDataFrame([], RECORD).write.parquet(f"{tmp_path}/traffic_feed.parquet")
    docs = jobs.dashboard_documents(spark, str(tmp_path)).where("route = 'device/interfaces'").collect()
    assert [(d.device, json.loads(d.json)) for d in docs] == [("bare-device", {"interfaces": []})]
