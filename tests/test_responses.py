"""Request answers equal a brute force over the records received up to each request."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.operators import catalog as C
from switchyard.operators import queues as Q
from switchyard.operators import records as R
from switchyard.sources import feeds

from .conftest import data_dir


def test_answers_match_brute_force(spark):
    d = data_dir("sf0.001")
    ans = jobs.request_responses(spark, d).cache()
    assert ans.count() == feeds.route_requests(spark, d).select("request_id").distinct().count()
    qf, tf = feeds.queue_feed(spark, d), feeds.traffic_feed(spark, d)
    picked = (
        ans.where(F.col("route").isin("device/interface/stats/queue", "device", "interface/stats/traffic/totalpktdrop"))
        .orderBy("request_id").limit(12).collect()
    )
    assert picked
    for r in picked:
        upto = lambda f: f.where(F.col("received_at") <= F.lit(r.requested_at))
        name = (r.interface_name or "").replace("\\", "")
        if r.route == "device":
            dev = (r.device_name or "").replace("\\", "")
            from switchyard.operators.export import latest_device_messages

            rows = latest_device_messages(upto(qf), upto(tf)).where(F.col("device") == dev).select(F.to_json("system")).collect()
            want = json.loads(rows[0][0]) if rows else None
        elif r.route == "device/interface/stats/queue":
            rows = Q.queue_summary(R.queue_samples(upto(qf))).where(F.col("interface") == name).collect()
            want = None if not rows else {
                "deviceName": rows[0].device, "interfaceName": name, "Current": rows[0].current_depth,
                "Maximum": rows[0].max_depth, "Minimum": rows[0].min_depth, "Average": rows[0].avg_depth,
            }
        else:
            from switchyard.operators.traffic import error_totals

            rows = error_totals(R.error_samples(upto(tf))).where(F.col("interface") == name).collect()
            want = None if not rows else {
                "interfaceTxTotalDrpPckt": {name: rows[0].total_tx_drops},
                "interfaceRxTotalDrpPckt": {name: rows[0].total_rx_drops},
            }
        got = json.loads(r.json) if r.json else None
        assert got == want, (r.request_id, r.route, got, want)
