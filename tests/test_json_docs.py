"""JSON documents equal DuckDB's winning messages once absent (NULL) fields are dropped."""

from __future__ import annotations

import json

import pytest

from switchyard import jobs
from switchyard.operators.catalog import SQL_DEVICE_WINNERS_CTE, SQL_INTERFACE_WINNERS_CTE
from switchyard.operators.queues import QUEUE_SUMMARY_SQL

from .compare import duck
from .conftest import data_dir


def _drop_nulls(v):
    if isinstance(v, dict):
        return {k: _drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_drop_nulls(x) for x in v]
    return v


CASES = {
    "device_json": (f"WITH {SQL_DEVICE_WINNERS_CTE} SELECT device, to_json(system) FROM dw", "device"),
    "interface_json": (f"WITH {SQL_INTERFACE_WINNERS_CTE} SELECT interface, to_json(e) FROM iw", "interface"),
    "queue_stats_json": (
        f"SELECT interface, to_json({{'deviceName': device, 'interfaceName': interface, 'Current': current_depth,"
        f" 'Maximum': max_depth, 'Minimum': min_depth, 'Average': avg_depth}}) FROM ({QUEUE_SUMMARY_SQL})",
        "interface",
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_documents(spark, name, folder):
    d = data_dir(folder)
    sql, key = CASES[name]
    _, rows = duck(d, sql)
    want = {k: _drop_nulls(json.loads(j)) for k, j in rows}
    got = {r[key]: json.loads(r.json) for r in getattr(jobs, name)(spark, d).collect()}
    assert got == want
